"""Parse the supply-and-use items in each crop's table: production, trade, stocks and price."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cropledger.domain import CROPS, validate_crops
from cropledger.operators import balance
from cropledger.operators.saved_files import parse_report_file_names
from cropledger.plans.parse.measures import RawFolders
from cropledger.session import materialize
from cropledger.sources.output import Output

# Rounding error across six items can reach a few units in the last digit, well within this fraction of their sum.
BALANCE_TOLERANCE = 0.005


def supply_use_balance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crops: Sequence[str] = CROPS,
    labels: balance.Labels | None = None,
    tolerance: float = BALANCE_TOLERANCE,
) -> DataFrame:
    """Build each crop's monthly supply-and-use balance in four vintages from the saved text files and workbooks.

    No label rules are needed, so corn is included. ``labels`` overrides the items' default row labels. A text file
    supersedes a workbook entirely. Writes ``supply_use_balance``, and reports missing items and totals that are
    off by more than the relative ``tolerance`` in ``balance_findings``. Neither fails the job.
    """
    output = Output(spark, out_dir)
    raw = RawFolders(spark, data_dir)
    saves = parse_report_file_names(raw.saves).filter(
        col("crop").isin(validate_crops(crops))
    )
    reports = materialize(
        balance.extract_reported_items(
            saves, raw.grids, balance.resolve_item_labels(labels or {})
        )
    )
    balances = output.write_crops(
        "supply_use_balance", balance.compute_balances(reports), crops
    )
    output.write_crops(
        "balance_findings",
        balance.find_balance_issues(reports, balances, tolerance),
        crops,
    )
    return balances
