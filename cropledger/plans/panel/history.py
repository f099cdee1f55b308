"""Upserts, version history and point-in-time queries for the panel."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cropledger.domain import MONTH_KEY, VALUE_COLUMNS
from cropledger.operators import loads
from cropledger.operators.panel import clean_loads, get_latest_rows
from cropledger.sources.output import Output
from cropledger.sources.stored_table import DeduplicationRule
from cropledger.sources.tables import read_table

CURRENT_PANEL_TABLE = "current_panel"

# Keep the latest load for each month, so late, duplicate or retried batches are safe to apply.
LATEST_LOAD_RULE = DeduplicationRule(MONTH_KEY, "loaded_at DESC, row_id DESC")

# By default, an upsert reports the changes caused by loads at or after this timestamp.
UPSERT_CUTOFF = datetime(2020, 1, 1, tzinfo=UTC)


def panel_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = UPSERT_CUTOFF,
) -> DataFrame:
    """Store the panel as of ``cutoff``, upsert the later loads and report the changes.

    Each row of the stored ``current_panel`` is labeled inserted, kept, unchanged or updated
    relative to the loads before ``cutoff``, so rerunning the upsert produces the same labels.
    """
    monthly_rows = read_table(spark, data_dir, "monthly_rows")
    initial_loads, new_loads = (
        monthly_rows.filter(condition)
        for condition in (col("loaded_at") < cutoff, col("loaded_at") >= cutoff)
    )
    panel_table = Output(spark, out_dir).stored_table(
        CURRENT_PANEL_TABLE, winner=LATEST_LOAD_RULE
    )
    panel_table.upsert(clean_loads(initial_loads))
    panel_table.upsert(clean_loads(new_loads))
    return loads.compare_panels(get_latest_rows(initial_loads), panel_table.read())


def panel_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each panel row's versions and their validity periods. Writes them with values to ``panel_history``."""
    versions = loads.build_row_history(read_table(spark, data_dir, "monthly_rows"))
    return Output(spark, out_dir).write("panel_history", versions).drop(*VALUE_COLUMNS)


def estimates_at_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's estimates as of each figure's publication date, to avoid look-ahead bias."""
    return loads.get_estimates_as_of_publication(
        read_table(spark, data_dir, "published_figures"),
        read_table(spark, data_dir, "monthly_rows"),
    )
