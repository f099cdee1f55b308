"""Preserve analysts' corrections when the panel is reparsed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cropledger.domain import CROPS, validate_crops
from cropledger.operators.corrections import (
    build_corrected_panel,
    get_correction_outcomes,
    merge_corrections,
)
from cropledger.session import materialize, run_concurrently
from cropledger.sources.output import Output

CORRECTED_PANEL_TABLE = "corrected_panel"


def apply_corrections(
    panel: DataFrame,
    edits: DataFrame,
    out_dir: str | None = None,
    crops: Sequence[str] = CROPS,
    edits_win: bool = False,
) -> DataFrame:
    """Merge the ``edits`` found by an audit into ``panel``, which may be newer than the audited version.

    Writes ``corrected_panel``, and writes and returns ``correction_outcomes``; see :func:`merge_corrections`.
    Both are overwritten for ``crops`` only. The parsed ``panel`` is not modified, so the same edits
    can be reapplied after every parse.
    """
    output = Output(panel.sparkSession, out_dir)
    crop_filter = col("crop").isin(validate_crops(crops))
    merged = materialize(
        merge_corrections(
            panel.filter(crop_filter), edits.filter(crop_filter), edits_win
        )
    )
    outcomes, _ = run_concurrently(
        output.spark,
        lambda: output.write_crops(
            "correction_outcomes", get_correction_outcomes(merged), crops
        ),
        lambda: output.write_crops(
            CORRECTED_PANEL_TABLE, build_corrected_panel(merged), crops
        ),
    )
    return outcomes
