"""Verification job: reconcile derived figures against independently published figures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cropledger.domain import CROPS
from cropledger.operators import reconcile
from cropledger.operators.annual import compute_annual_figures
from cropledger.operators.corrections import CORRECTED_SCHEMA
from cropledger.plans.compare.annual import (
    write_annual_from_stored_panel,
    derive_annual,
)
from cropledger.plans.panel.corrections import CORRECTED_PANEL_TABLE
from cropledger.plans.panel.imports import quarantine_panel_rows, read_exported_panels
from cropledger.plans.parse.refresh import RawFolderStore
from cropledger.sources.buckets import allow_bucketed_joins
from cropledger.sources.output import Output
from cropledger.sources.tables import read_table


def reconcile_published(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: float = reconcile.DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return each published figure with its derived counterpart and a verdict.

    Writes ``reconciliation`` and ``mismatches``. Mismatches do not fail the run.
    """
    return publish_verdicts(
        _compute_verdicts(spark, data_dir, tolerance), Output(spark, out_dir)
    )


def compare_with_published(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    crops: Sequence[str] = CROPS,
    from_output: bool = False,
) -> DataFrame:
    """Write the annual table for ``crops``, reconcile it against published figures and return the verdicts.

    Reads the loads in ``data_dir`` or, if ``from_output`` is set, the panel that the parse job
    wrote to ``out_dir``. The stored panel and its annual table are never shuffled.
    """
    output = Output(spark, out_dir)
    if from_output:
        annual = write_annual_from_stored_panel(output, crops)
    else:
        annual = output.write_crops(
            "annual_final", derive_annual(spark, data_dir), crops
        )
    return verify_annual(annual, data_dir, output, crops)


def compare_refreshed_panel(
    spark: SparkSession, data_dir: str, out_dir: str, crops: Sequence[str] = CROPS
) -> DataFrame:
    """Like :func:`compare_with_published`, but read the panel that raw folder refreshes maintain in ``out_dir``."""
    output = Output(spark, out_dir)
    annual = output.write_crops(
        "annual_final", compute_annual_figures(RawFolderStore(output).panel()), crops
    )
    return verify_annual(annual, data_dir, output, crops)


def compare_corrected_panel(
    spark: SparkSession, data_dir: str, out_dir: str, crops: Sequence[str] = CROPS
) -> DataFrame:
    """Like :func:`compare_with_published`, but read the manually corrected panel in ``out_dir``."""
    output = Output(spark, out_dir)
    annual = output.write_crops(
        "annual_final",
        compute_annual_figures(output.read(CORRECTED_PANEL_TABLE, CORRECTED_SCHEMA)),
        crops,
    )
    return verify_annual(annual, data_dir, output, crops)


def compare_exported_panels(
    spark: SparkSession,
    data_dir: str,
    panel_dir: str,
    out_dir: str | None = None,
    crops: Sequence[str] = CROPS,
    series_id: int | None = None,
) -> DataFrame:
    """Like :func:`compare_with_published`, but read the panel only from the workbooks and CSVs in ``panel_dir``.

    Analysts may have manually edited or rearranged these files. Invalid data is quarantined in
    ``panel_rejects`` with its position and reason, and treated as blank. If ``series_id`` is set, the directory
    (e.g. ``data/processed``) holds that series alone, and only its published figures are checked.
    """
    output = Output(spark, out_dir)
    monthly_panel = quarantine_panel_rows(
        read_exported_panels(spark, panel_dir, crops, series_id), output, crops
    )
    annual = output.write_crops(
        "annual_final", compute_annual_figures(monthly_panel), crops
    )
    return verify_annual(annual, data_dir, output, crops, series_id)


def verify_annual(
    annual: DataFrame,
    data_dir: str,
    output: Output,
    crops: Sequence[str],
    series_id: int | None = None,
) -> DataFrame:
    """Reconcile a stored annual table and write the verdicts. A bucketed table is joined without being shuffled."""
    published = read_table(output.spark, data_dir, "published_figures")
    if series_id is not None:
        published = published.filter(published["series_id"] == series_id)
    with allow_bucketed_joins(output.spark):
        return publish_verdicts(reconcile.reconcile(annual, published), output, crops)


def publish_verdicts(
    verdicts: DataFrame, output: Output, crops: Sequence[str] = CROPS
) -> DataFrame:
    """Write ``reconciliation`` and the ``mismatches`` report for ``crops``. Mismatches do not fail the run."""
    reconciliation = output.write_crops("reconciliation", verdicts, crops)
    output.write_crops(
        "mismatches", reconciliation.filter("verdict = 'mismatch'"), crops
    )
    return reconciliation


def reconcile_scorecard(
    spark: SparkSession, data_dir: str, tolerance: float = reconcile.DEFAULT_TOLERANCE
) -> DataFrame:
    """Summarize agreement between derived and published figures, by crop and statistic and overall.

    ``match_rate`` excludes figures that are exempt as preliminary or have no counterpart.
    """
    return reconcile.score(_compute_verdicts(spark, data_dir, tolerance))


def production_check(
    spark: SparkSession, data_dir: str, relative_tolerance: float = 0.01
) -> DataFrame:
    """Check published production against area times yield, as it is not one of the bulletins' three measures."""
    published = read_table(spark, data_dir, "published_figures")
    return reconcile.reconcile_production(
        derive_annual(spark, data_dir), published, relative_tolerance
    )


def published_self_check(
    spark: SparkSession, data_dir: str, tolerance: float = reconcile.DEFAULT_TOLERANCE
) -> DataFrame:
    """Check each yearbook's abandonment rate against its own areas before using it as reference data."""
    return reconcile.check_editions(
        read_table(spark, data_dir, "published_figures"), tolerance
    )


def _compute_verdicts(
    spark: SparkSession, data_dir: str, tolerance: float
) -> DataFrame:
    published = read_table(spark, data_dir, "published_figures")
    return reconcile.reconcile(derive_annual(spark, data_dir), published, tolerance)
