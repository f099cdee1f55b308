"""The calendar-aligned panel and the data quality checks it must pass before use."""

from pyspark.sql import DataFrame, SparkSession

from cropledger.operators import gaps, loads, panel, revisions
from cropledger.sources.output import Output
from cropledger.sources.tables import read_table


def read_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest load for each series, crop and month."""
    return panel.get_latest_rows(read_table(spark, data_dir, "monthly_rows"))


def calendar_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the latest rows to a gap-free monthly calendar and flag months with no values."""
    return panel.align_to_calendar(read_latest_rows(spark, data_dir))


def duplicate_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months that were loaded more than once and report whether their loads agree.

    ``variants`` counts the distinct sets of values across loads; 1 means they all agree.
    """
    return loads.find_reloaded_months(read_table(spark, data_dir, "monthly_rows"))


def gap_assertion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the acceptance check for each series/crop pair: its latest empty months must be those with no bulletin.

    Failures do not abort the run. Writes all results to ``gap_checks`` and the failures to ``failing_pairs``.
    """
    output = Output(spark, out_dir)
    checks = output.write(
        "gap_checks", gaps.check_latest_gaps(calendar_panel(spark, data_dir))
    )
    output.write("failing_pairs", checks.filter("NOT passes"))
    return checks


def unexpected_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unexplained gaps as ranges of consecutive empty months to request again."""
    return gaps.find_unexplained_gaps(calendar_panel(spark, data_dir))


def known_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows for months with no bulletin. Any value in these rows is suspect."""
    return gaps.get_months_without_bulletin(calendar_panel(spark, data_dir))


def workbook_window_rows(
    spark: SparkSession, data_dir: str, months: int = 25
) -> DataFrame:
    """Return the first panel months of the workbook-sourced period, to verify that their values were loaded."""
    return gaps.get_first_workbook_months(calendar_panel(spark, data_dir), months)


def recover_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing projection from the next report, falling back to an earlier one in the same season."""
    return gaps.recover_projections(calendar_panel(spark, data_dir))


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag implausible values, such as swapped areas or a yield with a missing decimal point."""
    return revisions.flag_implausible(read_latest_rows(spark, data_dir))


def last_month_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that misquote the previous month's projection, which usually indicates a parsing error."""
    return revisions.find_projection_mismatches(read_latest_rows(spark, data_dir))
