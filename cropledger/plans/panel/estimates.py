"""Revision and reliability analysis of the bulletins' estimates."""

from pyspark.sql import DataFrame, SparkSession

from cropledger.operators import revisions
from cropledger.plans.panel.checks import read_latest_rows


def season_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the panel to long format and tag each value with its season, to track a season across reports.

    ``season_month`` counts from the May in which the season starts. The following May's estimate
    is the ``official`` one.
    """
    return revisions.unpivot_season_estimates(read_latest_rows(spark, data_dir))


def final_value_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much each season's official figures were restated a year later."""
    return revisions.compare_restated_finals(read_latest_rows(spark, data_dir))


def projection_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute projection errors against the official figures by calendar month, crop and measure.

    Errors are a percentage of the official figure. Only positive values are compared.
    """
    return revisions.compute_projection_errors(read_latest_rows(spark, data_dir))


def largest_revisions(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the largest month-over-month projection revisions per crop, measure and report year."""
    return revisions.get_top_revisions(read_latest_rows(spark, data_dir), count)


def approx_revision_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of monthly revision size (typical, large and extreme) for setting alert thresholds."""
    return revisions.estimate_revision_quantiles(read_latest_rows(spark, data_dir))
