"""Audits of the downloaded report archive."""

from pyspark.sql import DataFrame, SparkSession

from cropledger.operators import archive
from cropledger.sources.tables import read_table


def report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each URL's version history to detect silent corrections and corrupt downloads.

    A version spans consecutive downloads with identical text.
    """
    return archive.build_url_history(read_table(spark, data_dir, "report_files"))


def report_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group URLs that refer to the same report through renames, reissues and generic links."""
    return archive.group_url_aliases(read_table(spark, data_dir, "report_files"))


def approx_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct URLs and texts in the archive, per report year and overall."""
    return archive.estimate_distinct_reports(
        read_table(spark, data_dir, "report_files")
    )


def approx_frequent_cells(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find frequent cell texts: the labels, placeholders and missing-value markers that rules must handle.

    Every text that appears in at least ``share`` of the cells is returned with an approximate count.
    """
    return archive.estimate_frequent_texts(
        read_table(spark, data_dir, "report_cells"), share
    )
