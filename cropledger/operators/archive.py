"""Profile the download archive: URL version history, report aliases and approximate counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    lit,
    spark_partition_id,
    xxhash64,
)

from cropledger.functions.text import digest
from cropledger.operators.components import EDGES_PER_PARTITION, connected_components
from cropledger.operators.joins import join_aggregate
from cropledger.operators.sections import filter_downloaded_texts
from cropledger.operators.versions import collapse_versions, slice_hot_keys

URL_KEY = ["series_id", "url"]

# Log2 of the number of HyperLogLog buckets, chosen for a standard error below 1%.
_SKETCH_LG_K = 14

# Frequent-item sketches are pre-merged in this many groups, so that no single task receives them all.
_NUM_MERGE_GROUPS = 256


def build_url_history(
    report_files: DataFrame, rows_per_slice: int | None = None
) -> DataFrame:
    """Return the successive text versions of each URL, with their validity periods and fetch counts."""
    texts = filter_downloaded_texts(report_files)
    slices = slice_hot_keys(texts, URL_KEY, "fetched_at", "file_id", rows_per_slice)
    hashed_texts = texts.filter("body IS NOT NULL").withColumn("state", digest("body"))
    return collapse_versions(
        hashed_texts, URL_KEY, "fetched_at", "file_id", slices
    ).selectExpr(
        *URL_KEY,
        "version_no",
        "file_id",
        "valid_from",
        "valid_to",
        "row_count AS fetches",
    )


def group_url_aliases(
    report_files: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Group a series' URLs that are transitively linked by identical texts, keyed by the group's smallest URL.

    URLs are linked to their texts rather than to each other, so a text served from many
    URLs adds one edge per URL instead of one per pair of URLs.
    """
    url_digests = (
        filter_downloaded_texts(report_files)
        .filter("body <> ''")
        .select(*URL_KEY, digest("body").alias("text"))
    )
    # The prefixes distinguish the two node types and ensure that a component's minimum node is a URL.
    edges = url_digests.distinct().selectExpr(
        "series_id", "'a' || url AS node", "'t' || text AS other"
    )
    members = (
        connected_components(edges, "series_id", edges_per_partition)
        .filter("startswith(node, 'a')")
        .selectExpr(
            "series_id", "substr(node, 2) AS url", "substr(least, 2) AS group_url"
        )
    )
    group_sizes = members.groupBy("series_id", "group_url").agg(
        expr("count(*) AS group_size")
    )
    return join_aggregate(members, group_sizes, ["series_id", "group_url"]).select(
        *URL_KEY, "group_url", "group_size"
    )


def estimate_distinct_reports(report_files: DataFrame) -> DataFrame:
    """Count text downloads and estimate distinct URLs and bodies, per report year and overall (``all``)."""
    yearly = (
        filter_downloaded_texts(report_files)
        .filter("body IS NOT NULL")
        .groupBy(expr("string(year(report_month)) AS report_year"))
        .agg(
            expr("count(*) AS row_count"),
            hll_sketch_agg(xxhash64("url"), _SKETCH_LG_K).alias("urls"),
            hll_sketch_agg(xxhash64("body"), _SKETCH_LG_K).alias("bodies"),
        )
    )
    overall = yearly.selectExpr(
        "'all' AS report_year",
        "coalesce(sum(row_count), 0) AS row_count",
        "hll_union_agg(urls) AS urls",
        "hll_union_agg(bodies) AS bodies",
    )
    return yearly.unionByName(overall).selectExpr(
        "report_year",
        "row_count",
        "hll_sketch_estimate(urls) AS distinct_urls",
        "hll_sketch_estimate(bodies) AS distinct_bodies",
    )


def estimate_frequent_texts(cells: DataFrame, share: float) -> DataFrame:
    """Return every text found in at least ``share`` of the non-empty cells, and none below half that frequency.

    Builds a fixed-size sketch in a single pass, with a frequency error below a quarter of ``share``.
    """
    max_items_tracked = round(20 / share)
    top_k = round(2 / share)
    sketches = (
        cells.filter("cell_text <> ''")
        .groupBy(spark_partition_id() % _NUM_MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(cell_text, {max_items_tracked}) AS sketch"),
            expr("count(*) AS filled"),
        )
    )
    # Group by a constant so that empty input produces no rows rather than an empty sketch, which can't be read.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        expr("sum(filled) AS filled"),
    )
    top_texts = merged.selectExpr(
        "filled",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (cell_text, occurrences)",
    )
    return top_texts.filter(col("occurrences") >= col("filled") * (0.75 * share)).drop(
        "filled"
    )
