"""K-means clustering of each crop's series into peer groups with similar year-over-year yield changes."""

from functools import partial, reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, lag, lit, row_number

from cropledger.domain import CROPS, PAIR_KEY
from cropledger.operators.panel import build_pair_month_window
from cropledger.session import run_concurrently

# Clip yearly changes to this magnitude so that a single disaster or data entry error can't define a cluster.
MAX_YIELD_CHANGE = 0.3


def compute_yield_changes(
    annual_df: DataFrame, years: range, min_known_changes: int
) -> DataFrame:
    """Compute each pair's relative yield ``changes`` for the given report years, filling missing ones with zero."""
    previous_yield = lag("yield").over(build_pair_month_window())
    clipped_change = f"least(greatest(yield / previous - 1, {-MAX_YIELD_CHANGE}), {MAX_YIELD_CHANGE})"
    pairs = (
        annual_df.withColumns(
            {"year": F.year("report_month"), "previous": previous_yield}
        )
        .filter(
            f"year BETWEEN {years[0]} AND {years[-1]} AND yield > 0 AND previous > 0"
        )
        .groupBy(PAIR_KEY)
        .agg(
            expr("int(count(*)) AS known_changes"),
            array(
                *(
                    expr(f"sum(IF(year = {year}, {clipped_change}, 0))")
                    for year in years
                )
            ).alias("changes"),
        )
    )
    return pairs.filter(f"known_changes >= {min_known_changes}")


def cluster_series(changes: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Run k-means within each crop and add ``cluster_no``, numbering clusters by their minimum ``series_id``."""
    fit_tasks = (
        partial(_assign_clusters, changes.filter(col("crop") == crop), clusters, seed)
        for crop in CROPS
    )
    assignments = reduce(
        DataFrame.unionByName, run_concurrently(changes.sparkSession, *fit_tasks)
    )
    cluster_numbers = (
        assignments.groupBy("crop", "cluster")
        .agg(expr("min(series_id) AS least_series"))
        .withColumn(
            "cluster_no",
            row_number().over(Window.partitionBy("crop").orderBy("least_series")),
        )
    )
    # Safe to broadcast: one row per crop and cluster.
    return assignments.join(broadcast(cluster_numbers), ["crop", "cluster"]).select(
        *changes.columns, "cluster_no"
    )


def compute_cluster_means(clustered_df: DataFrame, years: range) -> DataFrame:
    """Compute each cluster's size and mean yield change per year."""
    yearly_changes = clustered_df.selectExpr(
        "crop", "cluster_no", "posexplode(changes) AS (position, change)"
    )
    return yearly_changes.groupBy(
        "crop", "cluster_no", expr(f"position + {years[0]} AS report_year")
    ).agg(expr("count(*) AS series_count"), expr("avg(change) AS mean_change"))


def _assign_clusters(changes: DataFrame, clusters: int, seed: int) -> DataFrame:
    if changes.isEmpty():
        return changes.withColumn("cluster", lit(0))
    features_df = changes.withColumn("features", array_to_vector(col("changes")))
    # Unlike the block solver, the row solver handles a crop that has fewer series than clusters.
    k_means = KMeans(k=clusters, seed=seed, solver="row", predictionCol="cluster")
    return k_means.fit(features_df).transform(features_df).drop("features")
