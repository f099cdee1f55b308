"""Exact medians for a small number of groups, each too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, percentile_approx

# Accuracy for percentile_approx. The relative rank error is at most 1 / accuracy.
SKETCH_ACCURACY = 10_000


def aggregate_with_median(
    df: DataFrame,
    key_columns: Sequence[str],
    value_column: str,
    *aggregates: Column,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Group ``df`` by ``key_columns`` and compute ``aggregates`` plus the exact ``median`` of ``value_column``.

    Spark's built-in median collects all distinct values of a group in one task. To limit that, a
    quantile sketch first finds bounds guaranteed to enclose the middle ranks, and all values are
    clamped to them. This preserves the median while greatly reducing the number of distinct values.

    The bounds are broadcast, so ``key_columns`` must have a fixed, low cardinality. ``df`` is
    scanned twice, so it should be a materialized table rather than an expensive query plan.
    """
    margin = 2 / accuracy
    median_bounds = percentile_approx(
        value_column, [0.5 - margin, 0.5 + margin], accuracy
    )
    bounds_by_key = df.groupBy(*key_columns).agg(median_bounds.alias("bracket"))
    clamped_sql = f"least(greatest({value_column}, bracket[0]), bracket[1])"
    median = expr(f"median({clamped_sql}) FILTER (WHERE {value_column} IS NOT NULL)")
    return (
        df.join(broadcast(bounds_by_key), list(key_columns))
        .groupBy(*key_columns)
        .agg(*aggregates, median.alias("median"))
    )
