"""The monthly panel: one wide row of twelve values per series, crop and calendar month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    add_months,
    array_position,
    col,
    count,
    expr,
    greatest,
    lead,
    lit,
    posexplode,
    row_number,
)

from cropledger.domain import (
    MEASURES,
    MONTH_KEY,
    PAIR_KEY,
    VALUE_COLUMNS,
    VALUES_SCHEMA,
    VINTAGES,
)
from cropledger.functions.dates import month_range
from cropledger.functions.numbers import count_non_null, finite
from cropledger.functions.reshape import stack_entries
from cropledger.operators.ranking import get_latest_per_key
from cropledger.sources.buckets import BucketSpec

PANEL_SCHEMA = f"series_id bigint, crop string, report_month date, origin string, candidates int, {VALUES_SCHEMA}"

# Source priority, highest first. If a month has several sources, the entire row comes from the highest-ranked one.
ORIGIN_PREFERENCE = ("txt", "xls", "manual")


def build_pair_month_window() -> WindowSpec:
    """Return a window per series and crop, ordered by month. Use only on current rows, to keep partitions bounded."""
    return Window.partitionBy(PAIR_KEY).orderBy("report_month")


def pivot_measures(measures: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
    """Pivot to one wide row per month and origin with at least one valid measure, partitioned by ``buckets`` if given."""
    # A series/crop pair has at most nine measures per month. Downstream steps reuse this partitioning by pair or series.
    long_rows = measures.select(
        *MONTH_KEY, "origin", "measure_name", "status", *VINTAGES
    )
    partitioned_rows = (
        buckets.deal(long_rows) if buckets else long_rows.repartition(*PAIR_KEY)
    )
    wide_rows = partitioned_rows.groupBy(*MONTH_KEY, "origin").agg(
        expr("int(count_if(status = 'ok')) AS measures_ok"),
        *(
            expr(
                f"max(IF(measure_name = '{measure}', {vintage}, NULL)) AS {vintage}_{measure}"
            )
            for measure in MEASURES
            for vintage in VINTAGES
        ),
    )
    return wide_rows.filter("measures_ok > 0")


def assemble_panel(wide_rows: DataFrame) -> DataFrame:
    """Select the highest-priority row per month and fill calendar gaps; ``candidates`` counts the month's origins."""
    month_window = Window.partitionBy(MONTH_KEY)
    origin_priority = array_position(lit(list(ORIGIN_PREFERENCE)), col("origin"))
    ranked_rows = wide_rows.withColumns(
        {
            "choice": row_number().over(month_window.orderBy(origin_priority)),
            "candidates": count("*").over(month_window).cast("int"),
        }
    )
    preferred_rows = ranked_rows.filter("choice = 1").select(
        *MONTH_KEY, "origin", "candidates", *VALUE_COLUMNS
    )
    return fill_calendar(preferred_rows).withColumn(
        "candidates", expr("coalesce(candidates, 0)")
    )


def fill_calendar(df: DataFrame) -> DataFrame:
    """Add an all-null row for each missing month between the first and last month of a series and crop.

    Each row is exploded to cover the gap that follows it, which avoids joining a calendar table.
    """
    month_before_next = add_months(
        lead("report_month").over(build_pair_month_window()), -1
    )
    spans = df.withColumn("last_month", greatest(month_before_next, "report_month"))
    months = spans.select(
        "*",
        posexplode(month_range("report_month", "last_month")).alias(
            "step", "calendar_month"
        ),
    )
    return months.selectExpr(
        *PAIR_KEY,
        "calendar_month AS report_month",
        *(
            f"IF(step = 0, {name}, NULL) AS {name}"
            for name in df.columns
            if name not in MONTH_KEY
        ),
    )


def clean_loads(monthly_rows: DataFrame) -> DataFrame:
    """Return all loads of parsed reports, with non-finite values replaced by null."""
    return monthly_rows.select(
        *MONTH_KEY, "row_id", "origin", "loaded_at", *map(finite, VALUE_COLUMNS)
    )


def get_latest_rows(monthly_rows: DataFrame) -> DataFrame:
    """Return the latest load per series, crop and month. It fully replaces earlier loads, including with nulls."""
    return get_latest_per_key(
        clean_loads(monthly_rows), MONTH_KEY, "loaded_at", "row_id"
    )


def align_to_calendar(current_rows: DataFrame) -> DataFrame:
    """Fill calendar gaps in the current rows and flag months that have no values with ``all_missing``."""
    filled_rows = fill_calendar(
        current_rows.select(*MONTH_KEY, "origin", *VALUE_COLUMNS)
    )
    all_missing = count_non_null(VALUE_COLUMNS) == 0
    return filled_rows.select(
        *MONTH_KEY, "origin", all_missing.alias("all_missing"), *VALUE_COLUMNS
    )


def unpivot_measures(
    wide_rows: DataFrame, id_columns: Sequence[str], **prefixes: str
) -> DataFrame:
    """Unpivot each wide row to one row per measure. ``name=prefix`` creates column ``name`` from ``PREFIX_MEASURE``."""
    columns_by_measure = {
        measure: [f"{prefix}_{measure}" for prefix in prefixes.values()]
        for measure in MEASURES
    }
    return wide_rows.select(
        *id_columns, stack_entries(columns_by_measure, "measure_name", *prefixes)
    )
