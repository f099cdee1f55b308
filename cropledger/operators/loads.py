"""Panel load history: reloads, corrections and point-in-time lookups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    expr,
    last,
    regexp_extract,
    when,
)

from cropledger.domain import MEASURES, MONTH_KEY, PAIR_KEY, VALUE_COLUMNS
from cropledger.functions.dates import season_label, season_start, utc_date
from cropledger.functions.numbers import finite
from cropledger.functions.reshape import select_by_label
from cropledger.operators.joins import join_aggregate
from cropledger.operators.panel import clean_loads
from cropledger.operators.ranking import get_latest_per_key
from cropledger.operators.versions import collapse_versions, slice_hot_keys

_VALUES_STRUCT_SQL = f"struct({', '.join(VALUE_COLUMNS)})"

# The vintage holding a season's values in its own twelve monthly reports, the next twelve, and the twelve after.
_VINTAGE_BY_AGE = ("current_year_current_month", "year_minus_1", "year_minus_2")


def find_reloaded_months(monthly_rows: DataFrame) -> DataFrame:
    """Find months loaded more than once. One variant means identical reloads; several mean conflicting values."""
    reloaded = (
        monthly_rows.select(*MONTH_KEY, "row_id", "origin", "loaded_at")
        .distinct()
        .groupBy(MONTH_KEY)
        .agg(
            expr("count(*) AS loads"),
            expr("array_join(sort_array(collect_set(origin)), ',') AS origins"),
            expr("max(struct(loaded_at, row_id)).row_id AS newest_row_id"),
        )
        .filter("loads > 1")
    )
    # Count variants separately so the twelve value columns are shuffled once instead of three times.
    distinct_values = (
        clean_loads(monthly_rows).select(*MONTH_KEY, *VALUE_COLUMNS).distinct()
    )
    variants = distinct_values.groupBy(MONTH_KEY).agg(expr("count(*) AS variants"))
    return reloaded.join(variants, MONTH_KEY).select(
        *MONTH_KEY, "loads", "origins", "variants", "newest_row_id"
    )


def build_row_history(
    monthly_rows: DataFrame, rows_per_slice: int | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each month's twelve values, with validity periods and changed-value counts."""
    slices = slice_hot_keys(
        monthly_rows, MONTH_KEY, "loaded_at", "row_id", rows_per_slice
    )
    loads = clean_loads(monthly_rows).withColumn("state", expr(_VALUES_STRUCT_SQL))
    change_count_sql = " + ".join(
        f"int(NOT state.{name} <=> previous_state.{name})" for name in VALUE_COLUMNS
    )
    return collapse_versions(
        loads, MONTH_KEY, "loaded_at", "row_id", slices
    ).selectExpr(
        *MONTH_KEY,
        "version_no",
        "row_id",
        "valid_from",
        "valid_to",
        "row_count AS loads",
        f"IF(version_no > 1, {change_count_sql}, NULL) AS changed_values",
        "state.*",
    )


def compare_panels(previous_panel: DataFrame, current_panel: DataFrame) -> DataFrame:
    """Label each row of the current panel with its ``change_kind`` relative to a previous snapshot."""
    previous_rows = previous_panel.selectExpr(
        *MONTH_KEY,
        "row_id AS earlier_row_id",
        f"{_VALUES_STRUCT_SQL} AS earlier_values",
    )
    return current_panel.join(previous_rows, MONTH_KEY, "left").selectExpr(
        *MONTH_KEY,
        "row_id",
        "origin",
        f"""
        CASE WHEN earlier_row_id IS NULL THEN 'inserted'
             WHEN earlier_row_id = row_id THEN 'kept'
             WHEN earlier_values = {_VALUES_STRUCT_SQL} THEN 'unchanged'
             ELSE 'updated'
        END AS change_kind
        """,
        *VALUE_COLUMNS,
    )


def get_estimates_as_of_publication(
    published_figures: DataFrame, monthly_rows: DataFrame
) -> DataFrame:
    """For each published area or yield, return the panel's latest estimate loaded before the publication date."""
    start_year = regexp_extract("season", r"\A(\d{1,4})/", 1).try_cast("int")
    figures = published_figures.filter(col("statistic").isin(*MEASURES)).withColumns(
        {
            "published": finite("amount"),
            "start_year": when(season_label(start_year) == col("season"), start_year),
        }
    )
    lookup_key = [*PAIR_KEY, "start_year", "published_on"]
    lookups = figures.filter("start_year IS NOT NULL").select(lookup_key).distinct()

    reports = _join_reports_as_of(lookups, monthly_rows)
    estimates = reports.groupBy(lookup_key).agg(
        *(_get_latest_estimate(measure).alias(measure) for measure in MEASURES)
    )
    estimate = select_by_label("statistic", {measure: measure for measure in MEASURES})
    with_estimates = join_aggregate(figures, estimates, lookup_key, "left").withColumn(
        "answer", estimate
    )
    return with_estimates.select("figure_id", "published", "answer.*")


def _get_latest_estimate(measure: str) -> Column:
    estimate = f"array({', '.join(f'known.{vintage}_{measure}' for vintage in _VINTAGE_BY_AGE)})[age DIV 12]"
    return expr(f"""
        max_by(struct(known.row_id, report_month, {estimate} AS estimate), age) FILTER (WHERE {estimate} IS NOT NULL)
    """)


def _join_reports_as_of(lookups: DataFrame, monthly_rows: DataFrame) -> DataFrame:
    """Join each lookup to the reports covering its season, adding their ``age`` in months and latest ``known`` load.

    This as-of join avoids generating candidate pairs by unioning lookups and loads into one timeline per
    report month. Only each day's last load can match, so the number of days bounds the partition size.
    """
    monthly_lookups = lookups.withColumn(
        "age", expr(f"explode(sequence(0, {12 * len(_VINTAGE_BY_AGE) - 1}))")
    ).withColumns(
        {
            "report_month": add_months(season_start("start_year"), "age"),
            "day": col("published_on"),
        }
    )
    loads = clean_loads(monthly_rows).withColumn(
        "day", date_add(utc_date("loaded_at"), 1)
    )
    estimate_columns_sql = ", ".join(
        f"{vintage}_{measure}" for vintage in _VINTAGE_BY_AGE for measure in MEASURES
    )
    latest_daily_loads = get_latest_per_key(
        loads, [*MONTH_KEY, "day"], "loaded_at", "row_id"
    ).selectExpr(*MONTH_KEY, "day", f"struct(row_id, {estimate_columns_sql}) AS known")
    as_of_window = Window.partitionBy(MONTH_KEY).orderBy("day")
    return (
        monthly_lookups.unionByName(latest_daily_loads, allowMissingColumns=True)
        .withColumn("known", last("known", ignorenulls=True).over(as_of_window))
        .filter("age IS NOT NULL AND known IS NOT NULL")
    )
