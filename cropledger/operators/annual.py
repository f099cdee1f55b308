"""Build the annual table: each season's official figures, taken from the following May's report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from cropledger.domain import MEASURES, PAIR_KEY
from cropledger.functions.dates import (
    season_label,
    season_start,
    season_year,
    is_season_start,
)
from cropledger.functions.numbers import abandonment_rate, settled
from cropledger.operators.panel import clean_loads

ANNUAL_SCHEMA = """
    series_id bigint, crop string, report_month date, season string, yield double, yield_change double,
    planted_area double, harvested_area double, abandonment double"""

_OFFICIAL_VALUES = [f"year_minus_1_{measure}" for measure in MEASURES]
_OFFICIAL_FIGURES_SQL = ", ".join(
    f"year_minus_1_{measure} AS {measure}" for measure in MEASURES
)


def build_annual_basis(monthly_rows: DataFrame) -> DataFrame:
    """Build the annual table's input: each May's latest load, plus empty rows marking each pair's date range.

    The loads are scanned once. Each task shuffles one row per May and one for all of a pair's other months.
    """
    is_may = is_season_start("report_month")
    grouped = clean_loads(monthly_rows).groupBy(
        *PAIR_KEY, when(is_may, col("report_month")).alias("may")
    )
    date_ranges = grouped.agg(
        expr("array_distinct(array(min(report_month), max(report_month))) AS ends"),
        F.max(when(is_may, struct("loaded_at", "row_id", *_OFFICIAL_VALUES))).alias(
            "newest"
        ),
    )
    return date_ranges.select(
        *PAIR_KEY, explode("ends").alias("report_month"), "newest.*"
    )


def compute_annual_figures(panel: DataFrame) -> DataFrame:
    """Return one row per May in each pair's date range, given a panel or an annual basis.

    A May without a report is retained with null figures, so that ``yield_change`` always
    spans exactly one year.
    """
    has_official_values = is_season_start("report_month") & isnotnull(
        coalesce(*_OFFICIAL_VALUES)
    )
    year_entry = when(
        has_official_values,
        expr(f"struct(year(report_month), struct({_OFFICIAL_FIGURES_SQL}))"),
    )
    pairs = panel.groupBy(PAIR_KEY).agg(
        *_build_may_year_bounds(),
        map_from_entries(collect_list(year_entry)).alias("by_year"),
    )
    annual_rows = _explode_report_years(pairs).withColumns(
        {
            "official": expr("by_year[report_year]"),
            "year_before": expr("by_year[report_year - 1]"),
        }
    )
    return annual_rows.select(*_build_annual_columns())


def compute_annual_updates(loads: DataFrame) -> DataFrame:
    """Compute annual table updates from a stream of loads, keeping one small state row per key.

    A May load contributes to two keys: its own year and the next, whose ``yield_change`` depends on it, so no
    row needs another key's state. Every load also updates its pair's date range, which emits a placeholder for
    each May in it. Placeholders have ``is_stated`` false and must not overwrite a row where it is true.
    """
    year = F.year("report_month")
    target_years = when(
        is_season_start("report_month"), array(lit(None), year, year + 1)
    )
    load_sql = f"struct(loaded_at, row_id, {_OFFICIAL_FIGURES_SQL})"
    states = (
        clean_loads(loads)
        .withColumn("for_year", explode_outer(target_years))
        .groupBy(*PAIR_KEY, "for_year")
        .agg(
            *_build_may_year_bounds(),
            expr(
                f"max(IF(for_year = year(report_month), {load_sql}, NULL)) AS official"
            ),
            expr(
                f"max(IF(for_year > year(report_month), {load_sql}, NULL)) AS year_before"
            ),
        )
        .filter("for_year IS NULL OR official IS NOT NULL")
        .withColumns(
            {
                bound: coalesce("for_year", bound)
                for bound in ("first_year", "last_year")
            }
        )
    )
    return _explode_report_years(states).select(
        *_build_annual_columns(), isnotnull("for_year").alias("is_stated")
    )


def compute_season_totals(annual: DataFrame) -> DataFrame:
    """Aggregate all series by crop and season. Yield is area-weighted, and abandonment uses the summed areas."""
    totals = (
        annual.filter("planted_area > 0 AND harvested_area > 0 AND yield > 0")
        .groupBy("crop", "season")
        .agg(
            expr("count(*) AS series_count"),
            expr("sum(planted_area) AS planted_area"),
            expr("sum(harvested_area) AS harvested_area"),
            expr("sum(yield * harvested_area) / sum(harvested_area) AS yield"),
        )
    )
    return totals.withColumn(
        "abandonment", settled(abandonment_rate("planted_area", "harvested_area"))
    )


def _build_may_year_bounds() -> list[Column]:
    """Build aggregate expressions for the years of the first and last May in a group's date range."""
    return [
        (season_year(add_months(F.min("report_month"), -1)) + 1).alias("first_year"),
        season_year(F.max("report_month")).alias("last_year"),
    ]


def _explode_report_years(year_ranges: DataFrame) -> DataFrame:
    non_empty_ranges = year_ranges.filter("first_year <= last_year")
    return non_empty_ranges.withColumn(
        "report_year", explode(sequence("first_year", "last_year"))
    )


def _build_annual_columns() -> list[Column | str]:
    """Build the ``ANNUAL_SCHEMA`` columns from ``report_year`` and the ``official`` and ``year_before`` structs."""
    return [
        *PAIR_KEY,
        season_start("report_year").alias("report_month"),
        season_label(expr("report_year - 1")).alias("season"),
        "official.yield",
        expr("official.yield - year_before.yield AS yield_change"),
        "official.planted_area",
        "official.harvested_area",
        abandonment_rate("official.planted_area", "official.harvested_area").alias(
            "abandonment"
        ),
    ]
