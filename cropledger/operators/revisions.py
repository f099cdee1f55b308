"""Revision analysis of estimates across reports. Every function takes the panel's current rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    desc,
    expr,
    lag,
    last,
    lead,
    median,
    month,
    percentile_approx,
    struct,
    when,
    year,
)

from cropledger.domain import MEASURE_KEY, MEASURES, MONTH_KEY, PAIR_KEY, VINTAGES
from cropledger.functions.dates import (
    month_number,
    season_label,
    season_start,
    season_year,
    is_season_start,
)
from cropledger.functions.numbers import settled
from cropledger.functions.reshape import stack_entries
from cropledger.operators.medians import SKETCH_ACCURACY, aggregate_with_median
from cropledger.operators.panel import build_pair_month_window, unpivot_measures
from cropledger.operators.ranking import get_top_n_per_key
from cropledger.session import materialize

# A yield that is off from its pair's median by more than this factor indicates a missing or extra digit.
OUTLIER_FACTOR = 3

_CALENDAR_MONTH_KEY = ["crop", "measure_name", "calendar_month"]


def unpivot_season_estimates(panel: DataFrame) -> DataFrame:
    """Unpivot to one row per estimate, with its season and the month offset into that season when it was made."""
    report_season = season_year("report_month")
    month_offset = month_number("report_month") - month_number(
        season_start(report_season)
    )
    measures = unpivot_measures(
        panel.withColumns({"own_season": report_season, "own_month": month_offset}),
        [*MONTH_KEY, "own_season", "own_month"],
        **{vintage: vintage for vintage in VINTAGES},
    )
    by_vintage = stack_entries(
        {vintage: [vintage] for vintage in VINTAGES}, "vintage", "estimate"
    )
    estimates = measures.select("*", by_vintage).filter("estimate IS NOT NULL")
    season_lag = (
        "CASE vintage WHEN 'year_minus_2' THEN 2 WHEN 'year_minus_1' THEN 1 ELSE 0 END"
    )
    return estimates.select(
        *MEASURE_KEY,
        "vintage",
        season_label(expr(f"own_season - {season_lag}")).alias("season"),
        expr(
            f"own_month + 12 * {season_lag} - int(vintage = 'current_year_last_month') AS season_month"
        ),
        "estimate",
        expr("own_month = 0 AND vintage = 'year_minus_1' AS official"),
    )


def flag_implausible(panel: DataFrame) -> DataFrame:
    """Validate the three measures and return one row per report, vintage and failed check (``problem``)."""
    positive_yield = expr(
        "IF(current_year_current_month_yield > 0, current_year_current_month_yield, NULL)"
    )
    vintage_cols = {
        vintage: [f"{vintage}_{measure}" for measure in MEASURES]
        for vintage in VINTAGES
    }
    yield_in_range = (
        f"yield BETWEEN typical / {OUTLIER_FACTOR} AND typical * {OUTLIER_FACTOR}"
    )
    checks = {
        "negative_value": ["least(planted_area, harvested_area, yield) < 0"],
        "zero_planted": ["planted_area = 0"],
        "harvested_over_planted": ["harvested_area > planted_area"],
        "yield_off_scale": [f"yield > 0 AND NOT {yield_in_range}"],
    }
    return (
        panel.withColumn(
            "typical", median(positive_yield).over(Window.partitionBy(PAIR_KEY))
        )
        .select(
            *MONTH_KEY, "typical", stack_entries(vintage_cols, "vintage", *MEASURES)
        )
        .select(
            *MONTH_KEY,
            "vintage",
            stack_entries(checks, "problem", "applies"),
            *MEASURES,
        )
        .filter("applies")
        .drop("applies")
    )


def find_projection_mismatches(panel: DataFrame) -> DataFrame:
    """Return rows where a report's last-month value differs from the projection in the previous month's report."""
    with_previous = _with_adjacent_report(
        panel, "current_year_current_month", months_later=-1
    )
    comparisons = unpivot_measures(
        with_previous.filter(~is_season_start("report_month")),
        MONTH_KEY,
        original_value="other",
        repeated_value="current_year_last_month",
    )
    return comparisons.filter("original_value <> repeated_value")


def compare_restated_finals(panel: DataFrame) -> DataFrame:
    """Compare each season's official figures with their restatement in the next May report."""
    may_reports = _with_adjacent_report(
        panel.filter(is_season_start("report_month")), "year_minus_2", months_later=12
    )
    comparisons = unpivot_measures(
        may_reports.withColumn("season", season_label(year("report_month") - 1)),
        [*PAIR_KEY, "season"],
        official_value="year_minus_1",
        restated_value="other",
    )
    return comparisons.filter(
        "official_value IS NOT NULL AND restated_value IS NOT NULL"
    ).selectExpr(
        "*",
        "restated_value - official_value AS revision",
        "try_divide(restated_value - official_value, official_value) * 100 AS revision_pct",
    )


def compute_projection_errors(panel: DataFrame) -> DataFrame:
    """Compute percentage errors of projections against official figures, per crop, measure and calendar month."""
    # In descending order, the last May in the preceding frame is the first May after the current row's month.
    desc_window = Window.partitionBy(PAIR_KEY).orderBy(desc("report_month"))
    future_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    official = struct(
        "report_month", *(f"year_minus_1_{measure}" for measure in MEASURES)
    )
    next_may = last(
        when(is_season_start("report_month"), official), ignorenulls=True
    ).over(future_window)
    has_final_report = expr("next_may.report_month <= add_months(report_month, 12)")
    finalized = panel.withColumn("next_may", next_may).filter(has_final_report)
    comparisons = unpivot_measures(
        finalized.withColumn("calendar_month", month("report_month")),
        ["crop", "calendar_month"],
        projection="current_year_current_month",
        final="next_may.year_minus_1",
    )
    errors = comparisons.filter("projection > 0 AND final > 0").withColumn(
        "error", expr("abs(try_divide(projection - final, final) * 100)")
    )
    summary = aggregate_with_median(
        materialize(errors),
        _CALENDAR_MONTH_KEY,
        "error",
        expr("count(*) AS pairs"),
        expr("count_if(projection < final) AS too_low"),
        expr("count_if(projection > final) AS too_high"),
        expr("avg(error) AS mean_abs_error"),
        expr("sqrt(avg(error * error)) AS rms_error"),
    )
    return summary.withColumnRenamed("median", "median_abs_error").select(
        *_CALENDAR_MONTH_KEY,
        "pairs",
        "too_low",
        "too_high",
        "mean_abs_error",
        "median_abs_error",
        "rms_error",
    )


def get_top_revisions(panel: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` largest relative projection revisions per crop, measure and report year."""
    group_key = ["crop", "measure_name", "report_year"]
    revisions = (
        _compute_monthly_revisions(panel)
        .filter("old_value <> new_value")
        .withColumns(
            {"change_pct": settled("change_pct"), "report_year": year("report_month")}
        )
    )
    top_n = get_top_n_per_key(
        revisions, group_key, "abs(change_pct) DESC, series_id, report_month", n
    )
    return top_n.select(
        *group_key,
        "rank_no",
        "series_id",
        "report_month",
        "old_value",
        "new_value",
        "change_pct",
    )


def estimate_revision_quantiles(panel: DataFrame) -> DataFrame:
    """Compute approximate quantiles of absolute percentage revisions per crop, measure and calendar month."""
    revision_stats = (
        _compute_monthly_revisions(panel)
        .withColumn("calendar_month", month("report_month"))
        .groupBy(_CALENDAR_MONTH_KEY)
        .agg(
            expr("count(*) AS revisions"),
            percentile_approx(
                F.abs("change_pct"), [0.5, 0.9, 0.99], SKETCH_ACCURACY
            ).alias("quantiles"),
        )
    )
    return revision_stats.selectExpr(
        *_CALENDAR_MONTH_KEY,
        "revisions",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )


def _compute_monthly_revisions(panel: DataFrame) -> DataFrame:
    comparisons = unpivot_measures(
        panel,
        MONTH_KEY,
        old_value="current_year_last_month",
        new_value="current_year_current_month",
    )
    return comparisons.filter("old_value > 0 AND new_value > 0").withColumn(
        "change_pct", expr("try_divide(new_value - old_value, old_value) * 100")
    )


def _with_adjacent_report(df: DataFrame, vintage: str, months_later: int) -> DataFrame:
    """Add ``other_MEASURE`` from the adjacent row's ``vintage``, or null unless its offset is ``months_later``."""
    offset_fn = lead if months_later > 0 else lag
    window = build_pair_month_window()
    is_expected_month = offset_fn("report_month").over(window) == add_months(
        "report_month", months_later
    )
    return df.withColumns(
        {
            f"other_{name}": when(
                is_expected_month, offset_fn(f"{vintage}_{name}").over(window)
            )
            for name in MEASURES
        }
    )
