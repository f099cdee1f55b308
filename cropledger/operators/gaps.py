"""Completeness checks on the panel's calendar: gap detection and imputation of missing projections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    last,
    lead,
    row_number,
    when,
)

from cropledger.domain import (
    FIRST_ARCHIVE_YEAR,
    KNOWN_MISSING_MONTHS,
    MEASURE_KEY,
    MEASURES,
    MONTH_KEY,
    PAIR_KEY,
    VALUE_COLUMNS,
)
from cropledger.functions.dates import (
    is_known_missing,
    known_missing_months,
    month_number,
    season_year,
    is_season_start,
)
from cropledger.functions.numbers import count_non_null
from cropledger.functions.reshape import select_by_label
from cropledger.operators.panel import build_pair_month_window, unpivot_measures


def find_panel_issues(panel: DataFrame) -> DataFrame:
    """Find months in a newly assembled panel that have multiple origins or are unexpectedly empty."""
    is_unexplained_gap = (count_non_null(VALUE_COLUMNS) == 0) & ~is_known_missing(
        "report_month"
    )
    issues = array(
        when(expr("candidates > 1"), "several_origins"),
        when(is_unexplained_gap, "empty_month"),
    )
    return panel.select(
        *MONTH_KEY,
        "origin",
        "candidates",
        explode(array_compact(issues)).alias("finding"),
    )


def find_duplicate_months(panel: DataFrame) -> DataFrame:
    """Find duplicate (series, crop, month) keys. This key must be unique in a panel."""
    return panel.groupBy(MONTH_KEY).count().filter("count > 1")


def check_latest_gaps(calendar: DataFrame) -> DataFrame:
    """Check that each pair's latest empty months are exactly the known-missing months in its date range.

    Earlier gaps don't fail the check, because the manually entered years only have data for May.
    """
    pairs = calendar.groupBy(PAIR_KEY).agg(
        expr("min(report_month) AS first_month"),
        expr("max(report_month) AS last_month"),
        expr(
            "sort_array(collect_list(report_month) FILTER (WHERE all_missing), false) AS latest_first"
        ),
    )
    expected = F.filter(
        known_missing_months(),
        lambda month: month.between(col("first_month"), col("last_month")),
    )
    return pairs.withColumn("expected", expected).selectExpr(
        *PAIR_KEY,
        "first_month",
        "last_month",
        "size(latest_first) AS empty_months",
        f"array_join(CAST(reverse(slice(latest_first, 1, {len(KNOWN_MISSING_MONTHS)})) AS array<string>), ',')"
        " AS last_empty",
        "size(expected) AS expected_gaps",
        "reverse(slice(latest_first, 1, size(expected))) = expected AS passes",
    )


def find_unexplained_gaps(calendar: DataFrame) -> DataFrame:
    """Find ranges of consecutive empty months that the archive is expected to cover."""
    empty_months = calendar.filter(
        f"all_missing AND year(report_month) >= {FIRST_ARCHIVE_YEAR}"
    ).filter(~is_known_missing("report_month"))
    # Gaps and islands: month number minus row number is constant across consecutive months.
    gap_id = month_number("report_month") - row_number().over(build_pair_month_window())
    return (
        empty_months.withColumn("run", gap_id)
        .groupBy(*PAIR_KEY, "run")
        .agg(
            expr("min(report_month) AS gap_start"),
            expr("max(report_month) AS gap_end"),
            expr("int(count(*)) AS gap_months"),
            count_if(is_season_start("report_month")).cast("int").alias("mays_lost"),
        )
        .drop("run")
    )


def get_months_without_bulletin(calendar: DataFrame) -> DataFrame:
    """Return the panel rows for known-missing months, each with its count of non-null values."""
    known_missing = calendar.filter(is_known_missing("report_month"))
    return known_missing.select(
        *MONTH_KEY, "origin", count_non_null(VALUE_COLUMNS).alias("value_count")
    )


def get_first_workbook_months(calendar: DataFrame, num_months: int) -> DataFrame:
    """Return up to ``num_months`` rows per pair, starting at its first workbook and ending no later than its last."""
    pair_window = Window.partitionBy(PAIR_KEY)
    workbook_month = expr("IF(origin = 'xls', report_month, NULL)")
    month_no = (
        month_number("report_month")
        - F.min(month_number(workbook_month)).over(pair_window)
        + 1
    )
    numbered = calendar.withColumns(
        {"month_no": month_no, "last_workbook": F.max(workbook_month).over(pair_window)}
    )
    in_period = numbered.filter(
        f"month_no BETWEEN 1 AND {num_months} AND report_month <= last_workbook"
    )
    return in_period.select(*MONTH_KEY, "month_no", "origin", *VALUE_COLUMNS)


def recover_projections(calendar: DataFrame) -> DataFrame:
    """Impute each missing projection from another report in the same season.

    Backfill from the next report, which repeats the projection in its last-month column. Otherwise,
    forward-fill the season's most recent projection.
    """
    month_window = build_pair_month_window()
    fill_columns = {}
    for measure in MEASURES:
        projection_col = f"current_year_current_month_{measure}"
        dated_projection = expr(
            f"IF({projection_col} IS NULL, NULL, struct(report_month, {projection_col} AS projection))"
        )
        fill_columns[f"repeated_{measure}"] = lead(
            f"current_year_last_month_{measure}"
        ).over(month_window)
        fill_columns[f"earlier_{measure}"] = last(
            dated_projection, ignorenulls=True
        ).over(month_window)
    missing = unpivot_measures(
        calendar.withColumns(fill_columns),
        MONTH_KEY,
        projection="current_year_current_month",
        repeated="repeated",
        earlier="earlier",
    ).filter("projection IS NULL")

    next_month = add_months("report_month", 1)
    recovered_by = (
        when(isnotnull("repeated") & ~is_season_start(next_month), "next_report")
        .when(
            season_year("earlier.report_month") == season_year("report_month"),
            "carried_forward",
        )
        .otherwise("none")
    )
    value = select_by_label(
        "recovered_by",
        {"next_report": "repeated", "carried_forward": "earlier.projection"},
    )
    source_month = select_by_label(
        "recovered_by",
        {"next_report": "next_month", "carried_forward": "earlier.report_month"},
    )
    return missing.withColumns(
        {"recovered_by": recovered_by, "next_month": next_month}
    ).select(
        *MEASURE_KEY,
        value.alias("recovered_value"),
        "recovered_by",
        source_month.alias("source_month"),
    )
