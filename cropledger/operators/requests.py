"""Validate raw download requests and expand them into download tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    explode,
    expr,
    isnull,
    lit,
    regexp_extract,
    when,
    year,
)

from cropledger.domain import CROPS, FIRST_ARCHIVE_YEAR, LAST_ARCHIVE_YEAR, MONTH_KEY
from cropledger.functions import evaluate_once
from cropledger.functions.dates import is_known_missing, month_range, utc_date
from cropledger.operators.ranking import get_latest_per_key

_INTEGER_PATTERN = r"(?U)\A\s*([+-]?[0-9]+)\s*\z"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Set ``problem`` on invalid requests, and ``first_month``, ``last_month`` and ``crop_count`` on valid ones.

    Omitted arguments default to a range from the archive's first month to December of the request year.
    """
    year_bounds = (FIRST_ARCHIVE_YEAR, LAST_ARCHIVE_YEAR)
    parsed_requests = requests.withColumns(
        {
            "from_year": _parse_int_argument(
                "start_year", lit(FIRST_ARCHIVE_YEAR), *year_bounds
            ),
            "from_month": _parse_int_argument("start_month", lit(1), 1, 12),
            "to_year": _parse_int_argument(
                "end_year", year(utc_date("requested_at")), *year_bounds
            ),
            "to_month": _parse_int_argument("end_month", lit(12), 1, 12),
            "unknown_crops": array_except("crops", lit(list(CROPS))),
        }
    )
    problem = expr("""
        CASE WHEN crops IS NULL OR size(crops) = 0 OR size(unknown_crops) > 0 THEN 'bad_crop'
             WHEN from_year IS NULL OR to_year IS NULL THEN 'bad_year'
             WHEN from_month IS NULL OR to_month IS NULL THEN 'bad_month'
             WHEN to_year * 12 + to_month < from_year * 12 + from_month THEN 'end_before_start'
        END
    """)
    return parsed_requests.withColumn("problem", evaluate_once(problem)).selectExpr(
        *requests.columns,
        "problem",
        "IF(problem IS NULL, make_date(from_year, from_month, 1), NULL) AS first_month",
        "IF(problem IS NULL, make_date(to_year, to_month, 1), NULL) AS last_month",
        "IF(problem IS NULL, size(array_distinct(crops)), NULL) AS crop_count",
    )


def _parse_int_argument(
    column_name: str, default: Column, min_value: int, max_value: int
) -> Column:
    """Parse an integer argument, returning ``default`` if it is omitted and null if it is invalid or out of range."""
    parsed_value = regexp_extract(column_name, _INTEGER_PATTERN, 1).try_cast("int")
    return when(isnull(column_name), default).when(
        parsed_value.between(min_value, max_value), parsed_value
    )


def get_rejected_requests(validated_requests: DataFrame) -> DataFrame:
    """Return the rejected requests with their original values and ``problem``."""
    return validated_requests.filter("problem IS NOT NULL").drop(
        "first_month", "last_month", "crop_count"
    )


def expand_to_tasks(validated_requests: DataFrame) -> DataFrame:
    """Expand valid requests into one task per series, crop and month, keeping the latest request where they overlap.

    Months without a bulletin are kept, flagged as ``known_missing`` and given a null ``query_url``.
    """
    candidate_tasks = (
        validated_requests.filter("problem IS NULL")
        .withColumn("crop", explode(array_distinct("crops")))
        .withColumn("report_month", explode(month_range("first_month", "last_month")))
    )
    latest_tasks = get_latest_per_key(
        candidate_tasks, MONTH_KEY, "requested_at", "request_id"
    )
    return latest_tasks.withColumn(
        "known_missing", is_known_missing("report_month")
    ).selectExpr(
        *MONTH_KEY,
        "request_id",
        "known_missing",
        "IF(known_missing, NULL, base_url || '?date=' || left(string(report_month), 7)) AS query_url",
    )
