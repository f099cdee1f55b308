"""Date expressions for report months, seasons, and UTC periods independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    make_date,
    sequence,
    unix_seconds,
)

from cropledger.domain import KNOWN_MISSING_MONTHS, SEASON_START_MONTH
from cropledger.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def month_number(date_col: ColumnOrName) -> Column:
    """Return a sequential month index, in which consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_range(first_month: ColumnOrName, last_month: ColumnOrName) -> Column:
    """Return an array of month start dates from ``first_month`` to ``last_month``, inclusive."""
    return sequence(first_month, last_month, expr("INTERVAL 1 MONTH"))


def known_missing_months() -> Column:
    """Return the months without a bulletin as an array in ascending order."""
    return array(*(expr(f"DATE '{month}'") for month in sorted(KNOWN_MISSING_MONTHS)))


def is_known_missing(report_month: ColumnOrName) -> Column:
    """Return whether ``report_month`` is a month in which no bulletin was issued."""
    return array_contains(known_missing_months(), as_column(report_month))


def is_season_start(report_month: ColumnOrName) -> Column:
    """Return whether ``report_month`` is the first month of a season (May)."""
    return F.month(report_month) == SEASON_START_MONTH


def season_year(report_month: ColumnOrName) -> Column:
    """Return the start year of the season containing ``report_month``."""
    return F.year(add_months(report_month, 1 - SEASON_START_MONTH))


def season_start(year: ColumnOrName) -> Column:
    """Return the first day of the season that starts in ``year``."""
    return make_date(year, lit(SEASON_START_MONTH), lit(1))


def season_label(start_year: ColumnOrName) -> Column:
    """Return the label of the season that starts in ``start_year``, such as ``1999/00``."""
    year = as_column(start_year)
    return concat(
        year.cast("string"), lit("/"), lpad(((year + 1) % 100).cast("string"), 2, "0")
    )


def period_number(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the ``period_seconds``-long bucket containing ``timestamp``, counted from the epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))
