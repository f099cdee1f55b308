"""Prepare the data, labels and positions for the annual table's three charts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bround,
    expr,
    format_string,
    isnotnull,
    row_number,
    when,
    year,
)

from cropledger.domain import MONTH_KEY
from cropledger.functions.numbers import settled
from cropledger.operators.panel import build_pair_month_window

# Offset of a value label from its point or bar, in data units.
AREA_LABEL_OFFSET = 0.5
YIELD_LABEL_OFFSET = 10
BAR_LABEL_OFFSET = 1

# The abandonment chart's axis only has room for tick labels across this many bars.
MAX_BARS_ON_AXIS = 35


def build_area_points(annual: DataFrame, first_year: int) -> DataFrame:
    """Return planted and harvested areas from ``first_year`` onward, with labels above and below their lines."""
    return annual.filter(year("report_month") >= first_year).selectExpr(
        *MONTH_KEY,
        "right(season, 5) AS tick_label",
        "planted_area",
        "harvested_area",
        f"planted_area + {AREA_LABEL_OFFSET} AS planted_label_y",
        f"harvested_area - {AREA_LABEL_OFFSET} AS harvested_label_y",
    )


def build_yield_points(annual: DataFrame) -> DataFrame:
    """Return yields with integer labels and a tick label on every other season, starting with the second."""
    label_y = f"try_add(try_cast(yield AS bigint), {YIELD_LABEL_OFFSET})"
    return _with_position(annual).selectExpr(
        *MONTH_KEY,
        "yield",
        f"{label_y} - {YIELD_LABEL_OFFSET} AS yield_label",
        f"{label_y} AS label_y",
        "IF(position % 2 = 1, season, NULL) AS tick_label",
    )


def build_abandonment_bars(annual: DataFrame) -> DataFrame:
    """Return abandonment with two-decimal labels and a tick label on every other season, starting with the first."""
    # Round half to even; a rate that rounds to zero loses its sign.
    rounded = bround(settled("abandonment"), 2)
    return _with_position(annual).select(
        *MONTH_KEY,
        expr("position AS bar_x"),
        "abandonment",
        when(isnotnull("abandonment"), format_string("%.2f", rounded)).alias(
            "bar_label"
        ),
        expr(f"abandonment + {BAR_LABEL_OFFSET} AS label_y"),
        expr(
            f"IF(position % 2 = 0 AND position < {MAX_BARS_ON_AXIS}, season, NULL) AS tick_label"
        ),
    )


def _with_position(annual: DataFrame) -> DataFrame:
    return annual.withColumn(
        "position", row_number().over(build_pair_month_window()) - 1
    )
