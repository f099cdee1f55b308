"""Parsing of numeric bulletin values, and arithmetic that returns null instead of raising errors."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, rlike, try_divide, when

from cropledger.functions import ColumnOrName, as_column

# Patterns for a lower-case table value: a decimal number or a "not available" marker.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?"
VALUE_PATTERN = rf"(?:nan?|{DECIMAL_PATTERN})"


def is_value(token: ColumnOrName) -> Column:
    """Return whether a lower-case token is a valid table value. ``1,012`` and ``3/`` are not."""
    return rlike(token, lit(rf"\A{VALUE_PATTERN}\z"))


def parse_value(token: ColumnOrName) -> Column:
    """Parse a table value as a double, returning null for ``na`` and ``nan``."""
    # Failed casts are slow, so skip non-numeric tokens: signs, decimal points and digits all sort before letters.
    token = as_column(token)
    return when(token.between("+", "a"), token.try_cast("double"))


def finite(name: str) -> Column:
    """Replace NaN and infinite values in column ``name`` with null, preserving the column name."""
    return expr(f"IF(abs(`{name}`) < double('inf'), `{name}`, NULL) AS `{name}`")


def settled(value: ColumnOrName) -> Column:
    """Round ``value`` to nine decimal places so that floating-point error does not affect comparisons."""
    return F.round(value, 9)


def count_non_null(column_names: Iterable[str]) -> Column:
    """Count the non-null values across the given columns in each row."""
    return expr(" + ".join(f"int(`{name}` IS NOT NULL)" for name in column_names))


def abandonment_rate(
    planted_area: ColumnOrName, harvested_area: ColumnOrName
) -> Column:
    """Return the percentage of planted area that was not harvested, or null if the planted area is zero."""
    return (1 - try_divide(harvested_area, planted_area)) * 100
