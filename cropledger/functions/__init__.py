"""Column expressions: each function takes columns or column names and returns a column."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, from_json, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column`` if needed, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode nested lists and dicts as a single literal in the query plan, regardless of their size."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once, in place. Use only as a top-level column.

    Spark would otherwise inline the expression into a downstream filter, or move it into an aggregation
    that runs without codegen. Exploding a single-element array acts as an optimizer barrier.
    """
    return explode(array(expr))
