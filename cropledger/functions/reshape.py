"""Reshaping between the panel's wide and long formats. Values are SQL expressions, usually column names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def stack_entries(
    entries: Mapping[str, Sequence[str]], label_col: str, *value_cols: str
) -> Column:
    """Unpivot ``entries`` into one row each, with the label in ``label_col`` and the values in ``value_cols``."""
    rows = ", ".join(
        ", ".join([f"'{label}'", *values]) for label, values in entries.items()
    )
    return expr(
        f"stack({len(entries)}, {rows}) AS ({', '.join([label_col, *value_cols])})"
    )


def select_by_label(label_col: str, values: Mapping[str, object]) -> Column:
    """Look up each row's ``label_col`` in ``values``, returning null for unmapped labels."""
    cases = " ".join(f"WHEN '{label}' THEN {value}" for label, value in values.items())
    return expr(f"CASE {label_col} {cases} END")
