"""Worksheet cell references in A1 notation."""

from pyspark.sql import Column
from pyspark.sql.functions import char, concat, concat_ws, floor, isnotnull, when

from cropledger.functions import ColumnOrName, as_column


def column_letters(col_no: ColumnOrName) -> Column:
    """Convert a zero-based column index to letters: 0 is A, 26 is AA, 255 is IV and 702 is AAA."""
    col_index = as_column(col_no)
    # For each of the three letter positions: the first column index that uses it, and its base-26 place value.
    letters = (
        when(
            col_index >= min_index,
            char(floor((col_index - min_index) / place_value) % 26 + ord("A")),
        )
        for min_index, place_value in ((702, 676), (26, 26), (0, 1))
    )
    return concat_ws("", *letters)


def cell_address(row_no: ColumnOrName, col_no: ColumnOrName) -> Column:
    """Return an A1-style cell address such as ``C12``, or null if the row or column is null."""
    return when(
        isnotnull(col_no),
        concat(column_letters(col_no), as_column(row_no).cast("string")),
    )
