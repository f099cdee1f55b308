"""Field parsing for delimited files whose column count is known only from each file's header."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    when,
)

from cropledger.functions import ColumnOrName

# Field delimiters used by spreadsheet programs, depending on locale and export format.
DELIMITERS = ",;\t"

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def detect_delimiter(text: ColumnOrName) -> Column:
    """Return the first ``DELIMITERS`` character that occurs in ``text``, defaulting to a comma."""
    return coalesce(regexp_substr(text, lit(f"[{DELIMITERS}]")), lit(","))


def split_fields(line: ColumnOrName, delimiter: Column) -> Column:
    """Split a line into fields, preserving their quotes. ``delimiter`` must be one of ``DELIMITERS``."""
    patterns = (
        when(delimiter == sep, rf"\G({_QUOTED_FIELD_PATTERN}|[^{sep}]*+){sep}")
        for sep in DELIMITERS
    )
    return regexp_extract_all(concat(line, delimiter), coalesce(*patterns), 1)


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(_is_quoted(field), replace(inner, lit('""'), lit('"'))).otherwise(field)


def is_unclosed(field: Column) -> Column:
    """Return whether a field has an unterminated quote, as happens when a cell contains a line break."""
    return field.startswith('"') & ~_is_quoted(field)


def _is_quoted(field: Column) -> Column:
    return field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
