"""Text helpers. Whitespace handling is Unicode-aware, so it includes tabs and non-breaking spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    substring_index,
)

from cropledger.functions import ColumnOrName


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return regexp_extract(text, r"(?Us)\A\s*+(.*\S)?", 1)


def tokens(text: ColumnOrName) -> Column:
    """Split ``text`` on whitespace into non-empty tokens."""
    return regexp_extract_all(text, lit(r"(?U)\S+"), 0)


def remove_substring(text: ColumnOrName, substring: str) -> Column:
    """Remove every occurrence of ``substring`` from ``text``."""
    return replace(text, lit(substring))


def normalize_table_text(body: ColumnOrName) -> Column:
    """Lower-case a report's text, normalize line endings to LF, and remove ``*`` and ``:``.

    Asterisks mark projections and colons draw the table borders; neither carries data.
    """
    line_feed = lit("\n")
    lf_text = replace(replace(body, lit("\r\n"), line_feed), lit("\r"), line_feed)
    return remove_substring(remove_substring(lower(lf_text), "*"), ":")


def file_name(path: ColumnOrName) -> Column:
    """Return the part of ``path`` after the last slash, or the whole path if it has none."""
    return substring_index(path, "/", -1)


def digest(text: ColumnOrName) -> Column:
    """Return the SHA-256 hash of ``text``, used in comparisons to avoid shuffling full texts."""
    return sha2(text, 256)
