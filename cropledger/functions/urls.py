"""URL resolution per RFC 3986, section 5.2, using built-in expressions. No percent-encoding or decoding is done."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from cropledger.functions import ColumnOrName, as_column

_SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN_PATTERN = rf"\A(?:{_SCHEME_PATTERN})?+(?://[^/?#]*+)?+"
_URL_PARTS_PATTERN = rf"(?s)({_ORIGIN_PATTERN})([^?#]*)(.*)"
_DOT_SEGMENT_PATTERN = rf"{_ORIGIN_PATTERN}(?:[^?#]*/)?\.\.?(?:[/?#]|\z)"


def resolve_url(base_url: ColumnOrName, href: ColumnOrName) -> Column:
    """Resolve ``href`` against ``base_url`` and return the absolute URL."""
    href = as_column(href)

    def extract_base(pattern: str, group: int = 0) -> Column:
        return regexp_extract(base_url, pattern, group)

    base_dir = concat(
        extract_base(_ORIGIN_PATTERN),
        extract_base(rf"{_ORIGIN_PATTERN}([^?#]*)/", 1),
        lit("/"),
    )
    prefix = (
        when(href.startswith("//"), extract_base(rf"\A{_SCHEME_PATTERN}"))
        .when(href.startswith("/"), extract_base(_ORIGIN_PATTERN))
        .when(href.rlike(rf"\A{_SCHEME_PATTERN}"), "")
        .otherwise(base_dir)
    )
    # Transforming a single-element array binds the concatenated URL to a lambda variable, so it is evaluated once.
    normalized_url = transform(array(concat(prefix, href)), _remove_dot_segments)[0]
    return (
        when(
            (href == "") | href.startswith("#"), concat(extract_base(r"\A[^#]*"), href)
        )
        .when(href.startswith("?"), concat(extract_base(r"\A[^?#]*"), href))
        .otherwise(normalized_url)
    )


def _remove_dot_segments(url: Column) -> Column:
    origin, path, suffix = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    # Drop leading dot segments, which have no parent to resolve to. A trailing dot segment denotes a directory.
    path = regexp_replace(
        regexp_replace(path, r"\A(?:\.\.?(?:/|\z))++", ""), r"/\.\.?\z", "$0/"
    )
    resolved_path = aggregate(
        regexp_extract_all(path, lit(r"/[^/]*|[^/]+"), 0), lit(""), _apply_path_segment
    )
    return when(
        url.rlike(_DOT_SEGMENT_PATTERN), concat(origin, resolved_path, suffix)
    ).otherwise(url)


def _apply_path_segment(path: Column, segment: Column) -> Column:
    return (
        when(segment == "/.", path)
        .when(segment == "/..", regexp_extract(path, r"(?s)\A(.*)/", 1))
        .otherwise(concat(path, segment))
    )
