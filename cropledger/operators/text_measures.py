"""Parsing of the three measures from saved text sections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    forall,
    isnull,
    lit,
    regexp_extract,
    replace,
    when,
)

from cropledger.domain import VINTAGES
from cropledger.functions.numbers import is_value, parse_value
from cropledger.functions.text import normalize_table_text, tokens
from cropledger.operators.rule_lookup import filter_rules_by_kind, with_effective_rules
from cropledger.operators.saved_files import get_latest_saves, filter_saved_texts
from cropledger.sources.rules import LabelRule


def find_measure_lines(sections: DataFrame, rules: Sequence[LabelRule]) -> DataFrame:
    """Return one row per section and measure that has a rule, with the first line matching its label.

    ``line_no`` and ``line_text`` replace ``body`` and are null if no line matches.
    """
    normalized = sections.withColumn("plain_text", normalize_table_text("body"))
    text_rules = filter_rules_by_kind(rules, "txt")
    # Spark compiles a literal regex once, but recompiles a regex from a column whenever it changes between rows.
    match_exprs = (
        when(col("line_pattern") == pattern, regexp_extract("plain_text", pattern, 0))
        for pattern in sorted({rule.line_pattern for rule in text_rules})
    )
    matches = with_effective_rules(normalized, text_rules).withColumn(
        "whole_line", coalesce(*match_exprs, lit(""))
    )
    passthrough_cols = (name for name in sections.columns if name != "body")
    return matches.select(
        *passthrough_cols,
        "measure_name",
        "rule_id",
        "strip_words",
        *build_line_columns(),
    )


def build_line_columns() -> list[Column]:
    """Build ``line_no`` and ``line_text`` from ``whole_line``, the matched line of ``plain_text`` (empty if none)."""
    return [
        F.expr(
            r"IF(whole_line <> '', int(array_position(split(plain_text, '\n'), whole_line)), NULL) AS line_no"
        ),
        F.expr(
            r"IF(whole_line <> '', regexp_replace(whole_line, r'(?U)\A\s+', ''), NULL) AS line_text"
        ),
    ]


def get_latest_measure_lines(
    saved_files: DataFrame, rules: Sequence[LabelRule]
) -> DataFrame:
    """Return the measure lines of each text's latest save. Only those lines are shuffled, not the full texts."""
    return get_latest_saves(
        find_measure_lines(filter_saved_texts(saved_files), rules), "measure_name"
    )


def parse_measure_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the four vintages, parsed from each line after stripping its label."""
    value_text = aggregate(
        "strip_words", "line_text", lambda text, word: replace(text, word)
    )
    tokenized = lines.withColumn("tokens", tokens(value_text))
    status = (
        when(isnull("line_text"), "label_missing")
        .when(F.expr("size(tokens) NOT IN (3, 4)"), "bad_count")
        .when(forall("tokens", is_value), "ok")
        .otherwise("bad_number")
    )
    validated = tokenized.withColumn("status", status).withColumn(
        "tokens", F.expr("IF(status = 'ok', tokens, NULL)")
    )
    return validated.withColumns(parse_vintages("tokens")).drop("tokens", "strip_words")


def parse_vintages(tokens_col: str) -> dict[str, Column]:
    """Parse an array of three or four table values into one column per vintage.

    A season's first report has no last-month projection, so that vintage is null when there are three values.
    """
    token_exprs = (
        f"get({tokens_col}, 0)",
        f"get({tokens_col}, 1)",
        f"IF(size({tokens_col}) = 4, get({tokens_col}, 2), NULL)",
        f"try_element_at({tokens_col}, -1)",
    )
    return {
        vintage: parse_value(F.expr(expr))
        for vintage, expr in zip(VINTAGES, token_exprs, strict=True)
    }
