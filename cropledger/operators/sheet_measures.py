"""Parsing of the three measures from saved worksheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exists, expr, isnull, lower, transform, when

from cropledger.domain import VINTAGES
from cropledger.functions import ColumnOrName
from cropledger.functions.numbers import is_value, parse_value
from cropledger.functions.text import trim_whitespace, remove_substring
from cropledger.operators.grids import Grids
from cropledger.operators.rule_lookup import filter_rules_by_kind, with_effective_rules
from cropledger.sources.rules import LabelRule


def parse_worksheets(
    workbooks: DataFrame, grids: Grids, rules: Sequence[LabelRule]
) -> DataFrame:
    """Return one row per workbook and measure that has a rule, with ``status``, the four vintages and ``evidence``.

    Each measure is read from the first row with its label in the grid's first column, and the vintages
    are the grid's last four columns. A grid whose width differs from the rule's is rejected, since its
    columns are unreliable; a rule without a width accepts any grid wide enough for the label and values.
    """
    sheet_rules = filter_rules_by_kind(rules, "xls")
    with_rules = with_effective_rules(workbooks, sheet_rules)
    label_lookups = with_rules.select(
        *workbooks.columns, "measure_name", "label_text", "sheet_width"
    )
    label_matches = grids.with_labelled_row(
        label_lookups, sorted({rule.label_text for rule in sheet_rules})
    )
    value_texts = expr(f"""
        transform(sequence(-{len(VINTAGES)}, -1), back ->
            map_from_arrays(cells.col_no, cells.cell_text)[try_element_at(columns, back)])
    """)
    tokenized = label_matches.withColumn("tokens", transform(value_texts, value_token))
    status = (
        when(expr("size(columns) = 0"), "no_cells")
        .when(
            expr(
                f"coalesce(size(columns) <> sheet_width, size(columns) <= {len(VINTAGES)})"
            ),
            "bad_layout",
        )
        .when(isnull("cells"), "label_missing")
        .when(exists("tokens", is_bad_value), "bad_number")
        .otherwise("ok")
    )
    error_detail = expr("""
        CASE status
            WHEN 'bad_layout' THEN format_string('%d columns instead of %d', size(columns), sheet_width)
            WHEN 'bad_number' THEN array_join(sort_array(cells).cell_text, ' | ')
        END AS evidence
    """)
    vintage_cols = (
        parse_value(expr(f"IF(status = 'ok', tokens[{position}], NULL)")).alias(vintage)
        for position, vintage in enumerate(VINTAGES)
    )
    return tokenized.withColumn("status", status).select(
        *workbooks.columns, "measure_name", "status", *vintage_cols, error_detail
    )


def value_token(cell_text: ColumnOrName) -> Column:
    """Normalize a value cell by removing asterisks, trimming whitespace and lowercasing."""
    return lower(trim_whitespace(remove_substring(cell_text, "*")))


def is_bad_value(token: Column) -> Column:
    """Check whether a cell's token is neither empty nor a valid table value."""
    return (token != "") & ~is_value(token)
