"""Extract each crop's supply-and-use balance and check that supply and use reconcile."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    expr,
    get,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from cropledger.domain import MONTH_KEY, VINTAGES
from cropledger.functions import ColumnOrName, nested_literal, evaluate_once
from cropledger.functions.numbers import VALUE_PATTERN, finite
from cropledger.functions.text import normalize_table_text, tokens
from cropledger.operators.grids import Grids
from cropledger.operators.ranking import get_top_n_per_key
from cropledger.operators.saved_files import (
    get_latest_saves,
    get_latest_workbooks,
    filter_saved_texts,
)
from cropledger.operators.text_measures import parse_vintages

# Maps each balance item to the row labels that the bulletins have used for it.
ITEM_LABELS = {
    "opening_stocks": ("carry-in", "opening stocks"),
    "production": ("output",),
    "imports": ("inbound trade", "imports"),
    "total_supply": ("available, all",),
    "domestic_use": ("home use",),
    "exports": ("outbound trade", "exports"),
    "total_use": ("used, all",),
    "closing_stocks": ("carry-out", "closing stocks"),
    "price": ("mean price 2/", "mean farm price 2/"),
}

# Accounting identities: maps the finding reported on a violation to the two expressions that must be equal.
_BALANCE_IDENTITIES = {
    "imbalance": (
        "opening_stocks + production + imports",
        "domestic_use + exports + closing_stocks",
    ),
    "wrong_total_supply": ("total_supply", "opening_stocks + production + imports"),
    "wrong_total_use": ("total_use", "domestic_use + exports"),
}
_INLINE_SPACE_PATTERN = r"[^\S\n]"

Labels = Mapping[str, Sequence[str]]


def resolve_item_labels(overrides: Labels) -> dict[str, list[str]]:
    """Apply ``overrides`` to ``ITEM_LABELS``, validating the labels and normalizing them like report lines."""
    if unknown_items := set(overrides) - set(ITEM_LABELS):
        raise ValueError(f"the balance has no item {', '.join(sorted(unknown_items))}")
    resolved = {}
    for item, variants in (ITEM_LABELS | dict(overrides)).items():
        tokenized = [
            re.sub("[*:]", "", label.lower()).split()
            for label in ([variants] if isinstance(variants, str) else variants)
        ]
        if not tokenized or any(
            not label or re.fullmatch(VALUE_PATTERN, label[-1]) for label in tokenized
        ):
            raise ValueError(
                f"{item} needs labels, and none may be empty or end in a table value"
            )
        resolved[item] = [" ".join(label) for label in tokenized]
    return resolved


def find_items(text: ColumnOrName, labels: Labels) -> Column:
    """For each item in order, extract the values of the first line with one of its labels and three or four values.

    The full text is scanned only once, with a combined pattern for all items.
    """

    def build_line_pattern(variants: Sequence[str]) -> str:
        label_pattern = "|".join(
            f"{_INLINE_SPACE_PATTERN}++".join(map(re.escape, label.split()))
            for label in variants
        )
        return rf"(?dmU)^{_INLINE_SPACE_PATTERN}*+(?:{label_pattern})((?:{_INLINE_SPACE_PATTERN}++{VALUE_PATTERN}){{3,4}}){_INLINE_SPACE_PATTERN}*+$"

    def extract_first_matches(lines: Column) -> Column:
        return array(
            *(
                get(regexp_extract_all(lines, lit(build_line_pattern(variants)), 1), 0)
                for variants in labels.values()
            )
        )

    combined_pattern = lit(
        build_line_pattern(
            [label for variants in labels.values() for label in variants]
        )
    )
    item_lines = array_join(
        regexp_extract_all(normalize_table_text(text), combined_pattern, 0), "\n"
    )
    return transform(array(item_lines), extract_first_matches)[0]


def extract_reported_items(
    saved_files: DataFrame, grids: Grids, labels: Labels
) -> DataFrame:
    """Extract each month's items (``finds``) from its latest text, or its latest workbook if the text has none.

    Each text is reduced to its items in the task that reads it.
    """
    texts = get_latest_saves(
        filter_saved_texts(saved_files).withColumn(
            "finds", evaluate_once(find_items("body", labels))
        )
    )
    sheets = grids.with_first_finds(
        get_latest_workbooks(saved_files),
        lambda text: find_items(text, labels),
        len(labels),
    )
    files = texts.selectExpr(*MONTH_KEY, "'txt' AS origin", "save_id", "finds").union(
        sheets.selectExpr(*MONTH_KEY, "'xls'", "save_id", "finds")
    )
    return get_top_n_per_key(
        files.filter("concat_ws('', finds) <> ''"), MONTH_KEY, "origin <> 'txt'", 1
    ).drop("rank_no")


def compute_balances(reports: DataFrame) -> DataFrame:
    """Return four rows per report, one per ``vintage``, with the items, ``imbalance`` and ``stocks_to_use``."""
    tokenized = reports.withColumns(
        {item: tokens(get("finds", index)) for index, item in enumerate(ITEM_LABELS)}
    )
    values = {item: parse_vintages(item) for item in ITEM_LABELS}
    vintage_structs = (
        struct(
            lit(name).alias("vintage"),
            "origin",
            *(values[item][name].alias(item) for item in ITEM_LABELS),
        )
        for name in VINTAGES
    )
    vintage_rows = tokenized.select(*MONTH_KEY, inline(array(*vintage_structs)))
    return vintage_rows.withColumns(
        {item: finite(item) for item in ITEM_LABELS}
    ).selectExpr(
        "*",
        "round(opening_stocks + production + imports - domestic_use - exports - closing_stocks, 6) AS imbalance",
        "try_divide(closing_stocks, total_use) * 100 AS stocks_to_use",
    )


def find_balance_issues(
    reports: DataFrame, balance: DataFrame, tolerance: float
) -> DataFrame:
    """Find missing items, and identities whose sides differ by more than ``tolerance`` relative to the larger side.

    ``difference`` is supply minus use for an ``imbalance``, and the total minus its components for a wrong total.
    """
    item_matches = arrays_zip(
        nested_literal(list(ITEM_LABELS), "array<string>"), "finds"
    )
    missing_items = reports.select(
        *MONTH_KEY, "origin", inline(item_matches).alias("item", "found")
    ).filter("found IS NULL")
    identities_sql = ", ".join(
        f"'{finding}', {left}, {right}"
        for finding, (left, right) in _BALANCE_IDENTITIES.items()
    )
    violations = (
        balance.selectExpr(
            *MONTH_KEY,
            "origin",
            "vintage",
            f"stack({len(_BALANCE_IDENTITIES)}, {identities_sql}) AS (finding, a, b)",
        )
        .withColumn("difference", expr("round(a - b, 6)"))
        .filter(F.abs("difference") > tolerance * greatest(F.abs("a"), F.abs("b")))
    )
    findings = missing_items.selectExpr(
        *MONTH_KEY, "origin", "'absent_item' AS finding", "item"
    )
    return findings.unionByName(violations.drop("a", "b"), allowMissingColumns=True)
