"""Lookup of effective-dated label rules by ``crop`` and ``report_month``."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline

from cropledger.functions import nested_literal
from cropledger.sources.rules import LabelRule

_RULES_SCHEMA = """
    array<struct<rule_crop string, valid_from date, valid_until date, measure_name string, rule_id bigint,
                 match_kind string, label_text string, line_pattern string, strip_words array<string>,
                 sheet_width int>>"""


def filter_rules_by_kind(rules: Sequence[LabelRule], kind: str) -> list[LabelRule]:
    """Return the rules for text files (``txt``) or workbooks (``xls``)."""
    return [rule for rule in rules if rule.kind == kind]


def has_rules(rules: Sequence[LabelRule]) -> Column:
    """Check whether any of ``rules`` applies to the row's crop."""
    return col("crop").isin(sorted({rule.crop for rule in rules}))


def with_effective_rules(df: DataFrame, rules: Sequence[LabelRule]) -> DataFrame:
    """Return each row once per measure with a rule in effect for its month, adding that rule's fields.

    This acts as a join on crop and validity period. The rules are a literal in the plan, so there is no shuffle.
    """
    rule_records, next_valid_from = [], {}
    for rule in sorted(
        rules, key=lambda rule: (rule.valid_from, rule.rule_id), reverse=True
    ):
        valid_until = next_valid_from.get((rule.crop, rule.measure_name), date.max)
        next_valid_from[rule.crop, rule.measure_name] = rule.valid_from
        derived_fields = {
            "rule_crop": rule.crop,
            "valid_until": valid_until,
            "line_pattern": rule.line_pattern,
        }
        rule_records.append(asdict(rule) | derived_fields)
    rules_literal = nested_literal(rule_records, _RULES_SCHEMA)
    return (
        df.filter(has_rules(rules))
        .select("*", inline(rules_literal))
        .filter(
            "crop = rule_crop AND report_month >= valid_from AND report_month < valid_until"
        )
        .drop("rule_crop", "valid_from", "valid_until")
    )
