"""Change detection for raw files since they were last parsed, and the state stored per file."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    lit,
    sort_array,
    struct,
    try_element_at,
)

from cropledger.domain import MEASURES, PAIR_KEY, VINTAGES
from cropledger.functions import nested_literal
from cropledger.operators.panel import assemble_panel
from cropledger.operators.saved_files import FILE_KEY
from cropledger.session import materialize
from cropledger.sources.rules import CropMarker, LabelRule

CHANGE_KINDS = ("added", "rewritten", "rules_changed", "unchanged", "vanished")
NEEDS_PARSING_SQL = "change_kind NOT IN ('unchanged', 'vanished')"

_FILE_FINGERPRINT_SQL = "struct(path, length, modified)"


def compute_rules_hash(
    markers: Sequence[CropMarker], rules: Sequence[LabelRule]
) -> Column:
    """Hash only the rules that apply to a file, so that a new rule invalidates only the months it covers."""
    titles = {marker.crop: marker.sheet_title for marker in markers}
    active_rules: dict[str, dict[str, LabelRule]] = {}
    periods: dict[str, list[dict]] = {}
    for rule in sorted(rules, key=lambda rule: (rule.valid_from, rule.rule_id)):
        crop_kind = f"{rule.crop}.{rule.kind}"
        active_rules.setdefault(crop_kind, {})[rule.measure_name] = rule
        hash_input = sorted(active_rules[crop_kind].items()), (
            titles.get(rule.crop) if rule.kind == "xls" else None
        )
        digest = hashlib.sha256(repr(hash_input).encode()).hexdigest()[:16]
        periods.setdefault(crop_kind, []).append(
            {"valid_from": rule.valid_from, "digest": digest}
        )
    period_lookup = nested_literal(
        periods, "map<string, array<struct<valid_from: date, digest: string>>>"
    )
    file_periods = period_lookup[concat_ws(".", "crop", "kind")]
    return try_element_at(
        F.filter(file_periods, lambda period: period.valid_from <= col("report_month")),
        lit(-1),
    ).digest


def detect_changes(current_files: DataFrame, previous_files: DataFrame) -> DataFrame:
    """Classify each file in ``current_files`` or ``previous_files`` as one of ``CHANGE_KINDS``.

    A file counts as rewritten if its path, length or modification time differs, or if it previously failed to open.
    """
    join_key = [*FILE_KEY, "file_id"]
    previous_state = previous_files.selectExpr(
        *join_key,
        f"{_FILE_FINGERPRINT_SQL} AS stamp_before",
        "rules_version AS rules_before",
        "problem AS problem_before",
    )
    change_kind = f"""
        CASE WHEN stamp_before IS NULL THEN 'added'
             WHEN path IS NULL THEN 'vanished'
             WHEN {_FILE_FINGERPRINT_SQL} <> stamp_before OR problem_before = 'not_opened' THEN 'rewritten'
             WHEN NOT rules_version <=> rules_before THEN 'rules_changed'
             ELSE 'unchanged'
        END AS change_kind
    """
    return current_files.join(previous_state, join_key, "full").selectExpr(
        *current_files.columns, change_kind
    )


def build_file_records(
    changed_files: DataFrame, measures: DataFrame, file_errors: DataFrame
) -> DataFrame:
    """Build one record per changed file with its ``problem`` and all its ``measures``, including rejected ones.

    Using a single row lets an upsert replace all of the file's previous results. A deleted file has a null ``path``.
    """
    measure = struct("measure_name", "status", *VINTAGES, "evidence")
    results = measures.select(
        col("source_id").alias("file_id"), measure.alias("measure")
    )
    results_by_file = (
        results.unionByName(file_errors, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.max("problem").alias("problem"),
            sort_array(collect_list("measure")).alias("measures"),
        )
    )
    return changed_files.join(materialize(results_by_file), "file_id", "left")


def extract_file_values(records: DataFrame) -> DataFrame:
    """Return each file's count of valid measures and its twelve value columns, without a shuffle."""
    pivoted = records.selectExpr(
        *FILE_KEY,
        "coalesce(array_size(filter(measures, measure -> measure.status = 'ok')), 0) AS measures_ok",
        *(
            f"get(filter(measures, measure -> measure.measure_name = '{name}'), 0) AS {name}"
            for name in MEASURES
        ),
    )
    value_exprs = (
        f"{name}.{vintage} AS {vintage}_{name}"
        for name in MEASURES
        for vintage in VINTAGES
    )
    return pivoted.selectExpr(*FILE_KEY, "measures_ok", *value_exprs)


def build_pair_panels(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build one row per pair with its gap-free panel as a ``months`` array, or null if no file has a valid measure.

    The array size is bounded by the number of calendar months. A newer row replaces the whole array,
    even if the pair's date range has shrunk.
    """
    file_values = extract_file_values(
        records.join(pairs, PAIR_KEY, "left_semi")
    ).filter("measures_ok > 0")
    panel = assemble_panel(
        file_values.withColumnRenamed("kind", "origin").repartition(*PAIR_KEY)
    )
    months = sort_array(collect_list(struct(*panel.drop(*PAIR_KEY).columns))).alias(
        "months"
    )
    return pairs.join(panel.groupBy(PAIR_KEY).agg(months), PAIR_KEY, "left")
