"""Propose label and layout rules for measures that the current rules reject.

Every report repeats the figures of the previous two seasons, so a row whose label or position has
changed can be identified by its values: they match the series' accepted reports for those seasons.
A label that matches in most cases is mapped to the measure, including in reports too far from any
accepted report to be checked.

Rules apply to all series, so each candidate is evaluated on all files in its months using the
parser's own logic. Each month gets the candidate with the highest net gain, if that is positive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_set,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    lead,
    lit,
    row_number,
    when,
)

from cropledger.domain import MONTH_KEY, PAIR_KEY, VINTAGES
from cropledger.functions.dates import month_range, season_year
from cropledger.functions.numbers import parse_value
from cropledger.functions.text import normalize_table_text
from cropledger.operators.grids import normalize_cell_label
from cropledger.operators.ranking import get_top_n_per_key
from cropledger.operators.rule_lookup import filter_rules_by_kind, with_effective_rules
from cropledger.operators.sheet_measures import is_bad_value, value_token
from cropledger.operators.text_measures import build_line_columns, parse_measure_lines
from cropledger.sources.rules import LabelRule

# A row matches a measure if its two past seasons are within this relative tolerance of the accepted values.
AGREEMENT_TOLERANCE = 0.02

_LABEL_VARIANT_KEY = ["crop", "kind", "label_text", "width"]
_RULE_KEY = ["crop", "kind", "measure_name"]
_CANDIDATE_KEY = [*_LABEL_VARIANT_KEY, "measure_name", "agreement"]
_RULE_COLUMNS = [
    *_RULE_KEY,
    "valid_from",
    "match_kind",
    "label_text",
    "strip_words",
    "sheet_width",
]
_PAST_VINTAGES = ("year_minus_2", "year_minus_1")


def extract_parsable_rows(text_rows: DataFrame, grid_cells: DataFrame) -> DataFrame:
    """Return every text or grid row that a rule could parse, with the ``label_text`` and ``width`` it would need."""
    txt_rows = text_rows.filter("first_mention").selectExpr(
        *MONTH_KEY,
        "'txt' AS kind",
        "row_label AS label_text",
        "0 AS width",
        *_PAST_VINTAGES,
    )
    token = col("token")
    first_value_col = col("width") - (len(VINTAGES) - 1)
    grid_rows = (
        grid_cells.withColumn(
            "token", when(col("col_rank") >= first_value_col, value_token("cell_text"))
        )
        .groupBy(*MONTH_KEY, "width", "row_rank")
        .agg(
            F.max(when(col("col_rank") == 1, normalize_cell_label("cell_text"))).alias(
                "label_text"
            ),
            count_if(is_bad_value(token)).alias("bad_values"),
            *(
                F.max(
                    when(
                        col("col_rank") == first_value_col + offset, parse_value(token)
                    )
                ).alias(vintage)
                for offset, vintage in enumerate(_PAST_VINTAGES)
            ),
        )
    )
    first_rows = get_top_n_per_key(
        grid_rows.filter("label_text IS NOT NULL"),
        [*MONTH_KEY, "label_text"],
        "row_rank",
        1,
    )
    xls_rows = first_rows.filter(
        f"bad_values = 0 AND width > {len(VINTAGES)}"
    ).withColumn("kind", lit("xls"))
    return txt_rows.unionByName(xls_rows.select(txt_rows.columns))


def check_against_history(parsable_rows: DataFrame, measures: DataFrame) -> DataFrame:
    """Add the measures each row could be compared with (``tested``) and its match, if any (``continues``)."""
    season = season_year("report_month")
    # Each accepted report provides expected values for reports in the same and adjacent seasons.
    expected_values = (
        measures.filter("status = 'ok'")
        .withColumn("own_season", season)
        .selectExpr(
            *PAIR_KEY,
            "measure_name",
            """
            stack(3, own_season - 1, double(NULL), year_minus_2,
                     own_season, year_minus_2, year_minus_1,
                     own_season + 1, year_minus_1, double(NULL)) AS (season, older, newer)
            """,
        )
        .repartition(*PAIR_KEY, "season")
        .groupBy(*PAIR_KEY, "season", "measure_name")
        .agg(expr("median(older) AS older"), expr("median(newer) AS newer"))
        .groupBy(*PAIR_KEY, "season")
        .agg(expr("collect_list(struct(measure_name, older, newer)) AS expected"))
    )
    relative_errors = expr("""
        filter(
            transform(expected, known -> struct(
                greatest(abs(try_divide(year_minus_2, known.older) - 1),
                         abs(try_divide(year_minus_1, known.newer) - 1)) AS gap,
                known.measure_name AS measure_name)),
            candidate -> candidate.gap IS NOT NULL)
    """)
    return (
        parsable_rows.withColumn("season", season)
        .join(expected_values, [*PAIR_KEY, "season"], "left")
        .withColumn("gaps", relative_errors)
        .selectExpr(
            "series_id",
            "report_month",
            *_LABEL_VARIANT_KEY,
            "coalesce(gaps.measure_name, array()) AS tested",
            f"IF(array_min(gaps).gap <= {AGREEMENT_TOLERANCE}, array_min(gaps).measure_name, NULL) AS continues",
        )
    )


def generate_candidate_rules(tested_rows: DataFrame, measures: DataFrame) -> DataFrame:
    """Return each inferred measure label with the months it appears in a file where that measure was rejected."""
    rejected = measures.filter("status <> 'ok'").selectExpr(
        *MONTH_KEY, "origin AS kind", "measure_name"
    )
    return (
        tested_rows.join(_infer_measure_labels(tested_rows), _LABEL_VARIANT_KEY)
        .filter(
            "continues <=> measure_name OR NOT array_contains(tested, measure_name)"
        )
        .join(rejected, [*MONTH_KEY, "kind", "measure_name"], "left_semi")
        .select(*_CANDIDATE_KEY, "report_month")
        .distinct()
    )


def evaluate_candidate_rules(
    candidates: DataFrame,
    sections: DataFrame,
    parsable_rows: DataFrame,
    measures: DataFrame,
) -> DataFrame:
    """Evaluate the effect of replacing the current rule with each candidate in its month.

    Counts the measures that would be ``recovered`` or ``lost``, and the accepted ones whose past-season
    values would be ``changed``. ``parsable_rows`` is the output of :func:`extract_parsable_rows`.
    """
    text_labels = candidates.filter("kind = 'txt'").groupBy("crop", "report_month")
    lines = (
        sections.join(
            text_labels.agg(collect_set("label_text").alias("labels")),
            ["crop", "report_month"],
        )
        .withColumn("plain_text", normalize_table_text("body"))
        .withColumn(
            "label_text",
            expr("explode(filter(labels, label -> contains(plain_text, label)))"),
        )
        .withColumn(
            "whole_line",
            expr(
                r"filter(split(plain_text, '\n'), line -> contains(line, label_text))[0]"
            ),
        )
        .select(
            *MONTH_KEY,
            "label_text",
            array("label_text").alias("strip_words"),
            *build_line_columns(),
        )
    )
    txt_rows = (
        parse_measure_lines(lines)
        .filter("status = 'ok'")
        .withColumns({"kind": lit("txt"), "width": lit(0)})
    )
    parsed_rows = parsable_rows.filter("kind = 'xls'").unionByName(
        txt_rows.select(parsable_rows.columns)
    )
    past_values_sql = f"struct({', '.join(_PAST_VINTAGES)})"
    baseline = measures.selectExpr(
        *MONTH_KEY,
        "origin AS kind",
        "measure_name",
        "status = 'ok' AS is_ok",
        f"{past_values_sql} AS past",
    )
    candidate_metrics = (
        parsed_rows.join(candidates, [*_LABEL_VARIANT_KEY, "report_month"])
        .join(baseline, [*MONTH_KEY, "kind", "measure_name"])
        .groupBy(*_CANDIDATE_KEY, "report_month")
        .agg(
            expr("count_if(NOT is_ok) AS recovered"),
            expr("count_if(is_ok) AS kept"),
            expr(f"count_if(is_ok AND past <> {past_values_sql}) AS changed"),
        )
    )
    month_window = Window.partitionBy(_RULE_KEY).orderBy("report_month")
    baseline_counts = (
        baseline.groupBy(*_RULE_KEY, "report_month")
        .agg(expr("count_if(is_ok) AS accepted"))
        .withColumns(
            {
                "month_no": row_number().over(month_window),
                "next_month": lead("report_month").over(month_window),
            }
        )
    )
    return candidate_metrics.join(
        baseline_counts, [*_RULE_KEY, "report_month"]
    ).withColumn("lost", expr("accepted - kept"))


def propose_rules(evaluations: DataFrame) -> DataFrame:
    """Aggregate ``evaluations`` into one proposal per candidate and contiguous period.

    A proposal is ``recommended`` if its net gain is positive and ranks first in each of its months,
    so recommended periods never overlap. It is ``lasting`` if it extends to the latest files.
    """
    net_gain = expr("recovered - lost - changed")
    rank_window = Window.partitionBy(*_RULE_KEY, "report_month").orderBy(
        net_gain.desc(), desc("agreement"), *_LABEL_VARIANT_KEY
    )
    # A period is split by a month that has files but nothing to recover, not by a month without files.
    period_window = Window.partitionBy(*_CANDIDATE_KEY, "recommended").orderBy(
        "report_month"
    )
    periods = (
        evaluations.filter("recovered > 0")
        .withColumn(
            "recommended", (net_gain > 0) & (row_number().over(rank_window) == 1)
        )
        .withColumn("period", col("month_no") - row_number().over(period_window))
        .groupBy(*_CANDIDATE_KEY, "recommended", "period")
        .agg(
            expr("min(report_month) AS valid_from"),
            expr("max(report_month) AS last_month"),
            expr("bool_or(next_month IS NULL) AS lasting"),
            *(F.sum(name).alias(name) for name in ("recovered", "lost", "changed")),
        )
    )
    return periods.selectExpr(
        *_RULE_KEY,
        "valid_from",
        "last_month",
        "lasting",
        "IF(kind = 'txt', 'contains', 'equals') AS match_kind",
        "label_text",
        "nullif(width, 0) AS sheet_width",
        "agreement",
        "recovered",
        "lost",
        "changed",
        "recommended",
    )


def convert_to_label_rules(
    proposals: DataFrame, rules: Sequence[LabelRule]
) -> DataFrame:
    """Convert recommended proposals into rows to append to ``rules`` with higher ids.

    A rule is effective until the next one starts, so a proposal is repeated wherever an existing rule starts
    within its period. The existing rule is then restored, unless the proposal is ``lasting`` or another follows.
    """
    recommended = proposals.filter("recommended").withColumn(
        "following", add_months("last_month", 1)
    )
    months = recommended.withColumn(
        "report_month", explode(month_range("valid_from", "last_month"))
    )
    existing_rule_starts = [
        f"{rule.crop} {rule.kind} {rule.measure_name} {rule.valid_from}"
        for rule in rules
    ]
    is_existing_rule_start = concat_ws(" ", *_RULE_KEY, "report_month").isin(
        existing_rule_starts
    )
    proposed = months.filter(
        (col("report_month") == col("valid_from")) | is_existing_rule_start
    ).withColumns(
        {
            "valid_from": col("report_month"),
            "strip_words": expr("IF(kind = 'txt', array(label_text), array())"),
        }
    )
    period_ends = recommended.filter("NOT lasting").select(*_RULE_KEY, "following")
    period_ends = period_ends.subtract(
        recommended.select(*_RULE_KEY, "valid_from")
    ).toDF("crop", "kind", "ended", "report_month")
    new_rules = proposed.select(_RULE_COLUMNS)
    for kind in ("txt", "xls"):
        restored = with_effective_rules(
            period_ends.filter(col("kind") == kind), filter_rules_by_kind(rules, kind)
        )
        restored = restored.filter("measure_name = ended").withColumnRenamed(
            "report_month", "valid_from"
        )
        new_rules = new_rules.unionByName(restored.select(_RULE_COLUMNS))
    return new_rules


def _infer_measure_labels(tested_rows: DataFrame) -> DataFrame:
    """Return the labels that match a measure in most comparisons, with the match rate as ``agreement``."""
    comparisons = tested_rows.withColumn("measure_name", explode("tested"))
    agreement = expr("avg(int(continues <=> measure_name)) AS agreement")
    return (
        comparisons.groupBy(*_LABEL_VARIANT_KEY, "measure_name")
        .agg(agreement)
        .filter("agreement > 0.5")
    )
