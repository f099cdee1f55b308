"""Saved-file audits that don't depend on label rules, and tools for maintaining those rules."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cropledger.models import row_recognition, rule_induction
from cropledger.operators import section_audits
from cropledger.operators.rule_lookup import has_rules, filter_rules_by_kind
from cropledger.plans.parse.measures import RawFolders
from cropledger.session import materialize, run_concurrently
from cropledger.sources.output import Output
from cropledger.sources.tables import read_table


def reused_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months whose section duplicates an earlier month's, which happens when a generic link is followed."""
    return section_audits.find_duplicate_sections(
        read_table(spark, data_dir, "saved_files")
    )


def section_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each saved section's header matches the month it was saved for."""
    return section_audits.check_headers(read_table(spark, data_dir, "saved_files"))


def section_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all numeric rows, such as production, stocks and prices, from every crop's saved sections."""
    return section_audits.extract_table_rows(
        RawFolders(spark, data_dir).sections()
    ).drop("first_mention")


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize when and how widely each row label was used. The label rules' effective dates are based on this."""
    return section_audits.summarize_label_usage(section_table_rows(spark, data_dir))


def sheet_layout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of constant worksheet width per series and crop, to show when layouts changed."""
    raw = RawFolders(spark, data_dir)
    return section_audits.find_layout_runs(raw.grids.with_columns(raw.workbooks))


def corn_row_recognition(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out_share: float = 0.2,
) -> DataFrame:
    """Predict the planted, harvested and yield rows of sections that no rule covers (currently corn).

    Trains a classifier on all rule-matched lines of the other crops. The result has three
    rows per section, parsed like any other measure. Writes ``recognition_accuracy``, which
    evaluates a second model against the rules on held-out series.
    """
    raw = RawFolders(spark, data_dir)
    sections = raw.sections()
    candidates, rule_lines = run_concurrently(
        spark,
        lambda: materialize(row_recognition.find_candidate_rows(sections)),
        lambda: materialize(row_recognition.collect_rule_matched_lines(raw.lines())),
    )
    output = Output(spark, out_dir)
    compute_accuracy = partial(
        row_recognition.held_out_accuracy, candidates, rule_lines, held_out_share
    )
    model, _ = run_concurrently(
        spark,
        lambda: row_recognition.train_row_classifier(candidates, rule_lines),
        lambda: output.write("recognition_accuracy", compute_accuracy()),
    )
    has_no_rules = ~has_rules(filter_rules_by_kind(raw.rules, "txt"))
    return row_recognition.classify_rows(
        model, sections.filter(has_no_rules), candidates.filter(has_no_rules)
    )


def label_rule_induction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propose effective-dated label and layout rules to recover rejected measures, with each rule's gains and losses.

    Writes all proposals to ``rule_proposals`` and the rows to add to the rule set to ``recommended_rules``.
    The rule set is not modified. Adding those rows reduces rejects by exactly the total recovered minus lost.
    """
    output = Output(spark, out_dir)
    raw = RawFolders(spark, data_dir)
    text_rows = section_audits.extract_table_rows(raw.sections())
    grid_cells = raw.grids.numbered_cells(raw.workbooks)
    measures, parsable_rows = run_concurrently(
        spark,
        lambda: materialize(raw.file_measures()),
        lambda: materialize(
            rule_induction.extract_parsable_rows(text_rows, grid_cells)
        ),
    )
    checked_rows = materialize(
        rule_induction.check_against_history(parsable_rows, measures)
    )
    candidates = materialize(
        rule_induction.generate_candidate_rules(checked_rows, measures)
    )
    evaluations = rule_induction.evaluate_candidate_rules(
        candidates, raw.sections(), parsable_rows, measures
    )
    proposals = output.write(
        "rule_proposals", rule_induction.propose_rules(evaluations)
    )
    output.write(
        "recommended_rules", rule_induction.convert_to_label_rules(proposals, raw.rules)
    )
    return proposals
