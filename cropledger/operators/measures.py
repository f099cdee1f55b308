"""Normalize measures from text files, workbooks and manual entries to a common schema, and reconcile them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cropledger.domain import MEASURE_KEY, MONTH_KEY, PAIR_KEY, VINTAGES
from cropledger.functions.numbers import finite
from cropledger.operators.grids import Grids
from cropledger.operators.outcomes import SAVE_COLUMNS, SAVE_KEY
from cropledger.operators.ranking import get_latest_per_key
from cropledger.operators.sheet_measures import parse_worksheets
from cropledger.operators.text_measures import find_measure_lines, parse_measure_lines
from cropledger.sources.rules import CropMarker, LabelRule


def parse_manual_rows(manual_rows: DataFrame) -> DataFrame:
    """Unpivot the latest manual entry for each report into three measures.

    Each value array must have exactly four vintages; shorter arrays are rejected rather than padded.
    """
    unpivoted = get_latest_per_key(
        manual_rows, MONTH_KEY, "entered_at", "entry_id"
    ).selectExpr(
        *MONTH_KEY,
        "entry_id",
        """
        stack(3, 'planted_area', planted_values, 'harvested_area', harvested_values, 'yield', yield_values)
            AS (measure_name, entered)
        """,
    )
    is_complete = f"size(entered) = {len(VINTAGES)}"
    parsed = unpivoted.selectExpr(
        *MEASURE_KEY,
        "entry_id",
        f"IF({is_complete}, 'ok', 'bad_count') AS status",
        *(
            f"IF({is_complete}, get(entered, {position}), NULL) AS {name}"
            for position, name in enumerate(VINTAGES)
        ),
        "string(entered) AS evidence",
    )
    return parsed.withColumns({vintage: finite(vintage) for vintage in VINTAGES})


def to_common_schema(
    parsed: DataFrame, origin: str, source_id: str, evidence: str = "evidence"
) -> DataFrame:
    """Project a parser's output onto the schema shared by all parsers."""
    return parsed.selectExpr(
        *MONTH_KEY,
        f"'{origin}' AS origin",
        "measure_name",
        f"{source_id} AS source_id",
        "status",
        *VINTAGES,
        f"IF(status <> 'ok', {evidence}, NULL) AS evidence",
    )


def parse_saved_measures(
    sections: DataFrame,
    worksheets: DataFrame,
    manual_rows: DataFrame,
    markers: Sequence[CropMarker],
    rules: Sequence[LabelRule],
) -> DataFrame:
    """Parse measures from manual entries and the download job's saved files, keeping lineage to each download."""
    workbooks = worksheets.select(SAVE_COLUMNS).distinct()
    parsed = parse_file_measures(
        sections, workbooks, Grids(worksheets, SAVE_KEY, markers), rules
    )
    return parsed.unionByName(parse_manual_measures(manual_rows))


def parse_file_measures(
    sections: DataFrame, workbooks: DataFrame, grids: Grids, rules: Sequence[LabelRule]
) -> DataFrame:
    """Parse measures from text files and workbooks. Expects at most one of each per month, with a ``file_id``."""
    text_measures = to_common_schema(
        parse_measure_lines(find_measure_lines(sections, rules)),
        "txt",
        "file_id",
        "line_text",
    )
    return text_measures.unionByName(
        to_common_schema(parse_worksheets(workbooks, grids, rules), "xls", "file_id")
    )


def parse_manual_measures(manual_rows: DataFrame) -> DataFrame:
    """Parse the latest manual entries into the common measure schema."""
    return to_common_schema(parse_manual_rows(manual_rows), "manual", "entry_id")


def rejected_measures(measures: DataFrame) -> DataFrame:
    """Return the measures that failed to parse, with their source, rejection reason and evidence."""
    return measures.filter("status <> 'ok'").selectExpr(
        *MONTH_KEY,
        "origin",
        "measure_name",
        "source_id",
        "status AS reason",
        "evidence",
    )


def count_parsed_files(file_index: DataFrame, measures: DataFrame) -> DataFrame:
    """Count files and successful parses of each measure per series, crop and kind, and check that they agree."""
    files = file_index.selectExpr(*PAIR_KEY, "kind", "'file' AS counted")
    parsed = measures.selectExpr(
        *PAIR_KEY, "origin AS kind", "IF(status = 'ok', measure_name, NULL) AS counted"
    )
    counts = (
        files.unionByName(parsed)
        .groupBy(*PAIR_KEY, "kind")
        .agg(
            expr("count_if(counted = 'file') AS files"),
            expr("count_if(counted = 'planted_area') AS planted_ok"),
            expr("count_if(counted = 'harvested_area') AS harvested_ok"),
            expr("count_if(counted = 'yield') AS yield_ok"),
        )
    )
    return counts.withColumn(
        "counts_agree", expr("least(planted_ok, harvested_ok, yield_ok) = files")
    )


def find_unused_workbooks(workbooks: DataFrame, measures: DataFrame) -> DataFrame:
    """Find current workbooks whose values are excluded from the panel, with the reason for each."""
    parse_status = measures.groupBy(MONTH_KEY).agg(
        expr("bool_or(status = 'ok') FILTER (WHERE origin = 'xls') AS workbook_parsed"),
        expr("bool_or(status = 'ok') FILTER (WHERE origin = 'txt') AS text_parsed"),
    )
    classified = workbooks.join(parse_status, MONTH_KEY, "left").selectExpr(
        *MONTH_KEY,
        "save_id",
        """
        CASE WHEN workbook_parsed IS NULL THEN 'no_rules'
             WHEN NOT workbook_parsed THEN 'rejected'
             WHEN text_parsed THEN 'text_preferred'
        END AS reason
        """,
    )
    return classified.filter("reason IS NOT NULL")


def compare_text_with_workbook(measures: DataFrame) -> DataFrame:
    """Compare text and workbook values per vintage, for measures parsed successfully from both sources."""
    values_sql = f"IF(status = 'ok', array({', '.join(VINTAGES)}), NULL)"
    paired_values = (
        measures.selectExpr(*MEASURE_KEY, "origin", f"{values_sql} AS parsed")
        .groupBy(MEASURE_KEY)
        .agg(
            expr("max(parsed) FILTER (WHERE origin = 'txt') AS text_values"),
            expr("max(parsed) FILTER (WHERE origin = 'xls') AS sheet_values"),
        )
        .filter("text_values IS NOT NULL AND sheet_values IS NOT NULL")
    )
    vintage_values = paired_values.withColumn(
        "vintages", lit(list(VINTAGES))
    ).selectExpr(
        *MEASURE_KEY,
        "inline(arrays_zip(vintages, text_values, sheet_values)) AS (vintage, text_value, sheet_value)",
    )
    match_status = expr("""
        CASE WHEN text_value IS NULL AND sheet_value IS NULL THEN 'both_missing'
             WHEN sheet_value IS NULL THEN 'text_only'
             WHEN text_value IS NULL THEN 'sheet_only'
             WHEN text_value = sheet_value THEN 'equal'
             ELSE 'different'
        END
    """)
    return vintage_values.withColumn("verdict", match_status)
