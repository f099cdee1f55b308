"""Parsers for text files, workbooks and manually entered rows, and data quality checks on their results."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cropledger.domain import MEASURE_KEY, MONTH_KEY, VINTAGES
from cropledger.operators import measures, panel, saved_files
from cropledger.operators.grids import Grids
from cropledger.operators.sheet_measures import parse_worksheets
from cropledger.operators.text_measures import (
    get_latest_measure_lines,
    parse_measure_lines,
)
from cropledger.sources.output import Output
from cropledger.sources.rules import (
    CropMarker,
    LabelRule,
    read_crop_markers,
    read_label_rules,
)
from cropledger.sources.tables import read_table


class RawFolders:
    """A data folder's saved files and rule sets, with the query plans that parse them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self.saves = read_table(spark, data_dir, "saved_files")

    @cached_property
    def rules(self) -> list[LabelRule]:
        """The label rules."""
        return read_label_rules(self._spark, self._data_dir)

    @cached_property
    def markers(self) -> list[CropMarker]:
        """The crop markers."""
        return read_crop_markers(self._spark, self._data_dir)

    @cached_property
    def workbooks(self) -> DataFrame:
        """The latest version of each workbook."""
        return saved_files.get_latest_workbooks(self.saves)

    @cached_property
    def grids(self) -> Grids:
        """The cell grids of all saved workbooks."""
        cells = read_table(self._spark, self._data_dir, "saved_cells")
        return Grids(cells, ["save_id"], self.markers)

    def sections(self) -> DataFrame:
        """Return the latest version of each text file, with its full ``body``."""
        return saved_files.get_latest_saves(
            saved_files.filter_saved_texts(self.saves)
        ).select(*MONTH_KEY, "body")

    def lines(self) -> DataFrame:
        """Return the measure lines from the latest text files."""
        return get_latest_measure_lines(
            read_table(self._spark, self._data_dir, "saved_files"), self.rules
        )

    def text_measures(self) -> DataFrame:
        """Parse measures from the latest text files."""
        return measures.to_common_schema(
            parse_measure_lines(self.lines()), "txt", "save_id", evidence="line_text"
        )

    def sheet_measures(self) -> DataFrame:
        """Parse measures from the latest workbooks."""
        return measures.to_common_schema(
            parse_worksheets(self.workbooks, self.grids, self.rules), "xls", "save_id"
        )

    def file_measures(self) -> DataFrame:
        """Parse measures from the latest text files and workbooks."""
        return self.text_measures().unionByName(self.sheet_measures())

    def all_measures(self) -> DataFrame:
        """Parse measures from the latest text files, workbooks and manual rows."""
        manual_rows = read_table(self._spark, self._data_dir, "manual_rows")
        return self.file_measures().unionByName(
            measures.parse_manual_measures(manual_rows)
        )


def measure_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's line in the latest text files, matched by the label rule in effect for that month."""
    return (
        RawFolders(spark, data_dir)
        .lines()
        .select(*MEASURE_KEY, "rule_id", "line_no", "line_text")
    )


def text_measure_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four vintages of each measure in the latest text files, or the rejection reason.

    A line with three values is missing last month's projection, as in every May report.
    """
    return (
        RawFolders(spark, data_dir)
        .text_measures()
        .select(*MEASURE_KEY, "status", *VINTAGES)
    )


def compact_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest workbooks' first sheets as dense grids, dropping banners and empty rows and columns."""
    raw = RawFolders(spark, data_dir)
    return raw.grids.numbered_cells(raw.workbooks).drop("save_id")


def sheet_measure_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four vintages of each measure in the latest workbooks, or the rejection reason."""
    return (
        RawFolders(spark, data_dir)
        .sheet_measures()
        .select(*MEASURE_KEY, "status", *VINTAGES)
    )


def manual_measure_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four vintages of each measure in the latest manual row for each month."""
    return measures.parse_manual_rows(read_table(spark, data_dir, "manual_rows")).drop(
        "evidence"
    )


def parsed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot measures into one row of twelve values for each month and source that yielded any measure."""
    return panel.pivot_measures(RawFolders(spark, data_dir).all_measures())


def parse_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every measure that failed to parse, with the details needed to fix it. Writes ``parse_rejects``."""
    rejects = measures.rejected_measures(RawFolders(spark, data_dir).all_measures())
    return Output(spark, out_dir).write_crops("parse_rejects", rejects)


def parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per folder and file kind, whether every file produced a planted, a harvested and a yield row."""
    raw = RawFolders(spark, data_dir)
    return measures.count_parsed_files(
        saved_files.index_files(raw.saves), raw.file_measures()
    )


def lost_workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks excluded from the panel: those without rules, rejected, or superseded by a text file."""
    raw = RawFolders(spark, data_dir)
    return measures.find_unused_workbooks(raw.workbooks, raw.file_measures())


def text_workbook_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the text and workbook parser results for months saved in both formats."""
    return measures.compare_text_with_workbook(
        RawFolders(spark, data_dir).file_measures()
    )
