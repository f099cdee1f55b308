"""Extract per-crop content from all downloaded texts and workbooks, whether or not it was requested."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cropledger.domain import CROPS, validate_crops
from cropledger.operators.sections import split_into_sections, filter_downloaded_texts
from cropledger.operators.titles import (
    filter_titled_sheet_cells,
    summarize_titled_sheets,
    title_cells,
)
from cropledger.operators.workbook_files import (
    crop_workbooks,
    build_extraction_outcomes,
)
from cropledger.session import cached, materialize
from cropledger.sources.files import write_files
from cropledger.sources.output import Output
from cropledger.sources.rules import read_crop_markers
from cropledger.sources.tables import read_table
from cropledger.sources.xls import decode_workbooks


def crop_sections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crops: Sequence[str] = CROPS,
    year: int | None = None,
) -> DataFrame:
    """Extract each crop's table from every downloaded text, or report which marker is missing.

    Writes and returns ``crop_sections``, partitioned by crop and report year. ``crops``
    and ``year`` select the partitions to overwrite; the others are left unchanged.
    """
    markers = read_crop_markers(spark, data_dir, validate_crops(crops))
    texts = filter_downloaded_texts(read_table(spark, data_dir, "report_files"))
    if year is not None:
        texts = texts.filter(
            col("report_month").between(date(year, 1, 1), date(year, 12, 31))
        )
    texts_with_year = texts.selectExpr(
        "file_id", "year(report_month) AS report_year", "body"
    )
    sections = split_into_sections(texts_with_year, markers).dropDuplicates(
        ["file_id", "crop"]
    )
    partition_cols = ["crop", "report_year"]
    target_partitions = [
        f"crop={crop}" if year is None else f"crop={crop}/report_year={year}"
        for crop in validate_crops(crops)
    ]
    stored_sections = Output(spark, out_dir).write(
        "crop_sections",
        sections.hint("rebalance", *partition_cols),
        partition_cols,
        target_partitions,
    )
    return stored_sections.drop("report_year")


def title_cell_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every workbook cell that contains a crop title, with its spreadsheet-style coordinates."""
    cells = read_table(spark, data_dir, "report_cells").drop("series_id")
    matches = title_cells(cells, read_crop_markers(spark, data_dir))
    return matches.select(
        "file_id",
        "crop",
        "sheet_pos",
        "row_no",
        "col_letters",
        "sheet_name",
        "cell_text",
    )


def matching_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return worksheets that contain a crop title. Writes their cells to ``matching_cells``, partitioned by crop."""
    markers = read_crop_markers(spark, data_dir)
    matching_cells = filter_titled_sheet_cells(
        read_table(spark, data_dir, "report_cells"), markers, "file_id"
    )
    return summarize_titled_sheets(
        Output(spark, out_dir).write_crops("matching_cells", matching_cells), markers
    )


def workbook_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The filled cells of all binary workbooks. Writes ``workbook_cells`` and ``unreadable_workbooks``."""
    output = Output(spark, out_dir)
    with cached(_read_decoded_workbooks(spark, data_dir)) as decoded:
        output.write("unreadable_workbooks", _select_unreadable_blobs(decoded))
        return output.write("workbook_cells", _select_valid_cells(decoded))


def workbook_crop_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each crop's sheets from every binary workbook, and return the outcome per blob and crop.

    Writes the files ``crop_workbooks/CROP/BLOB_ID.xlsx`` and their index, ``crop_workbook_index``.
    """
    output = Output(spark, out_dir)
    markers = read_crop_markers(spark, data_dir)
    blobs = read_table(spark, data_dir, "workbook_blobs")
    decoded = materialize(_read_decoded_workbooks(spark, data_dir))
    workbooks = crop_workbooks(
        filter_titled_sheet_cells(_select_valid_cells(decoded), markers, "blob_id")
    )
    with output.replacing("crop_workbooks") as workbook_dir:
        workbook_index = output.write(
            "crop_workbook_index", write_files(workbooks, workbook_dir)
        )
    return build_extraction_outcomes(
        blobs,
        _select_unreadable_blobs(decoded),
        workbook_index,
        [marker.crop for marker in markers],
    )


def _read_decoded_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_workbooks(read_table(spark, data_dir, "workbook_blobs"))


def _select_valid_cells(decoded: DataFrame) -> DataFrame:
    return decoded.filter("problem IS NULL").drop("problem")


def _select_unreadable_blobs(decoded: DataFrame) -> DataFrame:
    return decoded.filter("problem IS NOT NULL").select("blob_id", "problem")
