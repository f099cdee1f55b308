"""Export of panels and extracted worksheets as XLSX workbooks."""

from string import ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    expr,
    lit,
    row_number,
)

from cropledger.domain import PAIR_KEY, VALUE_COLUMNS
from cropledger.functions import evaluate_once
from cropledger.functions.numbers import count_non_null
from cropledger.functions.spreadsheet import column_letters
from cropledger.operators.panel import build_pair_month_window
from cropledger.sources import xlsx

# The header of a panel workbook, keyed by column letter.
PANEL_HEADER = dict(zip(ascii_uppercase, ("time", *VALUE_COLUMNS), strict=False))


def panel_workbooks(panel: DataFrame, use_date_cells: bool = False) -> DataFrame:
    """Build one workbook (``content`` and ``path``) per pair, with a header row followed by one row per month.

    Months are written as text, or with ``use_date_cells`` as dates that spreadsheet formulas can use.
    """
    row_no = expr("string(row_no)")
    time_address, *value_addresses = (
        concat(lit(letter), row_no) for letter in PANEL_HEADER
    )
    month_as_text = xlsx.plain_text_cell_xml(time_address, expr("string(report_month)"))
    month_row_xml = xlsx.sheet_row_xml(
        "row_no",
        (
            xlsx.date_cell_xml(time_address, "report_month")
            if use_date_cells
            else month_as_text
        ),
        *map(xlsx.number_cell, value_addresses, VALUE_COLUMNS),
    )
    header_cells = (
        xlsx.plain_text_cell_xml(lit(f"{letter}1"), lit(name))
        for letter, name in PANEL_HEADER.items()
    )
    workbooks = (
        panel.withColumn("row_no", row_number().over(build_pair_month_window()) + 1)
        .withColumn("xml", evaluate_once(month_row_xml))
        .groupBy(PAIR_KEY)
        .agg(
            expr(
                "concat_ws('_', crop, year(min(report_month)), year(max(report_month))) || '.xlsx' AS file_name"
            ),
            expr("int(count(*)) AS data_rows"),
            F.sum(count_non_null(VALUE_COLUMNS)).cast("int").alias("number_cells"),
            xlsx.concat_in_order("row_no", "xml").alias("month_rows"),
        )
    )
    rows_xml = concat(xlsx.sheet_row_xml(lit(1), *header_cells), "month_rows")
    return workbooks.withColumns(
        {
            "path": expr("series_id || '/' || file_name"),
            "content": xlsx.build_workbook(array("crop"), array(rows_xml)),
        }
    ).drop("month_rows")


def crop_workbooks(sheet_cells: DataFrame) -> DataFrame:
    """Build one workbook (``content`` and ``path``) per source blob and crop.

    Each workbook is assembled in a single task; its cell count is bounded by that of its source file.
    """
    sheet_key = ["blob_id", "crop", "sheet_pos", "sheet_name"]
    address = concat(column_letters("col_no"), expr("string(row_no)"))
    cell_xml = coalesce(
        xlsx.number_cell(address, "cell_number"),
        xlsx.text_cell_xml(address, "cell_text"),
    )
    cell_count = expr("sum(cells) AS cells")
    workbooks = (
        sheet_cells.repartition("blob_id", "crop")
        .groupBy(*sheet_key, "row_no")
        .agg(
            xlsx.concat_in_order("col_no", cell_xml).alias("xml"),
            expr("count(*) AS cells"),
        )
        .groupBy(sheet_key)
        .agg(
            xlsx.concat_in_order("row_no", xlsx.sheet_row_xml("row_no", "xml")).alias(
                "xml"
            ),
            cell_count,
        )
        .groupBy("blob_id", "crop")
        .agg(
            expr(
                "sort_array(collect_list(struct(sheet_pos, sheet_name, xml))) AS kept"
            ),
            cell_count,
        )
    )
    return workbooks.withColumn(
        "content", xlsx.build_workbook("kept.sheet_name", "kept.xml")
    ).selectExpr(
        "blob_id",
        "crop",
        "size(kept) AS sheets",
        "cells",
        "kept[0].sheet_name AS first_sheet",
        "crop || '/' || blob_id || '.xlsx' AS path",
        "content",
    )


def build_extraction_outcomes(
    blobs: DataFrame, unreadable: DataFrame, saved: DataFrame, crops: list[str]
) -> DataFrame:
    """Return the extraction status per blob and crop, given the ``unreadable`` blobs and the ``saved`` workbooks."""
    blob_crops = (
        blobs.select("blob_id")
        .join(unreadable, "blob_id", "left")
        .withColumn("crop", explode(lit(crops)))
    )
    return blob_crops.join(saved, ["blob_id", "crop"], "left").selectExpr(
        "blob_id",
        "crop",
        """
        CASE WHEN problem IS NOT NULL THEN 'bad_workbook'
             WHEN sheets IS NULL THEN 'no_matching_sheet'
             ELSE 'saved_sheets'
        END AS status
        """,
        "coalesce(sheets, 0) AS sheets",
        "coalesce(cells, 0) AS cells",
        "first_sheet",
    )
