"""Finding the worksheets that carry a crop's title."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    rlike,
    row_number,
    sort_array,
    when,
)

from cropledger.functions.spreadsheet import column_letters
from cropledger.sources.rules import CropMarker

# A task keeps its distinct cells in a hash table, where each takes about so much besides its text.
_BYTES_PER_TASK = 32 * 1024**2
_CELL_COST_BYTES = 128
_ROWS_PER_BLOCK = 64


def title_cells(cells: DataFrame, markers: Sequence[CropMarker]) -> DataFrame:
    """The distinct cells that contain a crop's title, once per such ``crop`` and with their ``col_letters``."""
    crops = array(*(when(_has_title([marker]), marker.crop) for marker in markers))
    hits = cells.filter(_has_title(markers)).distinct()
    return hits.select("*", explode(array_compact(crops)).alias("crop")).withColumn(
        "col_letters", column_letters("col_no")
    )


def filter_titled_sheet_cells(
    cells: DataFrame, markers: Sequence[CropMarker], workbook_id: str
) -> DataFrame:
    """Every distinct cell of the sheets that carry a crop's title, once per such ``crop``.

    Cells compress so well that their size in a file or a shuffle says little about the memory they need.
    So the stored table ``cells`` is measured, and dealt out in blocks of rows to as many tasks as it calls for.
    """
    sheet_key = [workbook_id, "sheet_pos"]
    block_key = [*sheet_key, "row_block"]
    size = (
        cells.selectExpr(
            f"sum(nvl(octet_length(cell_text), 0) + {_CELL_COST_BYTES}L)"
        ).first()[0]
        or 0
    )
    tasks = max(
        cells.sparkSession.sparkContext.defaultParallelism, -(-size // _BYTES_PER_TASK)
    )
    in_blocks = cells.withColumn(
        "row_block", expr(f"nvl(row_no div {_ROWS_PER_BLOCK}, 0)")
    )
    titled = title_cells(cells.select(*sheet_key, "col_no", "cell_text"), markers)
    kept_blocks = (
        in_blocks.select(block_key)
        .distinct()
        .join(titled.select(*sheet_key, "crop").distinct(), sheet_key)
    )
    distinct = in_blocks.repartition(tasks, *block_key).distinct()
    return distinct.join(kept_blocks.hint("shuffle_hash"), block_key).drop("row_block")


def summarize_titled_sheets(
    kept_cells: DataFrame, markers: Sequence[CropMarker]
) -> DataFrame:
    """Per download, crop and kept sheet: its place among the kept sheets, and its title and filled cells."""
    is_title = coalesce(
        *(when(col("crop") == marker.crop, _has_title([marker])) for marker in markers)
    )
    sheets = kept_cells.groupBy("file_id", "crop", "sheet_pos").agg(
        count_if(is_title).alias("title_cells"),
        expr("count_if(cell_text <> '') AS filled_cells"),
    )
    kept_order = row_number().over(
        Window.partitionBy("file_id", "crop").orderBy("sheet_pos")
    )
    return sheets.select(
        "file_id",
        "crop",
        "sheet_pos",
        kept_order.alias("kept_order"),
        "title_cells",
        "filled_cells",
    )


def find_titled_sheet_positions(
    cells: DataFrame, markers: Sequence[CropMarker]
) -> DataFrame:
    """One row per readable workbook, with a map ``titled_sheets`` from each crop to its sheets' positions."""
    titled = {
        marker.crop: bool_or(when(_has_title(markers), _has_title([marker])))
        for marker in markers
    }
    sheets = cells.groupBy("file_id", "sheet_pos").agg(
        *(found.alias(crop) for crop, found in titled.items())
    )
    positions = (
        sort_array(collect_list(when(col(crop), col("sheet_pos")))) for crop in titled
    )
    return sheets.groupBy("file_id").agg(
        map_from_arrays(lit(list(titled)), array(*positions)).alias("titled_sheets")
    )


def _has_title(markers: Sequence[CropMarker]) -> Column:
    """Whether the cell has any of these titles, in any case and with any Unicode white space."""
    return rlike(
        "cell_text", lit("(?iU)" + "|".join(marker.start_pattern for marker in markers))
    )
