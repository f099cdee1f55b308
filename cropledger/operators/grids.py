"""Extract a saved workbook's grid: its first sheet without the header, banner rows and empty cells.

Cells are joined to the requested workbooks first, which filters out superseded files early. They are
then deduplicated and grouped into blocks with a bounded number of rows. Only small per-block summaries
are combined across a sheet, so a whole sheet is never held in memory.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    lower,
    sort_array,
    struct,
    when,
)

from cropledger.domain import REPORT_NAME
from cropledger.functions import evaluate_once
from cropledger.functions.text import trim_whitespace
from cropledger.operators.joins import join_aggregate
from cropledger.operators.ranking import get_top_n_per_key
from cropledger.session import materialize
from cropledger.sources.rules import CropMarker

# Text in every sheet's page header. A row containing it or the crop's title is a banner row.
PAGE_HEADER_TEXT = REPORT_NAME.upper()
HEADER_ROW_NO = 1

_ROWS_PER_BLOCK = 128
_IS_FILLED_SQL = f"cell_text <> '' AND row_no <> {HEADER_ROW_NO}"
_NOT_IN_BANNER_SQL = "cell -> NOT array_contains(banners, cell.row_no)"


def normalize_cell_label(cell_text: str) -> Column:
    """Trim and lowercase a cell's text for matching against the label rules."""
    return lower(trim_whitespace(cell_text))


@dataclass(frozen=True)
class Grids:
    """Grid operations on a table of ``cells``, where the ``key`` columns identify the workbook.

    Each method takes a DataFrame of workbooks with that key and a ``crop``, whose title marks banner rows.
    """

    cells: DataFrame
    key: Sequence[str]
    markers: Sequence[CropMarker]

    def with_columns(self, workbooks: DataFrame) -> DataFrame:
        """Add ``columns``, the sorted column numbers used by each workbook's grid."""
        return self._per_workbook(
            workbooks, self._first_sheet_summaries(self._blocks(workbooks))
        )

    def with_labelled_row(
        self, workbooks: DataFrame, labels: Sequence[str]
    ) -> DataFrame:
        """Add ``columns``, and the ``cells`` of the first row that has ``label_text`` in the first column.

        ``labels`` lists the values of ``label_text``. A workbook may appear once per label.
        """
        # The first column is only known at sheet level, so each block emits its leftmost match as a candidate.
        candidate_rows_sql = f"""
            map_from_entries(transform(
                array_compact(transform(array_distinct(label_cells.label), label ->
                    array_min(filter(label_cells, {_NOT_IN_BANNER_SQL} AND cell.label = label)))),
                start -> struct(start.label, struct(
                    start.col_no, start.row_no, filter(cells, cell -> cell.row_no = start.row_no) AS cells))
            )) AS offered_rows
        """
        summaries = self._first_sheet_summaries(
            self._blocks(workbooks, labels), candidate_rows_sql
        )
        matches = self._per_workbook(
            workbooks, summaries, F.expr("min(offered_rows[label_text]) AS found")
        )
        return matches.withColumn(
            "cells", F.expr("IF(found.col_no = get(columns, 0), found.cells, NULL)")
        ).drop("found")

    def with_first_finds(
        self,
        workbooks: DataFrame,
        search_fn: Callable[[Column], Column],
        num_searches: int,
    ) -> DataFrame:
        """Add ``finds``, the first match for each of ``num_searches`` searches over the grid rendered as text.

        The text has one line per row, with cells joined by spaces. ``search_fn`` maps a block of those
        lines to an array holding each search's first match, or null where there is none.
        """
        block_text = F.expr(r"""
            transform(array(sort_array(grid)), sorted -> array_join(transform(sorted, (cell, place) ->
                IF(cell.row_no = get(sorted, place - 1).row_no, ' ', '\n') || translate(cell.cell_text, '\r\n', '  ')
            ), ''))[0]
        """)
        summaries = self._first_sheet_summaries(
            self._blocks(workbooks), "block", search_fn(block_text).alias("finds")
        )
        first_matches = (
            F.expr(f"min_by(finds[{i}], block) FILTER (WHERE finds[{i}] IS NOT NULL)")
            for i in range(num_searches)
        )
        return self._per_workbook(
            workbooks, summaries, array(*first_matches).alias("finds")
        ).drop("columns")

    def numbered_cells(self, workbooks: DataFrame) -> DataFrame:
        """Explode each workbook into one row per grid cell, with dense ``row_rank`` and ``col_rank``."""
        blocks = materialize(self._blocks(workbooks))
        summaries = self._first_sheet_summaries(
            blocks, "block", "size(array_distinct(grid.row_no)) AS row_count"
        )
        sheet_window = Window.partitionBy(*self.key, "crop")
        block_offsets = workbooks.join(summaries, [*self.key, "crop"]).withColumns(
            {
                "rows_above": F.sum("row_count").over(sheet_window.orderBy("block"))
                - col("row_count"),
                "columns": _union_column_sets(
                    collect_set("columns").over(sheet_window)
                ),
            }
        )
        return (
            blocks.join(block_offsets, [*self.key, "crop", "sheet_pos", "block"])
            .withColumn("grid", F.expr(f"filter(cells, {_NOT_IN_BANNER_SQL})"))
            .withColumn("row_nos", F.expr("sort_array(array_distinct(grid.row_no))"))
            .selectExpr(
                *workbooks.columns,
                "rows_above",
                "row_nos",
                "columns",
                "inline_outer(grid)",
            )
            .filter("row_no IS NOT NULL")
            .selectExpr(
                *workbooks.columns,
                "int(rows_above + array_position(row_nos, row_no)) AS row_rank",
                "int(array_position(columns, col_no)) AS col_rank",
                "cell_text",
                "size(columns) AS width",
            )
        )

    def _blocks(self, workbooks: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
        """Group each sheet into blocks with their distinct non-empty ``cells``, ``label_cells`` and ``banners``.

        Empty blocks are retained because they still count when determining the workbook's first sheet.
        """
        text = col("cell_text")
        title = coalesce(
            *(
                when(col("crop") == marker.crop, marker.sheet_title)
                for marker in self.markers
            )
        )
        # Prefilter by length: most cells are numbers, too short to be a label.
        is_label_candidate = F.expr(
            f"{_IS_FILLED_SQL} AND octet_length(cell_text) >= {min(map(len, labels), default=0)}"
        )
        label = normalize_cell_label("cell_text")
        cell_attributes = struct(
            F.expr(
                f"IF({_IS_FILLED_SQL}, struct(row_no, col_no, cell_text), NULL) AS cell"
            ),
            when(is_label_candidate & label.isin(list(labels)), label).alias("label"),
            when(
                text.contains(PAGE_HEADER_TEXT) | text.contains(title), col("row_no")
            ).alias("banner"),
        )
        return (
            join_aggregate(
                self.cells.drop("crop"),
                workbooks.select(*self.key, "crop").distinct(),
                self.key,
            )
            .withColumn("facts", evaluate_once(cell_attributes))
            .groupBy(
                *self.key,
                "crop",
                "sheet_pos",
                F.expr(f"floor(row_no / {_ROWS_PER_BLOCK}) AS block"),
            )
            .agg(
                F.expr("collect_set(facts.cell) AS cells"),
                F.expr(
                    "collect_set(nvl2(facts.label, struct(col_no, row_no, facts.label), NULL)) AS label_cells"
                ),
                F.expr("collect_set(facts.banner) AS banners"),
            )
        )

    def _first_sheet_summaries(
        self, blocks: DataFrame, *extra_exprs: Column | str
    ) -> DataFrame:
        """Summarize each first-sheet block with the ``columns`` in use and ``extra_exprs`` over its ``grid``."""
        summaries = blocks.withColumn(
            "grid", F.expr(f"filter(cells, {_NOT_IN_BANNER_SQL})")
        ).select(
            *self.key,
            "crop",
            "sheet_pos",
            F.expr("array_distinct(grid.col_no) AS columns"),
            *(F.expr(expr) if isinstance(expr, str) else expr for expr in extra_exprs),
        )
        return get_top_n_per_key(
            summaries, [*self.key, "crop"], "sheet_pos", 1, ranking="rank"
        ).drop("rank_no")

    def _per_workbook(
        self, workbooks: DataFrame, summaries: DataFrame, *extra_aggs: Column
    ) -> DataFrame:
        blocks = workbooks.join(summaries, [*self.key, "crop"], "left")
        return blocks.groupBy(workbooks.columns).agg(
            _union_column_sets(collect_set("columns")).alias("columns"), *extra_aggs
        )


def _union_column_sets(column_sets: Column) -> Column:
    return sort_array(array_distinct(flatten(column_sets)))
