"""Test filtering sheets by title on input too large for a single task. All cells are synthetic."""

from collections import Counter

from cropledger.operators.titles import filter_titled_sheet_cells
from cropledger.sources.rules import CropMarker

MARKER = CropMarker("rye", r"Rye\s+Table", [r"The\s*End"], "Rye Table")


def test_large_sheet_is_split_across_partitions_by_data_size(spark):
    cells_df = spark.range(40_000, numPartitions=8).selectExpr(
        "IF(id < 39000, 1, 2) AS file_id",
        "1 AS sheet_pos",
        "nullif(int(id), 5) AS row_no",
        "0 AS col_no",
        "IF(id = 7, 'Rye Table', repeat('x', 4000)) AS cell_text",
    )
    filtered_df = filter_titled_sheet_cells(
        cells_df.union(cells_df), [MARKER], "file_id"
    )
    rows = filtered_df.selectExpr("row_no", "spark_partition_id() AS task").collect()
    assert Counter(row.row_no for row in rows) == Counter(
        None if n == 5 else n for n in range(39_000)
    )
    assert len({row.task for row in rows}) >= 10
