"""Read text files with line numbers, even when a large file is split into blocks across tasks."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from cropledger.session import materialize

BLOCK_KEY = ["path", "block"]


def read_lines(
    spark: SparkSession,
    folder: str,
    name_pattern: str,
    path_filter: Callable[[Column], Column],
) -> DataFrame:
    """Read each ``line`` of the matching files with its ``path``, ``block`` and a ``line_id`` sequential per block.

    ``path_filter`` is pushed down to Spark's file listing, so excluded files are never opened. The result is
    materialized because a second scan could produce different splits or read a modified file.
    """
    raw_df = spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    lines_df = raw_df.filter(path_filter(col("_metadata.file_path"))).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_id",
        "value AS line",
    )
    return materialize(lines_df)


def build_block_index(lines_df: DataFrame, is_header: Column) -> DataFrame:
    """Compute the offset (``shift``) from ``line_id`` to 1-based line number for each :func:`read_lines` block.

    ``header`` holds the ``line_no`` and ``line`` of the file's first line matching ``is_header``, or null.
    Only one row per block is shuffled.
    """
    blocks_df = lines_df.groupBy(BLOCK_KEY).agg(
        F.min("line_id").alias("first_id"),
        count("*").alias("length"),
        F.min(when(is_header, struct("line_id", "line"))).alias("found"),
    )
    file_window = Window.partitionBy("path")
    lines_before = F.sum("length").over(file_window.orderBy("block")) - col("length")
    header = F.min(
        expr(
            "IF(found IS NULL, NULL, struct(found.line_id + shift AS line_no, found.line AS line))"
        )
    )
    offsets_df = blocks_df.withColumn("shift", lines_before + 1 - col("first_id"))
    return offsets_df.select(
        *BLOCK_KEY, "shift", header.over(file_window).alias("header")
    )
