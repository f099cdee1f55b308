"""Identify the report files in a raw data directory and extract their text and first-sheet cells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    regexp_extract,
    row_number,
    when,
    xxhash64,
)

from cropledger.domain import CROPS, MONTH_KEY
from cropledger.operators.saved_files import FILE_KEY, parse_report_file_names
from cropledger.scope import extract_crop_from_path
from cropledger.session import materialize
from cropledger.sources.workbooks import with_first_sheet

_SERIES_FOLDER_PATTERN = r"/(0|-?[1-9]\d*)(?:/data/raw)?"
_REPORT_PATH_PATTERN = rf"/(?<crop>{'|'.join(CROPS)})/\k<crop>_(?:19|20)\d\d_(?:0[1-9]|1[0-2])\.(?:txt|xls)\z"


def identify_files(files: DataFrame, series_id: int | None = None) -> DataFrame:
    """Parse the report key from each path in a file listing, or set the ``reason`` the file is rejected.

    Report paths match ``SERIES_ID/CROP/CROP_YYYY_MM.KIND``, with an optional ``data/raw`` after the
    series. If ``series_id`` is given, the directory holds only that series and the series level is optional.
    If a report has several files, the one with the shortest path is used. The listing is read once
    and materialized with each file's crop and series, so downstream steps do not repeat the path matching.
    """
    if series_id is None:
        raw_series_id = regexp_extract(
            "path", _SERIES_FOLDER_PATTERN + _REPORT_PATH_PATTERN, 1
        )
    else:
        raw_series_id = when(col("path").rlike(_REPORT_PATH_PATTERN), lit(series_id))
    # A report under another crop's directory would be missed by a run for its own crop, so all runs exclude it.
    matches_path_crop = expr("startswith(substring_index(path, '/', -1), crop)")
    keyed_files = files.withColumn(
        "crop", extract_crop_from_path("relative_path")
    ).drop("relative_path")
    keyed_files = materialize(
        keyed_files.withColumn(
            "series_id", when(matches_path_crop, raw_series_id.try_cast("bigint"))
        )
    )
    shortest_path_window = Window.partitionBy(FILE_KEY).orderBy(length("path"), "path")
    reports = parse_report_file_names(
        keyed_files.filter("series_id IS NOT NULL"), "path"
    ).withColumn(
        "reason", when(row_number().over(shortest_path_window) > 1, "repeated_report")
    )
    unrecognized_files = keyed_files.filter("series_id IS NULL").withColumn(
        "reason", lit("not_a_report_name")
    )
    return reports.unionByName(unrecognized_files, allowMissingColumns=True)


def report_files(identified_files: DataFrame) -> DataFrame:
    """Return the accepted file for each report, with a ``file_id`` hashed from its key."""
    file_id = xxhash64(*FILE_KEY).alias("file_id")
    return identified_files.filter("reason IS NULL").select(
        *FILE_KEY, file_id, "path", "length", "modified"
    )


def stray_paths(identified_files: DataFrame) -> DataFrame:
    """Return the rejected files, each with its ``reason`` and the ``crop`` from its path, if any."""
    return identified_files.filter("reason IS NOT NULL").select(
        "path", "crop", "reason"
    )


def decode_texts(text_files: DataFrame) -> DataFrame:
    """Decode ``content`` into ``body``, setting ``problem`` if the file was not opened, is empty or is not UTF-8."""
    return text_files.selectExpr(
        *MONTH_KEY,
        "file_id",
        "try_validate_utf8(string(content)) AS body",
        """
        CASE WHEN content IS NULL THEN 'not_opened'
             WHEN body IS NULL THEN 'not_utf8'
             WHEN body = '' THEN 'no_content'
        END AS problem
        """,
    )


def extract_first_sheet_cells(workbooks: DataFrame) -> DataFrame:
    """Return the non-empty cells of each workbook's first sheet as text, or one row with the file's ``problem``."""
    return (
        with_first_sheet(workbooks.select("file_id", "content"))
        .selectExpr(
            "file_id", "1 AS sheet_pos", "sheet.problem", "inline_outer(sheet.rows)"
        )
        .selectExpr(
            "* EXCEPT (col_nos, texts)",
            "inline_outer(arrays_zip(col_nos, texts)) AS (col_no, cell_text)",
        )
        .filter("row_no IS NOT NULL OR problem IS NOT NULL")
    )
