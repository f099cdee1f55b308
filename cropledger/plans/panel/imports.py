"""Import exported panels after analysts have edited them, and audit the edits."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, regexp_extract, regexp_replace

from cropledger.domain import CROPS, MONTH_KEY, VALUE_COLUMNS
from cropledger.operators import panel_sheets
from cropledger.scope import RunScope, extract_crop_from_path
from cropledger.session import materialize, run_concurrently, using_settings
from cropledger.sources.files import repartition_by_size, list_files, with_content
from cropledger.sources.filesystem import HadoopFolder
from cropledger.sources.lines import read_lines
from cropledger.sources.output import Output

_ANY_CROP_PATTERN = "|".join(CROPS)
_FILE_SERIES_PATTERN = (
    rf"/(-?\d+)(?:(?:/data/processed)?/(?:{_ANY_CROP_PATTERN}))?/[^/]*\z"
)
_FILE_CROP_PATTERN = rf"/({_ANY_CROP_PATTERN})_[^/]*\z"
# The JVM won't JIT-compile methods above this bytecode size, and Spark would parse all of a row's cells in one method.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def read_exported_panels(
    spark: SparkSession,
    folder: str,
    crops: Sequence[str] = CROPS,
    series_id: int | None = None,
    pattern: str = "*",
) -> DataFrame:
    """Read panel workbooks and CSV files, parse them with :func:`panel_sheets.parse_text_rows` and materialize the rows.

    Workbooks are named ``CROP_*.xlsx`` and located in ``SERIES_ID``, ``SERIES_ID/CROP`` or
    ``SERIES_ID/data/processed/CROP``. If ``series_id`` is given, all workbooks are assigned to that series
    regardless of location. The same applies to ``.csv`` files without series and crop columns.
    Files and folders named for crops outside ``crops`` are skipped.
    """
    files = materialize(list_files(spark, folder, pattern, RunScope(crops)))
    path_key_columns = {
        "series_id": (
            regexp_extract("path", _FILE_SERIES_PATTERN, 1)
            if series_id is None
            else lit(str(series_id))
        ),
        "crop": regexp_extract("path", _FILE_CROP_PATTERN, 1),
    }
    workbooks = with_content(
        repartition_by_size(files.filter("endswith(path, '.xlsx')")), folder
    )
    workbooks = workbooks.withColumns(
        path_key_columns | {"path_crop": extract_crop_from_path("relative_path")}
    )
    text_rows = panel_sheets.extract_workbook_text_rows(workbooks)
    if not files.filter("endswith(path, '.csv')").isEmpty():
        lines = _read_csv_lines(spark, folder, crops).withColumns(path_key_columns)
        text_rows = text_rows.unionByName(panel_sheets.extract_csv_text_rows(lines))
    with using_settings(spark, _CODEGEN_SETTINGS):
        return materialize(
            panel_sheets.parse_text_rows(text_rows).filter(
                isnull("crop") | col("crop").isin(*crops)
            )
        )


def read_panel_workbooks(
    spark: SparkSession,
    folder: str,
    crops: Sequence[str] = CROPS,
    series_id: int | None = None,
) -> DataFrame:
    """Return each month in the panel workbooks under ``folder``, with its twelve values and most severe ``problem``.

    An entirely unusable file or row is returned as a row with a ``problem`` and null values.
    """
    rows = read_exported_panels(spark, folder, crops, series_id, "*.xlsx")
    months = panel_sheets.deduplicate_panel_months(rows).select(
        *MONTH_KEY, "problem", *VALUE_COLUMNS
    )
    return months.unionByName(
        rows.filter("problem IS NOT NULL").select(*MONTH_KEY, "problem"),
        allowMissingColumns=True,
    )


def quarantine_panel_rows(
    rows: DataFrame, output: Output, crops: Sequence[str]
) -> DataFrame:
    """Write invalid records from :func:`read_exported_panels` to ``panel_rejects`` and return the usable months."""
    months = materialize(panel_sheets.deduplicate_panel_months(rows))
    output.write_quarantine(
        "panel_rejects", panel_sheets.panel_rejects(rows, months), crops
    )
    return months


def audit_panel_edits(
    stored: DataFrame,
    panel_dir: str,
    out_dir: str | None = None,
    crops: Sequence[str] = CROPS,
    series_id: int | None = None,
) -> DataFrame:
    """List every value cell of the exported panels in ``panel_dir`` that differs from the ``stored`` panel.

    Each edit is classified as ``unreadable``, ``filled``, ``cleared`` or ``changed``, and includes both values,
    the file and the cell. Moved, added and deleted columns don't count as edits, and numbers are compared exactly.
    Writes and returns ``panel_edits``; corrupt files and invalid cells are also written to ``panel_rejects``.
    Both tables are overwritten for ``crops`` only.
    """
    spark = stored.sparkSession
    output = Output(spark, out_dir)
    rows = read_exported_panels(spark, panel_dir, crops, series_id)
    edits, _ = run_concurrently(
        spark,
        lambda: output.write_crops(
            "panel_edits", panel_sheets.find_edited_cells(rows, stored), crops
        ),
        lambda: quarantine_panel_rows(rows, output, crops),
    )
    return edits


def _read_csv_lines(
    spark: SparkSession, folder: str, crops: Sequence[str]
) -> DataFrame:
    """Read CSV lines and add ``path_crop``, skipping files named for crops outside ``crops``."""
    root_depth = len(re.findall("[^/]+", HadoopFolder(spark, folder).path))

    def extract_crop(path: Column) -> Column:
        return extract_crop_from_path(
            regexp_replace(path, rf"\A(?:[^/]++/++){{{root_depth}}}", "")
        )

    lines = read_lines(
        spark,
        folder,
        "*.csv",
        lambda path: extract_crop(path).isNull() | extract_crop(path).isin(*crops),
    )
    return lines.withColumn("path_crop", extract_crop(col("path")))
