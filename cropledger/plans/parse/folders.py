"""Inspect the contents of the raw folders before parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, regexp_extract

from cropledger.domain import MONTH_KEY
from cropledger.functions.text import file_name
from cropledger.operators import saved_files
from cropledger.sources.files import read_files, write_files
from cropledger.sources.output import Output
from cropledger.sources.tables import read_table


def saved_file_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest file per series, crop, month and kind. Writes files with invalid names to ``stray_files``."""
    saves = read_table(spark, data_dir, "saved_files")
    Output(spark, out_dir).write("stray_files", saved_files.stray_files(saves))
    return saved_files.index_files(saves)


def first_last_files(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each folder's first and last text files and workbooks, to show the period a parse run will cover."""
    return saved_files.get_first_and_last_files(
        saved_files.index_files(read_table(spark, data_dir, "saved_files")), count
    )


def missing_text_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months with no text file in each folder, and flag whether a workbook covers them."""
    return saved_files.find_months_without_text(
        read_table(spark, data_dir, "saved_files")
    )


def spot_check_sample(
    spark: SparkSession, data_dir: str, per_group: int = 5, seed: int = 0
) -> DataFrame:
    """Return a reproducible, uniform sample of the latest files per crop, kind and year for manual review."""
    index = saved_files.index_files(read_table(spark, data_dir, "saved_files"))
    return saved_files.sample_files(index, per_group, seed)


def section_folder_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the latest text files to the ``section_files`` folder, then load it into the ``section_texts`` table."""
    output = Output(spark, out_dir)
    sections = saved_files.get_latest_saves(
        saved_files.filter_saved_texts(read_table(spark, data_dir, "saved_files"))
    )
    with output.replacing("section_files") as folder:
        export_section_files(sections.filter("body <> ''"), folder)
    return output.write(
        "section_texts", scan_section_files(spark, output.path("section_files"))
    )


def export_section_files(sections: DataFrame, folder: str) -> int:
    """Write each section's body, byte for byte, to ``SERIES_ID/CROP/FILE_NAME`` and return the file count."""
    files = sections.select(
        concat_ws("/", "series_id", "crop", file_name("file_path")).alias("path"),
        expr("binary(body) AS content"),
    )
    return write_files(files, folder).count()


def scan_section_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``SERIES_ID/CROP/CROP_YYYY_MM.txt`` file as one row, with key columns parsed from its path."""
    files = saved_files.parse_report_file_names(
        read_files(spark, folder, "*.txt"), "path"
    )
    series_id = regexp_extract("path", r"/(-?\d+)/[^/]+/[^/]+\z", 1).try_cast("bigint")
    keyed_files = files.withColumn("series_id", series_id)
    return keyed_files.selectExpr(
        *MONTH_KEY, "string(content) AS body", "length AS size_bytes"
    )
