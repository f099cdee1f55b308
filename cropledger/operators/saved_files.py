"""Raw file inventory: report file name parsing, deduplication to the latest save, and coverage checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    count,
    explode,
    expr,
    lit,
    make_date,
    regexp_extract,
    row_number,
)

from cropledger.domain import CROPS, MONTH_KEY, PAIR_KEY
from cropledger.functions.dates import is_known_missing, month_range
from cropledger.functions.text import file_name
from cropledger.operators.ranking import get_latest_per_key, get_top_n_per_key

FILE_KEY = [*MONTH_KEY, "kind"]

# Report files are named CROP_YYYY_MM.txt or CROP_YYYY_MM.xls.
_REPORT_NAME_PATTERN = (
    rf"\A({'|'.join(CROPS)})_((?:19|20)\d\d)_(0[1-9]|1[0-2])\.(txt|xls)\z"
)


def parse_report_file_names(files: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Keep files matching the report name pattern and parse their ``crop``, ``report_month`` and ``kind``."""
    name = file_name(path_col)
    crop, year, month, kind = (
        regexp_extract(name, _REPORT_NAME_PATTERN, group) for group in range(1, 5)
    )
    report_month = make_date(year.try_cast("int"), month.try_cast("int"), lit(1))
    return files.filter(name.rlike(_REPORT_NAME_PATTERN)).withColumns(
        {"crop": crop, "report_month": report_month, "kind": kind}
    )


def stray_files(saved_files: DataFrame) -> DataFrame:
    """Return the saved files that do not match the report name pattern."""
    unmatched_files = saved_files.filter(
        ~file_name("file_path").rlike(_REPORT_NAME_PATTERN)
    )
    return unmatched_files.selectExpr(
        "save_id", "series_id", "file_path", "saved_at", "'not_a_report_name' AS reason"
    )


def filter_saved_texts(saved_files: DataFrame) -> DataFrame:
    """Return all saves of text sections, including superseded ones."""
    return parse_report_file_names(saved_files.filter("endswith(file_path, '.txt')"))


def get_latest_saves(saves: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest save of each report file; ``extra_keys`` distinguish multiple rows of one save.

    Reduce ``body`` to what is needed before calling this, to avoid shuffling full texts.
    """
    return get_latest_per_key(saves, [*FILE_KEY, *extra_keys], "saved_at", "save_id")


def get_latest_workbooks(saved_files: DataFrame) -> DataFrame:
    """Return the month key and ``save_id`` of each workbook's latest save."""
    saves = parse_report_file_names(saved_files.filter("endswith(file_path, '.xls')"))
    return get_latest_saves(saves).select(*MONTH_KEY, "save_id")


def index_files(saved_files: DataFrame) -> DataFrame:
    """Return one row per report file, with its latest save and save count."""
    files = (
        parse_report_file_names(saved_files)
        .groupBy(FILE_KEY)
        .agg(
            expr("max(struct(saved_at, save_id, file_path)) AS current"),
            expr("count(*) AS saves"),
        )
    )
    return files.select(*FILE_KEY, "current.save_id", "current.file_path", "saves")


def get_first_and_last_files(file_index: DataFrame, n: int) -> DataFrame:
    """Return the first and last ``n`` files per series, crop and kind."""
    window = Window.partitionBy(*PAIR_KEY, "kind")
    ranked_files = file_index.select(
        *PAIR_KEY,
        "kind",
        "report_month",
        row_number().over(window.orderBy("report_month")).alias("file_no"),
        count("*").over(window).cast("int").alias("file_count"),
        "file_path",
    )
    return ranked_files.filter(f"file_no <= {n} OR file_no > file_count - {n}")


def find_months_without_text(saved_files: DataFrame) -> DataFrame:
    """Find missing months between each pair's first and last text, flagging available workbooks and known gaps."""
    months_by_pair = (
        parse_report_file_names(saved_files)
        .groupBy(PAIR_KEY)
        .agg(
            expr(
                "collect_set(report_month) FILTER (WHERE kind = 'txt') AS text_months"
            ),
            expr(
                "collect_set(report_month) FILTER (WHERE kind = 'xls') AS workbook_months"
            ),
        )
    )
    calendar = month_range(array_min("text_months"), array_max("text_months"))
    missing_months = months_by_pair.withColumn(
        "report_month", explode(array_except(calendar, "text_months"))
    )
    return missing_months.select(
        *MONTH_KEY,
        expr("array_contains(workbook_months, report_month) AS has_workbook"),
        is_known_missing("report_month").alias("known_missing"),
    )


def sample_files(file_index: DataFrame, per_group: int, seed: int) -> DataFrame:
    """Take a stratified sample of ``per_group`` files, chosen uniformly within each crop, kind and report year.

    Files are ranked by a hash of the file key, so the sample is unaffected by row order or re-saves.
    """
    group_key = ["crop", "kind", "report_year"]
    files = file_index.withColumn("report_year", F.year("report_month"))
    file_key_sql = ", ".join(FILE_KEY)
    sample = get_top_n_per_key(
        files,
        group_key,
        f"xxhash64({seed:d}, {file_key_sql}), {file_key_sql}",
        per_group,
    )
    group_counts = files.groupBy(group_key).agg(expr("count(save_id) AS group_files"))
    return sample.join(group_counts, group_key).select(
        "save_id", *FILE_KEY, "report_year", "group_files"
    )
