"""Resolve the outcome of each download task.

Tasks are always joined on series or file. The number of tasks per key is bounded by the calendar, and the
other side is unique by key, so neither a high-volume series nor null link or file keys can cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnull, lit, when

from cropledger.domain import MONTH_KEY, PAIR_KEY
from cropledger.operators.joins import join_aggregate, prefilter_by_ids
from cropledger.operators.ranking import get_latest_per_key
from cropledger.operators.sections import split_into_sections, filter_downloaded_texts
from cropledger.operators.titles import find_titled_sheet_positions
from cropledger.sources.rules import CropMarker

SAVE_KEY = ["series_id", "saved_path"]
SAVE_COLUMNS = [*SAVE_KEY, "crop", "report_month", "file_id"]
LOCATED_SCHEMA = """
    series_id bigint, crop string, report_month date, status string, query_url string,
    link_url string, file_id bigint, file_month date, saved_path string, sheet_positions array<int>"""
OUTCOME_SCHEMA = """
    series_id bigint, crop string, report_month date, status string,
    link_url string, file_id bigint, saved_path string"""

# Path of a saved file relative to its series. Format arguments: crop, year, month and kind.
_SAVED_PATH_FORMAT = "data/raw/%1$s/%1$s_%2$04d_%3$02d.%4$s"
_LINK_KEY = ["series_id", "link_url"]
_SECTION_KEY = [*PAIR_KEY, "file_id"]


def choose_downloads(
    tasks: DataFrame, sources: DataFrame, report_files: DataFrame
) -> DataFrame:
    """Join each task to the latest successful download of its link, without reading any file contents.

    ``status`` is final unless it is ``text_downloaded`` or ``workbook_downloaded``. ``file_month`` is
    the download's report month, which may differ from the task's.
    """
    successful_downloads = report_files.filter("http_status = 200").selectExpr(
        "series_id",
        "url AS link_url",
        "fetched_at",
        "file_id",
        "report_month AS file_month",
    )
    tasks_with_sources = tasks.join(
        sources.withColumn("has_page", lit(True)), MONTH_KEY, "left"
    )
    return tasks_with_sources.join(
        get_latest_per_key(successful_downloads, _LINK_KEY, "fetched_at", "file_id"),
        _LINK_KEY,
        "left",
    ).selectExpr(
        *MONTH_KEY,
        """
        CASE WHEN known_missing THEN 'known_missing'
             WHEN has_page IS NULL THEN 'page_error'
             WHEN kind IS NULL THEN 'no_link'
             WHEN file_id IS NULL THEN 'download_error'
             WHEN kind = 'txt' THEN 'text_downloaded'
             ELSE 'workbook_downloaded'
        END AS status
        """,
        "query_url",
        "IF(known_missing, NULL, link_url) AS link_url",
        "IF(known_missing, NULL, file_id) AS file_id",
        "file_month",
        f"format_string('{_SAVED_PATH_FORMAT}', crop, year(report_month), month(report_month), kind) AS saved_path",
    )


def locate_sheets(
    task_downloads: DataFrame, report_cells: DataFrame, markers: Sequence[CropMarker]
) -> DataFrame:
    """Resolve the status of workbook tasks, searching only the workbooks they reference.

    ``task_downloads`` is the materialized output of :func:`choose_downloads`. The result has ``LOCATED_SCHEMA``.
    """
    is_workbook = col("status") == "workbook_downloaded"
    titled_sheets = find_titled_sheet_positions(
        prefilter_by_ids(
            report_cells, task_downloads.filter(is_workbook).select("file_id")
        ),
        markers,
    )
    status = expr("""
        CASE WHEN titled_sheets IS NULL THEN 'bad_workbook'
             WHEN size(titled_sheets[crop]) > 0 THEN 'saved_sheets'
             ELSE 'no_matching_sheet'
        END
    """)
    workbook_tasks = task_downloads.filter(is_workbook).join(
        titled_sheets, "file_id", "left"
    )
    resolved_tasks = workbook_tasks.withColumns(
        {"status": status, "sheet_positions": expr("titled_sheets[crop]")}
    )
    return task_downloads.filter(~is_workbook).unionByName(
        resolved_tasks.drop("titled_sheets"), allowMissingColumns=True
    )


def extract_sections(
    task_downloads: DataFrame, report_files: DataFrame, markers: Sequence[CropMarker]
) -> DataFrame:
    """Extract crop sections, as ``body``, from the text files referenced by the materialized ``task_downloads``.

    The scan is pruned by month (a set bounded by the calendar) and by file ID before any text is searched.
    """
    text_tasks = task_downloads.filter("status = 'text_downloaded'")
    month_filter = col("report_month").isin(
        text_tasks.agg(collect_set("file_month")).first()[0]
    )
    texts = prefilter_by_ids(
        filter_downloaded_texts(report_files).filter(month_filter),
        text_tasks.select("file_id"),
    )
    sections = split_into_sections(
        texts.select("series_id", "file_id", "body"), markers
    ).filter("outcome = 'ok'")
    return sections.selectExpr(*_SECTION_KEY, "section AS body").dropDuplicates(
        _SECTION_KEY
    )


def get_saved_sections(located_tasks: DataFrame, sections: DataFrame) -> DataFrame:
    """Return the section for each text task whose download contains one."""
    return (
        located_tasks.filter("status = 'text_downloaded'")
        .join(sections, _SECTION_KEY)
        .select(*SAVE_COLUMNS, "body")
    )


def get_saved_worksheets(
    located_tasks: DataFrame, report_cells: DataFrame
) -> DataFrame:
    """Return the deduplicated cells of saved workbooks, limited to sheets with the crop's title."""
    workbook_tasks = located_tasks.filter("status = 'saved_sheets'")
    sheets = workbook_tasks.selectExpr(
        *SAVE_COLUMNS, "explode(sheet_positions) AS sheet_pos"
    )
    cell_columns = ["sheet_pos", "sheet_name", "row_no", "col_no", "cell_text"]
    # Deduplicate on a key other than the join key so Spark can still split a join skewed by a huge sheet.
    return (
        prefilter_by_ids(
            report_cells.drop("series_id"), workbook_tasks.select("file_id")
        )
        .join(sheets, ["file_id", "sheet_pos"])
        .groupBy(*SAVE_KEY, "crop", "report_month", *cell_columns)
        .agg(expr("max(file_id) AS file_id"))
        .select(*SAVE_COLUMNS, *cell_columns)
    )


def resolve_task_statuses(located_tasks: DataFrame, sections: DataFrame) -> DataFrame:
    """Return each task's final status. A text without its markers fails; it doesn't fall back to the workbook."""
    section_keys = (
        sections.select(_SECTION_KEY)
        .distinct()
        .withColumn("text_status", lit("saved_text"))
    )
    status = expr(
        "IF(status = 'text_downloaded', coalesce(text_status, 'markers_not_found'), status)"
    )
    resolved_tasks = located_tasks.join(section_keys, _SECTION_KEY, "left").withColumn(
        "status", status
    )
    return resolved_tasks.selectExpr(
        *MONTH_KEY,
        "status",
        "link_url",
        "file_id",
        "IF(status IN ('saved_text', 'saved_sheets'), saved_path, NULL) AS saved_path",
    )


def replace_saves(stored: DataFrame, saves: DataFrame) -> DataFrame:
    """Upsert ``saves`` into ``stored``, replacing all existing rows for each matching series and path."""
    return join_aggregate(
        stored, saves.select(SAVE_KEY).distinct(), SAVE_KEY, "left_anti"
    ).unionByName(saves)


def compare_saves(
    stored_saves: DataFrame, first_run_saves: DataFrame, second_run_id: str
) -> DataFrame:
    """Classify each saved file by how the second run changed it relative to the first run."""
    previous_saves = first_run_saves.selectExpr(*SAVE_KEY, "file_id AS earlier_file_id")
    change_kind = (
        when(col("run_id") != second_run_id, "kept")
        .when(isnull("earlier_file_id"), "added")
        .when(expr("earlier_file_id = file_id"), "unchanged")
        .otherwise("replaced")
    )
    return stored_saves.join(previous_saves, SAVE_KEY, "left").select(
        *SAVE_COLUMNS, change_kind.alias("change_kind")
    )


def count_task_statuses(outcomes: DataFrame) -> DataFrame:
    """Count tasks and series per crop, report year and status, with each status's share of its crop and year."""
    status_counts = outcomes.groupBy(
        "crop", expr("year(report_month) AS report_year"), "status"
    ).agg(expr("count(*) AS tasks"), expr("count(DISTINCT series_id) AS series_count"))
    yearly_task_count = F.sum("tasks").over(Window.partitionBy("crop", "report_year"))
    return status_counts.withColumn("task_share", col("tasks") / yearly_task_count)


def list_backlog(
    located_tasks: DataFrame, listing_pages: DataFrame, report_files: DataFrame
) -> DataFrame:
    """List the distinct page and file URLs that failed tasks depend on, with their fetch attempt counts."""
    url_key = ["series_id", "url_kind", "url"]
    pending_urls = (
        located_tasks.filter(
            "status IN ('page_error', 'download_error', 'bad_workbook')"
        )
        .selectExpr(
            "series_id",
            "IF(status = 'page_error', 'page', 'file') AS url_kind",
            "IF(status = 'page_error', query_url, link_url) AS url",
        )
        .groupBy(url_key)
        .agg(expr("count(*) AS tasks"))
    )
    fetch_columns = ["series_id", "url", "fetched_at", "http_status"]
    attempts = (
        listing_pages.selectExpr(
            *fetch_columns, "'page' AS url_kind", "fetch_id AS attempt_id"
        )
        .unionByName(
            report_files.selectExpr(
                *fetch_columns, "'file' AS url_kind", "file_id AS attempt_id"
            )
        )
        .distinct()
        .groupBy(url_key)
        .agg(
            expr("count(*) AS attempts"),
            expr("max_by(http_status, struct(fetched_at, attempt_id)) AS last_status"),
        )
    )
    return pending_urls.join(attempts, url_key, "left").fillna({"attempts": 0})
