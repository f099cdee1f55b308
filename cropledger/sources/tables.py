"""Schemas and readers for the input tables. Each is a file or directory ``NAME.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from cropledger.domain import VALUES_SCHEMA

_CELL_COLUMNS = "series_id bigint, sheet_pos int, sheet_name string, row_no int, col_no int, cell_text string"

SCHEMAS = {
    "harvest_requests": """
        request_id bigint, series_id bigint, base_url string, crops array<string>,
        start_year string, start_month string, end_year string, end_month string, requested_at timestamp""",
    "listing_pages": """
        fetch_id bigint, series_id bigint, report_month date, url string,
        fetched_at timestamp, http_status int, html string""",
    "pages": "page_id bigint, url string, html string",
    "report_files": """
        file_id bigint, series_id bigint, report_month date, url string, kind string,
        fetched_at timestamp, http_status int, body string""",
    "report_cells": f"file_id bigint, {_CELL_COLUMNS}",
    "workbook_blobs": """
        blob_id bigint, series_id bigint, report_month date, received_at timestamp, file_bytes binary""",
    "saved_files": "save_id bigint, series_id bigint, file_path string, saved_at timestamp, body string",
    "saved_cells": f"save_id bigint, {_CELL_COLUMNS}",
    "manual_rows": """
        entry_id bigint, series_id bigint, crop string, report_month date, planted_values array<double>,
        harvested_values array<double>, yield_values array<double>, entered_at timestamp""",
    "monthly_rows": f"""
        row_id bigint, series_id bigint, crop string, report_month date, origin string,
        loaded_at timestamp, {VALUES_SCHEMA}""",
    "published_figures": """
        figure_id bigint, series_id bigint, crop string, season string, statistic string,
        unit string, amount double, preliminary boolean, published_on date""",
    "crop_markers": "crop string, start_pattern string, end_patterns array<string>, sheet_title string",
    "label_rules": """
        rule_id bigint, crop string, kind string, measure_name string, valid_from date,
        match_kind string, label_text string, strip_words array<string>, sheet_width int""",
}

# Maximum input size per streaming micro-batch. A larger backlog is split across several batches.
BYTES_PER_BATCH = 256 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table, limiting each micro-batch to ``files_per_batch`` if set, or to ``BYTES_PER_BATCH``."""
    rate_limit_option = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    )
    # The braces make the path a glob, which the file source accepts for both a directory and a single file.
    reader = spark.readStream.schema(SCHEMAS[name]).option(*rate_limit_option)
    # By default, the source skips files modified more than a week before the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
