"""Extraction of each crop's table from the full report text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, lit, map_from_arrays

from cropledger.functions.spans import find_marker_spans
from cropledger.sources.rules import CropMarker

# Number of lines kept above a table's title. They hold the issue and month, used to validate a saved file.
HEADER_LINES = 2

DELIVERY_OUTCOMES = ("download_error", "not_text", "no_start", "no_end", "ok")


def filter_downloaded_texts(report_files: DataFrame) -> DataFrame:
    """Return the successfully downloaded text reports."""
    return report_files.filter("kind = 'txt' AND http_status = 200")


def split_into_sections(
    texts: DataFrame, markers: Sequence[CropMarker], header_lines: int = HEADER_LINES
) -> DataFrame:
    """Return one row per text and crop, replacing ``body`` with ``outcome``, ``end_rank`` and ``section``.

    A section starts ``header_lines`` above the first title of its crop and ends just before the
    highest-priority end marker found anywhere after that title. ``end_rank`` is that marker's rank.
    The outcome is ``ok``, ``no_start`` or ``no_end``. No shuffle is required.
    """
    spans = find_marker_spans(
        "body", [(marker.start_pattern, marker.end_patterns) for marker in markers]
    )
    spans_by_crop = map_from_arrays(lit([marker.crop for marker in markers]), spans)
    return texts.select("*", explode(spans_by_crop).alias("crop", "span")).selectExpr(
        *(name for name in texts.columns if name != "body"),
        "crop",
        """
        CASE WHEN span.start_byte IS NULL THEN 'no_start'
             WHEN span.end_byte IS NULL THEN 'no_end'
             ELSE 'ok'
        END AS outcome
        """,
        "span.end_rank",
        rf"""
        substring_index(string(substr(binary(body), 1, span.start_byte)), '\n', {-header_lines - 1})
            || string(substr(binary(body), span.start_byte + 1, span.end_byte - span.start_byte)) AS section
        """,
    )


def classify_deliveries(
    report_files: DataFrame, markers: Sequence[CropMarker]
) -> DataFrame:
    """Return one row per download and crop, with one of ``DELIVERY_OUTCOMES``, its ``section`` and ``body_bytes``.

    Error pages and workbooks are not searched. No shuffle is required.
    """
    classified_files = report_files.selectExpr(
        "file_id",
        "series_id",
        "report_month",
        "bigint(coalesce(octet_length(body), 0)) AS body_bytes",
        "CASE WHEN NOT http_status <=> 200 THEN 'download_error' WHEN kind <> 'txt' THEN 'not_text' END AS refusal",
        "IF(refusal IS NULL, body, NULL) AS body",
    )
    return (
        split_into_sections(classified_files, markers)
        .withColumn("outcome", coalesce("refusal", "outcome"))
        .drop("refusal")
    )
