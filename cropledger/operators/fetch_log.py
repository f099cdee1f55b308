"""Fetcher monitoring: hourly failure metrics, link observations and link-to-download matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from cropledger.functions.dates import period_number
from cropledger.operators.joins import join_aggregate
from cropledger.operators.links import extract_report_links, parse_successful_pages
from cropledger.operators.ranking import get_top_n_per_key

SECONDS_PER_HOUR = 3600

# A listed link is expected to be downloaded within this time.
MAX_DOWNLOAD_DELAY_SECONDS = 600

_MICROS_PER_SECOND = 1_000_000
_LINK_KEY = ["series_id", "link_url"]

# Each observation is ranked twice per link: once to find the earliest and once to find the latest.
LINK_OBSERVATION_KEY = [*_LINK_KEY, "is_last"]
LINK_OBSERVATION_ORDER = "IF(is_last, -1, 1) * unix_micros(fetched_at), fetch_id"


def select_fetch_metadata(listing_pages: DataFrame) -> DataFrame:
    """Select page fetch metadata, dropping the HTML content."""
    return listing_pages.selectExpr(
        "fetch_id",
        "series_id",
        "report_month",
        "fetched_at",
        "http_status",
        "coalesce(html, '') = '' AS is_empty",
    )


def compute_hourly_health(fetches: DataFrame) -> DataFrame:
    """Count fetches, timeouts, HTTP errors and empty pages per series and UTC hour. Expects deduplicated input."""
    hour_start = timestamp_seconds(
        period_number("fetched_at", SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
    hourly_counts = fetches.groupBy("series_id", hour_start.alias("window_start")).agg(
        expr("count(*) AS fetches"),
        expr("count_if(http_status IS NULL) AS timeouts"),
        expr("count_if(http_status <> 200) AS http_errors"),
        expr("count_if(http_status = 200 AND is_empty) AS empty_pages"),
    )
    return hourly_counts.withColumn(
        "failure_rate", expr("(timeouts + http_errors + empty_pages) / fetches")
    )


def extract_link_observations(listing_pages: DataFrame) -> DataFrame:
    """Return the report links of every successful page fetch, once per value of ``is_last``."""
    links = extract_report_links(parse_successful_pages(listing_pages)).select(
        *_LINK_KEY, "fetch_id", "report_month", "fetched_at"
    )
    return links.withColumn("is_last", explode(lit([False, True])))


def compute_first_last_seen(observations: DataFrame) -> DataFrame:
    """Return the first-seen and last-seen timestamps per series and link, with the first fetch that listed it."""
    seen_ranges = observations.groupBy(_LINK_KEY).agg(
        expr(
            "min(struct(fetched_at AS first_seen_at, fetch_id, report_month)) AS first"
        ),
        expr("max(fetched_at) AS last_seen_at"),
    )
    return seen_ranges.select(
        *_LINK_KEY,
        "first.fetch_id",
        "first.report_month",
        "first.first_seen_at",
        "last_seen_at",
    )


def extract_listed_links(listing_pages: DataFrame) -> DataFrame:
    """Return one row per report link of each successful page fetch."""
    return extract_report_links(parse_successful_pages(listing_pages)).select(
        "fetch_id", *_LINK_KEY, "fetched_at"
    )


def select_download_metadata(report_files: DataFrame) -> DataFrame:
    """Select download metadata, dropping the file content."""
    return report_files.selectExpr(
        "file_id", "series_id", "url AS link_url", "fetched_at", "http_status"
    )


def match_downloads(links: DataFrame, downloads: DataFrame) -> DataFrame:
    """Match each listed link to the earliest download of its URL within the maximum delay, if any.

    This is a forward as-of join that avoids generating candidate pairs. A URL's downloads and distinct
    listing timestamps are unioned and sorted within one-second partitions. A listing with no match in
    its own second falls back to the first download in a later second, found by sorting one summary row
    per second. Even for a hot URL, a window partition holds at most one second of distinct timestamps.
    """
    candidates = get_top_n_per_key(
        downloads, [*_LINK_KEY, "fetched_at"], "file_id", 1
    ).selectExpr(
        *_LINK_KEY, "fetched_at", "struct(fetched_at, file_id, http_status) AS offer"
    )
    timeline = (
        links.select(*_LINK_KEY, "fetched_at")
        .distinct()
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn("second", unix_seconds("fetched_at"))
    )
    lookahead_window = Window.partitionBy(*_LINK_KEY, "second").orderBy(
        desc("fetched_at")
    )
    listing_times = timeline.withColumn(
        "same_second", F.min("offer").over(lookahead_window)
    ).filter("offer IS NULL")
    delay_sql = f"(unix_micros(download.fetched_at) - unix_micros(fetched_at)) / {_MICROS_PER_SECOND}"
    next_downloads = (
        listing_times.join(
            _find_next_download_per_second(timeline), [*_LINK_KEY, "second"]
        )
        .withColumn("download", coalesce("same_second", "later"))
        .selectExpr(
            *_LINK_KEY,
            "fetched_at",
            "download.file_id",
            "download.http_status",
            f"{delay_sql} AS wait_seconds",
        )
        .filter(f"wait_seconds <= {MAX_DOWNLOAD_DELAY_SECONDS}")
    )
    matches = join_aggregate(links, next_downloads, [*_LINK_KEY, "fetched_at"], "left")
    return matches.select(
        "fetch_id", "link_url", "fetched_at", "file_id", "http_status", "wait_seconds"
    )


def _find_next_download_per_second(timeline: DataFrame) -> DataFrame:
    """For each link and second, return the first download in a subsequent second as ``later``.

    Time buckets are as long as the maximum delay. Each second is also replicated into the previous
    bucket so that matches can cross a bucket boundary.
    """
    time_bucket = floor(col("second") / MAX_DOWNLOAD_DELAY_SECONDS)
    bucket_window = Window.partitionBy(*_LINK_KEY, "slot").orderBy(desc("second"))
    return (
        timeline.groupBy(*_LINK_KEY, "second")
        .agg(F.min("offer").alias("offer"))
        .withColumn("slot", explode(array(time_bucket, time_bucket - 1)))
        .withColumn(
            "later",
            F.min("offer").over(
                bucket_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(col("slot") == time_bucket)
        .select(*_LINK_KEY, "second", "later")
    )
