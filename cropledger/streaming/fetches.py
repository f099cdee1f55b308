"""Streaming jobs that monitor the fetcher."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cropledger.operators import fetch_log
from cropledger.session import run_concurrently
from cropledger.sources.output import Output
from cropledger.sources.stored_table import (
    SERIES_BUCKETS,
    DeduplicationRule,
    partition_by_series_bucket,
    partition_by_utc_week,
)
from cropledger.sources.tables import stream_table
from cropledger.streaming.runner import catch_up, run_stateful_stream
from cropledger.streaming.sessions import sessionize_fetches


def stream_new_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = SERIES_BUCKETS,
) -> DataFrame:
    """Upsert each report link's first and last observation into ``seen_links``, and return one row per link."""
    output = Output(spark, out_dir)
    first_last_rule = DeduplicationRule(
        fetch_log.LINK_OBSERVATION_KEY, fetch_log.LINK_OBSERVATION_ORDER
    )
    links_table = output.stored_table(
        "seen_links", partition_by_series_bucket(buckets), first_last_rule
    )
    pages = stream_table(spark, data_dir, "listing_pages")
    catch_up(
        pages,
        output,
        "seen_links",
        lambda batch_df: links_table.upsert(
            fetch_log.extract_link_observations(batch_df)
        ),
    )
    return fetch_log.compute_first_last_seen(links_table.read())


def stream_link_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join listed links to their downloads in ``link_matches``, and return that table.

    A null ``file_id`` means the link was not downloaded within ten minutes. Either side of the join can
    arrive first, so both are stored, and the join is recomputed for the weekly partitions a batch affects.
    """
    output = Output(spark, out_dir)
    links_table, downloads_table, matches_table = (
        output.stored_table(name, partition_by_utc_week("fetched_at"))
        for name in ("link_log", "download_log", "link_matches")
    )

    def apply_batch(batch_df: DataFrame) -> None:
        new_links = fetch_log.extract_listed_links(
            batch_df.filter("fetch_id IS NOT NULL")
        )
        new_downloads = fetch_log.select_download_metadata(
            batch_df.filter("file_id IS NOT NULL")
        )
        link_weeks, download_weeks = run_concurrently(
            spark,
            lambda: links_table.add_new(new_links, ["fetch_id", "link_url"]),
            lambda: downloads_table.add_new(new_downloads, ["file_id"]),
        )
        # A download in the first minutes of a week can match a link from the end of the previous week.
        affected_weeks = (
            link_weeks | download_weeks | {week - 1 for week in download_weeks}
        )
        candidate_downloads = downloads_table.read(
            affected_weeks | {week + 1 for week in affected_weeks}
        )
        matches_table.replace(
            fetch_log.match_downloads(
                links_table.read(affected_weeks), candidate_downloads
            )
        )

    pages = stream_table(spark, data_dir, "listing_pages")
    files = stream_table(spark, data_dir, "report_files").drop("body")
    catch_up(
        pages.unionByName(files, allowMissingColumns=True),
        output,
        "link_matches",
        apply_batch,
    )
    return matches_table.read().drop("fetched_at")


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count page fetches and failures per series and hour in ``fetch_health``, and return that table."""
    output = Output(spark, out_dir)
    fetches_table = output.stored_table(
        "health_fetch_log", partition_by_utc_week("fetched_at")
    )
    health_table = output.stored_table(
        "fetch_health", partition_by_utc_week("window_start")
    )

    def apply_batch(batch_df: DataFrame) -> None:
        affected_weeks = fetches_table.add_new(batch_df, ["fetch_id"])
        health_table.replace(
            fetch_log.compute_hourly_health(fetches_table.read(affected_weeks))
        )

    catch_up(
        fetch_log.select_fetch_metadata(stream_table(spark, data_dir, "listing_pages")),
        output,
        "fetch_health",
        apply_batch,
    )
    return health_table.read()


def stream_harvest_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = SERIES_BUCKETS,
    state_partitions: int | None = None,
) -> DataFrame:
    """Sessionize each series' fetches into ``harvest_sessions``, and return the sessions not superseded.

    A late fetch can merge two sessions, in which case the later one is marked ``superseded``. A batch
    reads only its own fetch IDs and series from Spark's state store; the stored table is append-only.
    """
    output = Output(spark, out_dir)
    dedup_rule = DeduplicationRule(["series_id", "started_at"], "version DESC")
    sessions_table = output.stored_table(
        "harvest_sessions", partition_by_series_bucket(buckets), dedup_rule
    )

    def apply_batch(batch_df: DataFrame) -> None:
        sessions_table.upsert(
            batch_df.withColumn("version", lit(sessions_table.version))
        )

    updates = sessionize_fetches(
        stream_table(spark, data_dir, "listing_pages").drop("url", "html")
    )
    run_stateful_stream(
        updates, output, "harvest_sessions", apply_batch, state_partitions
    )
    return sessions_table.read().filter("NOT superseded").drop("superseded", "version")
