"""Incrementally update sections, measures, the panel and the annual table as their inputs arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cropledger.domain import MEASURE_KEY, MONTH_KEY, VINTAGES
from cropledger.operators.annual import compute_annual_updates
from cropledger.operators.panel import clean_loads
from cropledger.operators.saved_files import filter_saved_texts
from cropledger.operators.sections import split_into_sections, filter_downloaded_texts
from cropledger.operators.text_measures import find_measure_lines, parse_measure_lines
from cropledger.plans.panel.history import LATEST_LOAD_RULE, CURRENT_PANEL_TABLE
from cropledger.session import cached
from cropledger.sources.output import Output
from cropledger.sources.rules import read_crop_markers, read_label_rules
from cropledger.sources.stored_table import (
    SERIES_BUCKETS,
    DeduplicationRule,
    partition_by_series_bucket,
)
from cropledger.sources.tables import stream_table
from cropledger.streaming.runner import catch_up, run_stateful_stream


def stream_crop_sections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract sections from new downloads into ``landed_sections``, and return that table.

    Downloads that are missing a crop's markers are written to ``unmarked_downloads``.
    """
    output = Output(spark, out_dir)
    markers = read_crop_markers(spark, data_dir)
    sections_table = output.stored_table("landed_sections")
    unmarked_table = output.stored_table("unmarked_downloads")
    key_cols = ["file_id", "crop"]
    metadata_cols = ["series_id", "report_month"]

    def apply_batch(batch_df: DataFrame) -> None:
        texts = filter_downloaded_texts(batch_df).select(
            "file_id", *metadata_cols, "body"
        )
        with cached(split_into_sections(texts, markers)) as sections:
            unmarked_table.add_new(
                sections.filter("outcome <> 'ok'").select(
                    *key_cols, *metadata_cols, "outcome"
                ),
                key_cols,
            )
            sections_table.add_new(
                sections.filter("outcome = 'ok'").select(
                    *key_cols, *metadata_cols, "section"
                ),
                key_cols,
            )

    catch_up(
        stream_table(spark, data_dir, "report_files"),
        output,
        "landed_sections",
        apply_batch,
    )
    return sections_table.read()


def stream_text_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse newly saved texts into ``current_text_values``, and return that table.

    A newer save overwrites all measures for its month, even if it fails to parse.
    """
    output = Output(spark, out_dir)
    rules = read_label_rules(spark, data_dir)
    values_table = output.stored_table(
        "current_text_values",
        winner=DeduplicationRule(MEASURE_KEY, "saved_at DESC, save_id DESC"),
    )

    def apply_batch(batch_df: DataFrame) -> None:
        parsed_df = parse_measure_lines(
            find_measure_lines(filter_saved_texts(batch_df), rules)
        )
        values_table.upsert(
            parsed_df.select(*MEASURE_KEY, "save_id", "status", *VINTAGES, "saved_at")
        )

    catch_up(
        stream_table(spark, data_dir, "saved_files"),
        output,
        "current_text_values",
        apply_batch,
    )
    return values_table.read().drop("saved_at")


def stream_panel_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new loads into ``current_panel``, and return that table."""
    output = Output(spark, out_dir)
    panel_table = output.stored_table(CURRENT_PANEL_TABLE, winner=LATEST_LOAD_RULE)
    catch_up(
        clean_loads(stream_table(spark, data_dir, "monthly_rows")),
        output,
        CURRENT_PANEL_TABLE,
        panel_table.upsert,
    )
    return panel_table.read()


def stream_annual_final(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = SERIES_BUCKETS,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update ``current_annual`` from new loads, and return that table.

    A load can affect its own season, the next season's yield change and a pair's span. Only those
    three keys are read from Spark's state store; the stored table is append-only.
    """
    output = Output(spark, out_dir)
    dedup_rule = DeduplicationRule(MONTH_KEY, "is_stated DESC, version DESC")
    annual_table = output.stored_table(
        "current_annual", partition_by_series_bucket(buckets), dedup_rule
    )

    def apply_batch(batch_df: DataFrame) -> None:
        annual_table.upsert(batch_df.withColumn("version", lit(annual_table.version)))

    updates = compute_annual_updates(stream_table(spark, data_dir, "monthly_rows"))
    run_stateful_stream(
        updates, output, "current_annual", apply_batch, state_partitions
    )
    return annual_table.read().drop("is_stated", "version")
