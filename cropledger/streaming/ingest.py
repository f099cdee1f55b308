"""Extract sections from downloads as they arrive, recording exact counts for every batch.

Each batch is read once. Its counts are observed by the same tasks that write its sections and rejects,
so task retries are not double-counted. The counts are recorded before the stream advances. A replayed
batch overwrites its own partition and keeps its existing journal entry.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, inline, to_json

from cropledger.operators.sections import DELIVERY_OUTCOMES, classify_deliveries
from cropledger.sources.output import Output
from cropledger.sources.rules import CropMarker, read_crop_markers
from cropledger.sources.tables import stream_table
from cropledger.streaming.runner import run_stream_with_batch_ids

DELIVERIES_TABLE = "cut_deliveries"

_DELIVERY_SCHEMA = """
    batch_id bigint, file_id bigint, series_id bigint, report_month date, crop string, outcome string, section string"""
_LEDGER_ENTRY_SCHEMA = """
    batch_id bigint, counts array<struct<crop: string, outcome: string, deliveries: bigint, body_bytes: bigint>>"""


class IngestLedger:
    """Stores the ingest stream's sections, rejects and counts in ``output``. All can be read while it runs."""

    def __init__(self, output: Output):
        self._output = output
        self._journal = output.journal("ingest_counts")

    def catch_up(self, downloads: DataFrame, markers: Sequence[CropMarker]) -> None:
        """Ingest the rows that have arrived on the ``downloads`` stream since the last run."""
        crops = [marker.crop for marker in markers]

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts = self._write_counted(
                classify_deliveries(batch_df, markers), batch_id, crops
            )
            self._journal.add(batch_id, {"batch_id": batch_id, "counts": counts})

        run_stream_with_batch_ids(
            downloads, self._output, DELIVERIES_TABLE, apply_batch
        )

    def batches(self) -> DataFrame:
        """Return ``deliveries`` and ``body_bytes`` per completed batch, crop and outcome."""
        return self._journal.read(_LEDGER_ENTRY_SCHEMA).select(
            "batch_id", inline("counts")
        )

    def totals(self) -> DataFrame:
        """Return ``deliveries`` and ``body_bytes`` per crop and outcome, summed over all batches."""
        sum_exprs = (F.sum(name).alias(name) for name in ("deliveries", "body_bytes"))
        return self.batches().groupBy("crop", "outcome").agg(*sum_exprs)

    def sections(self) -> DataFrame:
        """Return the extracted sections, including duplicates from repeated deliveries."""
        return (
            self._output.read(DELIVERIES_TABLE, _DELIVERY_SCHEMA)
            .filter("outcome = 'ok'")
            .drop("outcome")
        )

    def rejects(self) -> DataFrame:
        """Return one row per delivery and crop that produced no section, with the reason in ``outcome``."""
        return (
            self._output.read(DELIVERIES_TABLE, _DELIVERY_SCHEMA)
            .filter("outcome <> 'ok'")
            .drop("section")
        )

    def _write_counted(
        self, classified_df: DataFrame, batch_id: int, crops: Sequence[str]
    ) -> list[dict]:
        groups = [(crop, outcome) for crop in crops for outcome in DELIVERY_OUTCOMES]
        size_exprs = (
            expr(f"IF(crop = '{crop}' AND outcome = '{outcome}', body_bytes, NULL)")
            for crop, outcome in groups
        )
        metrics = array(*(array(count(size), F.sum(size)) for size in size_exprs))
        observation = Observation()
        partition = f"batch_id={batch_id}"
        with self._output.replacing(DELIVERIES_TABLE, [partition]) as folder:
            observed_df = classified_df.observe(
                observation, to_json(metrics).alias("tallies")
            )
            observed_df.write.partitionBy("outcome").parquet(f"{folder}/{partition}")
        return [
            {
                "crop": crop,
                "outcome": outcome,
                "deliveries": deliveries,
                "body_bytes": size,
            }
            for (crop, outcome), (deliveries, size) in zip(
                groups, json.loads(observation.get["tallies"]), strict=True
            )
            if deliveries
        ]


def stream_ingest_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Extract sections from new downloads, and return cumulative delivery totals per crop and outcome.

    Every delivered row is counted once per crop, including duplicates. Sections and rejects are written to
    ``cut_deliveries``, partitioned by batch and outcome, and each batch's counts to ``ingest_counts``.
    A smaller ``files_per_batch`` reports progress more often; use :class:`IngestLedger` to read it.
    """
    ledger = IngestLedger(Output(spark, out_dir))
    ledger.catch_up(
        stream_table(spark, data_dir, "report_files", files_per_batch),
        read_crop_markers(spark, data_dir),
    )
    return ledger.totals()
