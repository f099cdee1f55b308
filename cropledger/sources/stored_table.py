"""A partitioned Parquet table that supports atomic, incremental merges.

Overwriting partitions that Spark is also reading risks data loss if the job is interrupted.
Instead, each commit writes the affected partitions to a new directory, then adds a small manifest
listing the table's current directories. Readers use the latest manifest, so commits are atomic.
Unaffected partitions are neither read nor rewritten. Only one writer at a time is supported.
"""

import uuid
from collections.abc import Callable, Collection
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from cropledger.operators.ranking import get_top_n_per_key
from cropledger.session import cached
from cropledger.sources.filesystem import HadoopFolder

REPORT_YEAR_PARTITION = "year(report_month)"
SERIES_BUCKETS = 16

# Compact a partition after this many appends to prevent small files from accumulating.
MAX_FOLDERS_PER_PARTITION = 32


def partition_by_report_months(months: int) -> str:
    """Return a partition expression for periods of ``months`` report months. With 12, the value is the year."""
    return f"floor((12 * year(report_month) + month(report_month) - 1) / {months:d})"


def partition_by_utc_week(timestamp_col: str) -> str:
    """Return a partition expression for consecutively numbered seven-day periods."""
    return f"floor(unix_seconds({timestamp_col}) / 604800)"


def partition_by_series_bucket(buckets: int = SERIES_BUCKETS) -> str:
    """Return an expression that hash-partitions by ``series_id``."""
    return f"pmod(xxhash64(series_id), {buckets:d})"


class DeduplicationRule(NamedTuple):
    """A rule that keeps the first row per ``key``, sorted by the SQL ordering ``order``."""

    key: list[str]
    order: str


class StoredTable:
    """A versioned Parquet table stored at ``path``.

    ``partitioning`` is a SQL expression that maps each row to one of a bounded set of integers.
    Rows that can replace each other must map to the same partition. With a ``winner`` deduplication
    rule, upserts are append-only and superseded rows are dropped at read time (merge-on-read).
    An existing table keeps the partitioning and deduplication rule it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: str = REPORT_YEAR_PARTITION,
        winner: DeduplicationRule | None = None,
    ):
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        versions = self._folder.names("versions")
        self._state: dict[str, Any] = {
            "version": 0,
            "partitioning": partitioning,
            "winner": winner,
            "partitions": {},
        }
        if versions:
            self._state |= self._folder.read_record(f"versions/{versions[-1]}")

    @property
    def partitioning(self) -> str:
        """The table's SQL partition expression."""
        return self._state["partitioning"]

    @property
    def version(self) -> int:
        """The number of commits written to the table."""
        return self._state["version"]

    @property
    def exists(self) -> bool:
        """Whether any batch, even an empty one, has been committed."""
        return self.version > 0

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given ``partitions``. Later commits don't affect the result."""
        if not self.exists:
            raise FileNotFoundError(f"nothing is stored at {self._folder.path}")
        selected_partitions = set(
            map(int, self._state["partitions"]) if partitions is None else partitions
        )
        to_deduplicate = {
            partition
            for partition in selected_partitions
            if self._state["winner"] and self._changes(partition)[1:]
        }
        passthrough_df = self._scan(selected_partitions - to_deduplicate)
        return (
            passthrough_df.unionByName(self._winners(self._scan(to_deduplicate)))
            if to_deduplicate
            else passthrough_df
        )

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of ``rows``."""
        return {
            row[0] for row in rows.selectExpr(self.partitioning).distinct().collect()
        }

    def replace(self, rows: DataFrame) -> set[int]:
        """Overwrite the partitions present in ``rows`` and return their partition values."""
        return self._write(rows, extend=())

    def merge(
        self, batch: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> set[int]:
        """Overwrite the affected partitions with ``merge_fn(existing, batch)`` and return their partition values.

        ``batch`` must be valid to store as is, because the first batch is written without calling ``merge_fn``.
        """
        if not self.exists:
            return self.replace(batch)
        with cached(batch):
            return self.replace(merge_fn(self.read(self.partitions_of(batch)), batch))

    def upsert(self, batch: DataFrame) -> set[int]:
        """Deduplicate and append ``batch``, returning the affected partitions. Only compaction reads existing rows."""
        affected_partitions = self._write(
            self._winners(batch), extend=set(map(int, self._state["partitions"]))
        )
        if to_compact := {
            partition
            for partition in affected_partitions
            if len(self._changes(partition)) > MAX_FOLDERS_PER_PARTITION
        }:
            self.replace(self.read(to_compact))
        return affected_partitions

    def add_new(self, batch: DataFrame, key: list[str]) -> set[int]:
        """Insert one row for each ``key`` not already in the table. Only compaction rewrites existing rows.

        Returns all partitions present in ``batch``, so that a replayed batch still tells the
        caller which derived rows to refresh.
        """
        deduplicated_df = batch.dropDuplicates(key)
        if not self.exists:
            return self.replace(deduplicated_df)
        with cached(deduplicated_df):
            affected_partitions = self.partitions_of(deduplicated_df)
            to_compact = {
                partition
                for partition in affected_partitions
                if len(self._changes(partition)) >= MAX_FOLDERS_PER_PARTITION
            }
            new_rows_df = deduplicated_df.join(
                self.read(affected_partitions), key, "left_anti"
            )
            self._write(
                self.read(to_compact).unionByName(new_rows_df),
                extend=affected_partitions - to_compact,
            )
        return affected_partitions

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the current version. They can be deleted while no job is running."""
        return [
            self._path(commit_id, partition)
            for commit_id in self._folder.names("data")
            for partition in self._partitions_in(commit_id)
            if commit_id not in self._changes(partition)
        ]

    def _scan(self, partitions: Collection[int]) -> DataFrame:
        paths = [
            self._path(commit_id, partition)
            for partition in sorted(partitions)
            for commit_id in self._changes(partition)
        ]
        return self._spark.read.schema(
            StructType.fromJson(self._state["schema"])
        ).parquet(*paths)

    def _winners(self, rows: DataFrame) -> DataFrame:
        return get_top_n_per_key(rows, *self._state["winner"], 1).drop("rank_no")

    def _write(self, rows: DataFrame, extend: Collection[int]) -> set[int]:
        """Commit ``rows``, appending to the partitions in ``extend`` and overwriting other affected partitions."""
        commit_id = uuid.uuid4().hex
        partitioned_df = rows.withColumn("part", expr(self.partitioning))
        # Rebalancing writes a small partition as a single file and splits a large one across tasks.
        partitioned_df.hint("rebalance", "part").write.partitionBy("part").parquet(
            f"{self._folder.path}/data/{commit_id}"
        )
        written_partitions = self._partitions_in(commit_id)
        partitions = dict(self._state["partitions"])
        for partition in written_partitions:
            partitions[str(partition)] = (
                [*self._changes(partition), commit_id]
                if partition in extend
                else [commit_id]
            )
        version = self.version + 1
        manifest = self._state | {
            "version": version,
            "schema": rows.schema.jsonValue(),
            "partitions": partitions,
        }
        self._folder.add_record(f"versions/{version:012d}.json", manifest)
        self._state = manifest
        return written_partitions

    def _changes(self, partition: int) -> list[str]:
        return self._state["partitions"].get(str(partition), [])

    def _partitions_in(self, commit_id: str) -> set[int]:
        return {
            int(name.removeprefix("part="))
            for name in self._folder.names(f"data/{commit_id}")
        }

    def _path(self, commit_id: str, partition: int) -> str:
        return f"{self._folder.path}/data/{commit_id}/part={partition}"
