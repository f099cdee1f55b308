"""Manage a job's output tables and track the completed stages of each run."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit
from pyspark.sql.types import StructType

from cropledger.domain import CROPS, validate_crops
from cropledger.session import generate_temp_path
from cropledger.sources.buckets import BucketSpec
from cropledger.sources.filesystem import HadoopFolder
from cropledger.sources.journal import Journal
from cropledger.sources.stored_table import (
    REPORT_YEAR_PARTITION,
    StoredTable,
    DeduplicationRule,
)

Counts = dict[str, int]

# Spark's partition value for a null crop, and the metadata file stored in each bucketed crop partition.
_NULL_CROP_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BUCKET_SPEC_FILE = "_buckets.json"


class Output:
    """A job's output directory. ``out_dir`` defaults to a new directory on the cluster's shared storage.

    Each table is a named subdirectory. A job overwrites only its own tables and never deletes data:
    new data is written to a staging directory, then the old data is moved to ``_replaced``.
    To resume an interrupted run, reopen the directory with the same ``run_id`` before starting any other run.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str | None = None, run_id: str | None = None
    ):
        self.spark = spark
        self.run_id = run_id or uuid.uuid4().hex
        self._folder = HadoopFolder(spark, out_dir or generate_temp_path(spark))
        self._to_count: dict[str, tuple[Observation, list[Column]]] = {}

    def path(self, name: str) -> str:
        """Return the fully qualified path of the table or subdirectory ``name``."""
        return f"{self._folder.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table or subdirectory ``name`` exists."""
        return self._folder.has(name)

    @contextmanager
    def replacing(
        self, name: str, partitions: Sequence[str] | None = None
    ) -> Iterator[str]:
        """Yield a staging directory that replaces ``name``, or only the given ``partitions``, on success.

        A listed partition with no staged data ends up empty. Refuses to overwrite a directory not created by a job.
        """
        marker_path = f"_tables/{name}.json"
        if not self._folder.has(marker_path):
            if self.has(name):
                raise FileExistsError(
                    f"{self.path(name)} was not written by a job, so it is not replaced"
                )
            self._folder.add_record(marker_path, {"first_run_id": self.run_id})
        commit_id = uuid.uuid4().hex
        yield self.path(f"_drafts/{commit_id}/{name}")
        for target_dir in (
            [name]
            if partitions is None
            else [f"{name}/{partition}" for partition in partitions]
        ):
            if self.has(target_dir):
                self._folder.move(target_dir, f"_replaced/{commit_id}/{target_dir}")
            if self.has(f"_drafts/{commit_id}/{target_dir}"):
                self._folder.move(f"_drafts/{commit_id}/{target_dir}", target_dir)
        self._folder.create(name)

    @contextmanager
    def counting(self, name: str, **conditions: Column) -> Iterator[Counts]:
        """Count the ``rows`` written to table ``name`` in this context, and those matching each of ``conditions``.

        Counts are observed during the write to avoid a second scan. They are available after the context exits.
        """
        conditions, observation = {"rows": lit(True), **conditions}, Observation()
        counts = dict.fromkeys(conditions, 0)
        self._to_count[name] = observation, [
            count_if(condition).alias(label) for label, condition in conditions.items()
        ]
        try:
            yield counts
        finally:
            was_written = self._to_count.pop(name, None) is None
        if was_written:
            counts.update(observation.get)

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        partitions: Sequence[str] | None = None,
    ) -> DataFrame:
        """Overwrite a Parquet table, or only the given ``partitions``, with ``rows`` and return the table."""
        with self.replacing(name, partitions) as staging_dir:
            self._counted(name, rows).write.parquet(
                staging_dir, partitionBy=list(partition_by)
            )
        return self.read(name, rows.schema)

    def write_crops(
        self, name: str, rows: DataFrame, crops: Sequence[str] = CROPS
    ) -> DataFrame:
        """Overwrite the partitions for ``crops`` and return their rows. Other crop partitions are unchanged."""
        crop_filter = col("crop").isin(validate_crops(crops))
        partitions = [f"crop={crop}" for crop in validate_crops(crops)]
        return self.write(name, rows.filter(crop_filter), ["crop"], partitions).filter(
            crop_filter
        )

    def write_quarantine(
        self, name: str, rows: DataFrame, crops: Sequence[str] = CROPS
    ) -> None:
        """Write like :meth:`write_crops`, and also overwrite the null-crop partition on every run."""
        crop_filter = col("crop").isin(validate_crops(crops)) | isnull("crop")
        self.write(
            name,
            rows.filter(crop_filter),
            ["crop"],
            [f"crop={crop}" for crop in (*validate_crops(crops), _NULL_CROP_PARTITION)],
        )

    def write_bucketed(
        self,
        name: str,
        rows: DataFrame,
        bucket_spec: BucketSpec,
        crops: Sequence[str] = CROPS,
    ) -> DataFrame:
        """Write like :meth:`write_crops`, bucketing each crop by ``bucket_spec`` and sorting each series by month.

        The files remain readable as plain Parquet. Returns the result of :meth:`read_bucketed`.
        """
        selected_crops = validate_crops(crops)
        with self.replacing(
            name, [f"crop={crop}" for crop in selected_crops]
        ) as staging_dir:
            selected_df = self._counted(
                name, rows.filter(col("crop").isin(selected_crops))
            )
            bucket_spec.write(
                selected_df, staging_dir, ["crop"], then_by=["report_month"]
            )
            staged_table = HadoopFolder(self.spark, staging_dir)
            for partition in staged_table.names(""):
                staged_table.add_record(
                    f"{partition}/{_BUCKET_SPEC_FILE}", bucket_spec._asdict()
                )
        return self.read_bucketed(name, rows.schema, selected_crops)

    def layouts(self, name: str, crops: Sequence[str] = CROPS) -> dict[str, BucketSpec]:
        """Return the bucket spec for each of ``crops`` that has a bucketed partition in the table."""
        records = {
            crop: self._folder.read_record(f"{name}/crop={crop}/{_BUCKET_SPEC_FILE}")
            for crop in crops
        }
        return {
            crop: BucketSpec(**record) for crop, record in records.items() if record
        }

    def read_bucketed(
        self, name: str, schema: StructType | str, crops: Sequence[str] = CROPS
    ) -> DataFrame:
        """Read the rows for ``crops``. If they share a bucket spec, grouping by the bucket key avoids a shuffle."""
        table_schema = (
            schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        )
        existing_crops = [
            crop for crop in validate_crops(crops) if self.has(f"{name}/crop={crop}")
        ]
        bucket_specs = self.layouts(name, existing_crops)
        if not existing_crops or len(bucket_specs) < len(existing_crops):
            return self.read(name, table_schema).filter(col("crop").isin(*crops))
        file_schema = StructType(
            [field for field in table_schema.toNullable() if field.name != "crop"]
        )
        crop_dfs = (
            bucket_spec.read(
                self.spark, self.path(f"{name}/crop={crop}"), file_schema
            ).withColumn("crop", lit(crop))
            for crop, bucket_spec in bucket_specs.items()
        )
        # Spark only recognizes union inputs as co-partitioned once their columns have no table qualifiers.
        return reduce(
            DataFrame.union, (df.select(table_schema.names) for df in crop_dfs)
        ).toDF(*table_schema.names)

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read an existing table with its columns in ``schema`` order."""
        table_schema = (
            schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        )
        return (
            self.spark.read.schema(table_schema)
            .parquet(self.path(name))
            .selectExpr(*table_schema.names)
        )

    def stored_table(
        self,
        name: str,
        partitioning: str = REPORT_YEAR_PARTITION,
        winner: DeduplicationRule | None = None,
    ) -> StoredTable:
        """Open a table that persists across runs and supports incremental merges."""
        return StoredTable(self.spark, self.path(name), partitioning, winner)

    def journal(self, name: str) -> Journal:
        """Open an append-only log of runs or batches."""
        return Journal(self.spark, self.path(name))

    def stage(self, name: str, run_stage: Callable[[], Counts | None]) -> None:
        """Call ``run_stage`` and record the counts it returns, unless this run already completed the stage."""
        if self.stage_counts(name) is None:
            self._folder.add_record(self._stage_record(name), run_stage() or {})

    def write_stage(self, name: str, build_df: Callable[[], DataFrame]) -> None:
        """Run a stage that writes the result of ``build_df`` to the table of the same name."""

        def write_table() -> None:
            self.write(name, build_df())

        self.stage(name, write_table)

    def stage_counts(self, name: str) -> Counts | None:
        """Return a stage's recorded counts, or None if this run has not completed it."""
        return self._folder.read_record(self._stage_record(name))

    def _counted(self, name: str, rows: DataFrame) -> DataFrame:
        if name not in self._to_count:
            return rows
        observation, count_exprs = self._to_count.pop(name)
        return rows.observe(observation, *count_exprs)

    def _stage_record(self, name: str) -> str:
        return f"runs/{self.run_id}/{name}.json"
