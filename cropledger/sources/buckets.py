"""Bucketed Parquet folders, which can be grouped and joined on the bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog, so each read and write registers the folder as an
external table and then drops it. This keeps the files intact and leaves the catalog unchanged.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cropledger.session import using_settings

# Spark's limit on the number of buckets.
MAX_BUCKETS = 100_000


class BucketSpec(NamedTuple):
    """A bucket layout that hash-partitions rows into ``count`` buckets on the column ``key``."""

    key: str
    count: int

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` so that each task holds one bucket and therefore writes one file."""
        return rows.repartition(self.count, self.key)

    def write(
        self,
        rows: DataFrame,
        folder: str,
        partition_by: Sequence[str] = (),
        then_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Write ``rows`` to a new ``folder`` without repartitioning; each task writes one file per bucket it holds.

        If ``then_by`` is given, each file is sorted by the bucket key and then by those columns.
        """
        writer = rows.write.bucketBy(self.count, self.key).partitionBy(*partition_by)
        if then_by:
            writer = writer.sortBy(self.key, *then_by)
        with _temp_catalog_table(rows.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", path=folder, **options)

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read the bucketed files that :meth:`write` wrote directly under ``folder``."""
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_catalog_table(spark) as table_name:
            spark.sql(f"""
                CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
                CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS LOCATION '{location}'
            """)
            return spark.table(table_name)


def choose_bucket_spec(
    spark: SparkSession, key: str, size: int, size_per_bucket: int
) -> BucketSpec:
    """Return a spec with enough buckets for ``size`` and at least one per core, capped at ``MAX_BUCKETS``."""
    return BucketSpec(
        key,
        min(
            max(spark.sparkContext.defaultParallelism, -(-size // size_per_bucket)),
            MAX_BUCKETS,
        ),
    )


def allow_bucketed_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which joins on a superset of the bucket key don't need to shuffle the bucketed table."""
    return using_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"cropledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
