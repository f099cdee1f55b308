"""A persistent, append-only log with one small entry per run or batch."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cropledger.sources.filesystem import HadoopFolder


class Journal:
    """Numbered JSON entries stored under ``path``. Writes are atomic, so concurrent reads are safe."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = HadoopFolder(spark, path)

    def __len__(self) -> int:
        return len(self._folder.names(""))

    def add(self, entry_id: int, entry: dict[str, Any]) -> None:
        """Append an entry unless ``entry_id`` already exists, so retries are idempotent."""
        file_name = f"{entry_id:012d}.json"
        if not self._folder.has(file_name):
            self._folder.add_record(file_name, entry)

    def read(self, schema: str) -> DataFrame:
        """Read all entries written so far."""
        return self._spark.read.schema(schema).json(
            [self._folder.path] if self._folder.has("") else []
        )
