"""Read and write small metadata records alongside tables, using Spark's configured file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(str(path))
        self._file_system = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._file_system.makeQualified(root_path).toString()

    def create(self, name: str = "") -> None:
        """Create the directory, or its subdirectory ``name``, if it does not exist."""
        self._file_system.mkdirs(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the destination already exists."""
        self._file_system.mkdirs(self._child(new_name).getParent())
        if self.has(new_name) or not self._file_system.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by another run")

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory ``name`` exists."""
        return self._file_system.exists(self._child(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted names in ``subdir``, excluding those that Spark treats as hidden."""
        if not self.has(subdir):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._child(subdir))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_record(self, name: str) -> dict[str, Any] | None:
        """Read the JSON record ``name``, or return None if it does not exist."""
        if not self.has(name):
            return None
        stream = self._file_system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_record(self, name: str, record: dict[str, Any]) -> None:
        """Write a JSON record atomically, failing if it already exists."""
        temp_path = f"_drafts/{uuid.uuid4().hex}.json"
        stream = self._file_system.create(self._child(temp_path), False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        self.move(temp_path, name)

    def _child(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")
