"""Distributed writing, listing and reading of many small files, with one file per row."""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from fnmatch import fnmatchcase
from functools import partial
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from cropledger.scope import RunScope
from cropledger.session import BATCH_BYTES, limit_arrow_batch_size
from cropledger.sources.filesystem import HadoopFolder

# Number of directory levels whose entries are redistributed across tasks. Each deeper subtree is listed by one task.
_DISTRIBUTED_LISTING_LEVELS = 2
_LISTING_SCHEMA = "path string, relative_path string, length bigint, modified bigint"
_LISTING_TYPES = (pa.string(), pa.string(), pa.int64(), pa.int64())
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_TASK = 256 * 1024**2
_OPENING_COST_BYTES = 64 * 1024


class FileEntry(NamedTuple):
    """A listing entry. ``length`` (bytes) and ``modified`` (epoch nanoseconds) are None for directories."""

    path: str
    relative_path: str
    length: int | None = None
    modified: int | None = None


class ExecutorFolder:
    """A directory handle for file I/O on executors, serialized with the task closure."""

    def __init__(self, spark: SparkSession, folder: str):
        scheme, _, location = HadoopFolder(spark, folder).path.partition(":")
        self._address = (
            f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
        )
        self._opened: tuple[fs.FileSystem, str] | None = None

    def write(self, path: str, content: bytes | pa.Buffer) -> None:
        """Write to a temporary file and rename it on completion, so task retries are safe."""
        file_system, root = self._open()
        parent = posixpath.dirname(f"{root}/{path}")
        file_system.create_dir(parent)
        temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        file_system.move(temp_path, f"{root}/{path}")

    def read(self, path: str) -> bytes:
        """Read an entire file, given its relative path or the full path returned by :meth:`entries`."""
        file_system, root = self._open()
        with file_system.open_input_file(
            f"{root}/{path.removeprefix(f'{root}/')}"
        ) as stream:
            return stream.read()

    def entries(
        self, path: str | None, recursive: bool, should_skip: Callable[[str], bool]
    ) -> Iterator[FileEntry]:
        """List a subdirectory or the root, pruning files and directories whose relative path matches ``should_skip``.

        As in Spark, names that start with an underscore or a dot are hidden.
        """
        file_system, root = self._open()
        for entry in file_system.get_file_info(
            fs.FileSelector(path or root, allow_not_found=bool(path))
        ):
            relative_path = entry.path.removeprefix(f"{root}/")
            if entry.base_name.startswith(("_", ".")) or should_skip(
                relative_path if entry.is_file else f"{relative_path}/"
            ):
                continue
            if entry.is_file:
                yield FileEntry(entry.path, relative_path, entry.size, entry.mtime_ns)
            elif entry.type == fs.FileType.Directory:
                yield from (
                    self.entries(entry.path, True, should_skip)
                    if recursive
                    else [FileEntry(entry.path, relative_path)]
                )

    def _open(self) -> tuple[fs.FileSystem, str]:
        self._opened = self._opened or fs.FileSystem.from_uri(self._address)
        return self._opened


def write_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Lazily write each row's ``content`` to its relative ``path`` in ``folder``.

    Returns the rows without the ``content`` column. An action on the result triggers the writes.
    """
    limit_arrow_batch_size(files_df.sparkSession)
    HadoopFolder(files_df.sparkSession, folder).create()
    target = ExecutorFolder(files_df.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                target.write(path, content.as_buffer())
            yield batch.drop_columns("content")

    return files_df.mapInArrow(write_batches, files_df.drop("content").schema)


def list_files(
    spark: SparkSession,
    folder: str,
    name_pattern: str = "*",
    scope: RunScope = RunScope(),
) -> DataFrame:
    """Return a :class:`FileEntry` row for each matching file under ``folder``.

    Paths that name a crop or month outside ``scope`` are skipped. The listing is distributed because
    Spark's file sources hold it in a single process, which does not scale to millions of files.
    """
    source = ExecutorFolder(spark, folder)

    def expand_directories(
        recursive: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        input_entries = (
            FileEntry(**row) for batch in batches for row in batch.to_pylist()
        )
        expanded_entries = (
            entry
            for parent in input_entries
            for entry in (
                source.entries(parent.path, recursive, scope.skips)
                if parent.length is None
                else [parent]
            )
            if entry.length is None
            or fnmatchcase(posixpath.basename(entry.path), name_pattern)
        )
        while rows := list(islice(expanded_entries, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*rows, strict=True), _LISTING_TYPES)),
                FileEntry._fields,
            )

    entries_df = spark.sql(
        f"SELECT inline(array(CAST(struct(NULL, NULL, NULL, NULL) AS struct<{_LISTING_SCHEMA}>)))"
    )
    for _ in range(_DISTRIBUTED_LISTING_LEVELS):
        entries_df = entries_df.mapInArrow(
            partial(expand_directories, False), _LISTING_SCHEMA
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
    return entries_df.mapInArrow(partial(expand_directories, True), _LISTING_SCHEMA)


def repartition_by_size(files_df: DataFrame) -> DataFrame:
    """Repartition a materialized file listing based on the estimated cost of reading its files."""
    cost_bytes = files_df.selectExpr(
        f"coalesce(sum(length + {_OPENING_COST_BYTES}), 0)"
    ).first()[0]
    return files_df.repartition(
        max(
            files_df.sparkSession.sparkContext.defaultParallelism,
            cost_bytes // _BYTES_PER_TASK,
        ),
        "path",
    )


def with_content(files_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``content`` column of raw bytes to rows with the ``path`` and ``length`` from :func:`list_files`.

    The content is null if the file was removed after listing or read permission is denied.
    """
    source = ExecutorFolder(files_df.sparkSession, folder)

    def try_read_file(path: str) -> bytes | None:
        try:
            return source.read(path)
        except (FileNotFoundError, PermissionError):
            return None

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = BATCH_BYTES // (max(batch["length"].to_pylist()) + 1) + 1
            for chunk in (
                batch.slice(offset, chunk_size)
                for offset in range(0, len(batch), chunk_size)
            ):
                yield chunk.append_column(
                    "content",
                    pa.array(
                        map(try_read_file, chunk["path"].to_pylist()), pa.binary()
                    ),
                )

    return files_df.mapInArrow(
        read_batches, f"{files_df.schema.toDDL()}, content binary"
    )


def read_files(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    """Return one row per matching file under ``folder``, with its :class:`FileEntry` fields and raw ``content``."""
    return with_content(list_files(spark, folder, name_pattern), folder)
