"""Token files: the token ids of a corpus in ``doc_id`` order, compressed with Simple-8b.

A directory holds the files under ``data`` and a Parquet ``manifest`` with each file's global token offset.
Only files listed in the manifest belong to the corpus. Each file consists of little-endian 64-bit integers:

    MAGIC, then the lengths of the five arrays, then the arrays themselves:
    doc_ids, doc_offsets (each document's start offset, plus the end offset), words, block_offsets, escapes
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from cropledger.llm import simple8b
from cropledger.llm.arrays import lengths_to_offsets, pack, slice_by_size
from cropledger.llm.frames import (
    TEXT_BATCH_BYTES,
    limit_arrow_batch_size,
    estimate_shuffle_partitions,
    get_or_build_on_worker,
    total_text_bytes,
)
from cropledger.llm.tokenizing import (
    TextEncoder,
    CachedWordEncoder,
    supports_wordwise_encoding,
)
from cropledger.session import materialize
from cropledger.sources.files import ExecutorFolder
from cropledger.sources.filesystem import HadoopFolder

MAGIC = b"S8BTOK01"
IDS_PER_FILE = 4 * 1024**2

_HEADER_BYTES = 48
_MANIFEST_SCHEMA = "path string, task bigint, start bigint, first_doc_id bigint, n_docs bigint, n_tokens bigint"
_IDS_PER_BATCH = 256 * 1024
_FILES_PER_TASK = 8


class TokenFile(NamedTuple):
    """The contents of one token file."""

    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    packed: simple8b.Packed

    @classmethod
    def from_bytes(cls, content: bytes) -> "TokenFile":
        """Deserialize a file without copying its bytes. Raises ``ValueError`` if it is truncated or not a token file."""
        lengths = np.frombuffer(
            content[:_HEADER_BYTES].ljust(_HEADER_BYTES), "<i8"
        ).tolist()[1:]
        if not content.startswith(MAGIC) or len(content) != _HEADER_BYTES + 8 * sum(
            lengths
        ):
            raise ValueError("not a complete token file")
        payload = np.frombuffer(content, "<i8", offset=_HEADER_BYTES)
        doc_ids, doc_offsets, words, block_offsets, escapes = np.split(
            payload, np.cumsum(lengths[:-1])
        )
        return cls(
            doc_ids,
            doc_offsets,
            simple8b.Packed(words.view("<u8"), block_offsets, escapes.view("<u8")),
        )

    def to_bytes(self) -> bytes:
        """Serialize the file to bytes."""
        arrays = [self.doc_ids, self.doc_offsets, *self.packed]
        return b"".join(
            [
                MAGIC,
                *(
                    array.astype("<i8")
                    for array in [np.array([*map(len, arrays)]), *arrays]
                ),
            ]
        )

    def ids(self, doc_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        """Decode a slice of the file's documents and return their token ids and each document's offset into them."""
        offsets = self.doc_offsets[doc_slice.start : doc_slice.stop + 1]
        return (
            simple8b.decode(self.packed, offsets[0], offsets[-1]).view(np.int64),
            offsets - offsets[0],
        )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to ``output_dir`` by ascending ``doc_id``.

    A new file is started after the batch of documents that reaches ``ids_per_file``. Set ``by_word``
    to encode each distinct word only once; this requires a tokenizer that splits on whitespace and
    discards it. Null or empty text produces only ``end_id``. Duplicate rows are all written, with ties
    ordered by text; rows with a null ``doc_id`` are dropped, and other columns are ignored. Empty input
    produces an empty manifest. Raises ``FileExistsError`` if ``output_dir`` already has a manifest.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word and not supports_wordwise_encoding(tokenizer_json):
        raise ValueError(
            "by_word needs a tokenizer that splits at white space and drops it"
        )
    if HadoopFolder(spark, output_dir).has("manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")
    limit_arrow_batch_size(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast({"source": tokenizer_json})
    target = ExecutorFolder(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_or_build_on_worker(
            tokenizer_broadcast, CachedWordEncoder if by_word else TextEncoder
        )
        partition_id = TaskContext.get().partitionId()
        start = 0
        for file_index, file in enumerate(
            _build_token_files(_encode_batches(batches, encoder, end_id), ids_per_file)
        ):
            # File names are unique per task attempt, so a straggler can't overwrite files listed in the manifest.
            path = (
                f"data/{partition_id:06d}-{file_index:05d}-{uuid.uuid4().hex[:12]}.s8b"
            )
            target.write(path, file.to_bytes())
            stats = {
                "first_doc_id": file.doc_ids[0],
                "n_docs": len(file.doc_ids),
                "n_tokens": file.doc_offsets[-1],
            }
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "task": partition_id, "start": start, **stats}]
            )
            start += int(file.doc_offsets[-1])

    valid_docs = docs.select(col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    num_partitions = estimate_shuffle_partitions(spark, total_text_bytes(valid_docs))
    partitioned = (
        valid_docs.repartitionByRange(num_partitions, "doc_id")
        if num_partitions
        else valid_docs.repartitionByRange("doc_id")
    )
    sorted_docs = partitioned.sortWithinPartitions("doc_id", "text")
    _with_global_offsets(
        materialize(sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    ).write.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or with ``as_bytes`` a binary column of little-endian unsigned 32-bit integers.
    """
    source = ExecutorFolder(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            file = TokenFile.from_bytes(source.read(entry["path"]))
            lengths = np.diff(file.doc_offsets)
            for rows in slice_by_size(lengths, _IDS_PER_BATCH):
                ids, offsets = file.ids(rows)
                ids = (
                    pack(ids.astype("<u4"), offsets)
                    if as_bytes
                    else pa.ListArray.from_arrays(offsets, ids)
                )
                columns = [
                    file.doc_ids[rows],
                    entry["start"] + file.doc_offsets[rows],
                    lengths[rows],
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    manifest = spark.read.schema("path string, start bigint").parquet(
        f"{input_dir}/manifest"
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, manifest.count() // _FILES_PER_TASK
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<bigint>'}"
    return manifest.repartition(num_partitions).mapInArrow(read_partition, schema)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Tokenize documents in small batches, yielding each batch's doc ids, per-document token counts and token ids."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1,
            TEXT_BATCH_BYTES,
        ):
            ids, lengths = encoder.encode(batch["text"][rows])
            yield batch["doc_id"][rows].to_numpy().copy(), lengths + 1, np.insert(
                ids, np.cumsum(lengths), end_id
            )


def _build_token_files(
    encoded_batches: Iterator[tuple[np.ndarray, ...]], ids_per_file: int
) -> Iterator[TokenFile]:
    for first_batch in encoded_batches:
        doc_ids = []
        lengths = []
        encoder = simple8b.Simple8bEncoder()
        for batch_doc_ids, batch_lengths, ids in chain([first_batch], encoded_batches):
            doc_ids.append(batch_doc_ids)
            lengths.append(batch_lengths)
            encoder.add(ids)
            if encoder.count >= ids_per_file:
                break
        yield TokenFile(
            np.concatenate(doc_ids),
            lengths_to_offsets(np.concatenate(lengths)),
            encoder.finish(),
        )


def _with_global_offsets(manifest: DataFrame) -> DataFrame:
    """Convert each file's ``start`` to a global offset. The single-partition window has only one row per write task."""
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy(lit(0)).orderBy("task")
    ) - col("n_tokens")
    task_offsets = (
        manifest.groupBy("task")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select("task", preceding_tokens.alias("origin"))
    )
    return (
        manifest.join(task_offsets, "task")
        .withColumn("start", expr("origin + start"))
        .drop("task", "origin")
    )
