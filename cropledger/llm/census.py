"""Corpus-wide aggregation over the word n-grams of every document, without a row per n-gram.

Documents are hash-partitioned once into chunks of several megabytes. For each aggregation, a chunk
sends its distinct keys as packed arrays to the buckets that own them. A bucket merges the partial
aggregates from all chunks and responds in request order, so positions are never shuffled. A hot key
costs only one entry per chunk. The chunk then recomputes its keys to map the results back to them.
Everything depends only on ``doc_id`` and ``text``, so failed tasks are safe to retry.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from cropledger.llm.arrays import KeyGroups, pack, unpack
from cropledger.llm.frames import estimate_shuffle_partitions, total_text_bytes

# Every chunk writes to every bucket. To keep dozens of keys per message, chunk size scales with the square
# root of the corpus size, within these bounds. A task needs about 30x its chunk size in memory.
CHUNK_BYTES = (4 * 1024**2, 64 * 1024**2)

_CHUNKS_PER_BUCKET = 2
_REQUEST_SCHEMA = "chunk bigint, bucket bigint, keys binary, values binary"
_RESPONSE_SCHEMA = "chunk bigint, bucket bigint, values binary"


class KeyAggregation(NamedTuple):
    """A per-key aggregation: ``combine`` merges values; ``report`` and ``answer`` encode partial and final results."""

    key_type: str
    value_type: str
    combine: np.ufunc
    report: Callable[[np.ndarray], np.ndarray]
    answer: Callable[[np.ndarray], np.ndarray]


def _clip_to_byte(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, 255)


# Log-scaled key frequency, 0 for a unique key. Keys are truncated, so collisions can overestimate
# a count, but a repeated key never appears unique and equal keys always get the same result.
LOG_FREQUENCY = KeyAggregation(
    "<u4",
    "u1",
    np.add,
    _clip_to_byte,
    lambda counts: _clip_to_byte(np.ceil(6 * np.log2(counts))),
)
# Whether a key occurs more than once. Keys are sent in full to avoid truncation collisions.
IS_REPEATED = KeyAggregation(
    "<u8", "u1", np.add, _clip_to_byte, lambda counts: counts > 1
)
# The minimum value per key across the corpus.
MIN_VALUE = KeyAggregation("<u8", "<i8", np.minimum, np.asarray, np.asarray)


class Chunk:
    """Task-local view of one chunk: its sorted ``doc_ids``, their ``texts``, and the latest responses.

    Rows are deduplicated by ``doc_id``, keeping the text that sorts first. ``rows`` holds all their columns.
    """

    def __init__(self, docs: pa.Table, responses: pa.Table | None, buckets: int):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids, first_indices = np.unique(
            docs["doc_id"].to_numpy(), return_index=True
        )
        self.rows = docs.take(first_indices).combine_chunks().to_batches()[0]
        self.texts = self.rows["text"]
        self._number = docs["chunk"][0].as_py()
        self._buckets = buckets
        self._replies = (
            None if responses is None else responses.sort_by("bucket")["values"]
        )

    def ask(
        self,
        aggregation: KeyAggregation,
        keys: np.ndarray,
        routing_hashes: np.ndarray,
        values: np.ndarray,
        state: np.ndarray,
    ) -> pa.Table:
        """Build the requests for ``keys``, partitioned into buckets by ``routing_hashes``, a second hash of each key.

        The bucket count grows with the corpus, and so does the combined collision resistance of the
        two hashes. ``state`` is returned unchanged with the responses.
        """
        key_groups, order, buckets = self._arrange(keys, routing_hashes)
        counts = np.bincount(buckets)
        offsets = np.concatenate([[0, 0], np.cumsum(counts[counts > 0])])
        partials = aggregation.report(
            key_groups.reduce(aggregation.combine, values)
        ).astype(aggregation.value_type)
        return pa.table(
            {
                "chunk": np.full(len(offsets) - 1, self._number),
                "bucket": np.concatenate([[-1 - self._number], np.flatnonzero(counts)]),
                "keys": pack(
                    key_groups.pick(keys)[order].astype(aggregation.key_type), offsets
                ),
                "values": pa.concat_arrays(
                    [pa.array([state.tobytes()]), pack(partials[order], offsets[1:])]
                ),
            }
        )

    def answers(
        self, aggregation: KeyAggregation, keys: np.ndarray, routing_hashes: np.ndarray
    ) -> np.ndarray:
        """Return the aggregated result for each of the ``keys`` in the previous request."""
        key_groups, order, _ = self._arrange(keys, routing_hashes)
        results = np.empty(len(order), aggregation.value_type)
        results[order] = unpack(self._replies[1:], aggregation.value_type)[0]
        return key_groups.spread(results)

    def note(self, dtype: type) -> np.ndarray:
        """Return the state that was sent with the previous request."""
        return unpack(self._replies[:1], dtype)[0]

    def _arrange(
        self, keys: np.ndarray, routing_hashes: np.ndarray
    ) -> tuple[KeyGroups, np.ndarray, np.ndarray]:
        key_groups = KeyGroups(keys)
        buckets = (
            (key_groups.pick(routing_hashes) >> 32) * self._buckets >> 32
        ).astype(np.min_scalar_type(self._buckets))
        return key_groups, np.argsort(buckets, kind="stable"), buckets


class ChunkAggregator:
    """Chains aggregations over the rows of ``docs`` with a non-null ``doc_id``.

    All aggregations share one query plan, in which Spark shuffles the texts once and reuses that shuffle.
    The ``carry`` columns are passed through with the texts. Shuffle partition counts scale with the corpus size.
    """

    def __init__(
        self, docs: DataFrame, chunk_bytes: int | None = None, carry: Sequence[str] = ()
    ):
        valid_docs = docs.select(col("doc_id").cast("bigint"), "text", *carry).filter(
            "doc_id IS NOT NULL"
        )
        total_bytes = total_text_bytes(valid_docs)
        num_cores = docs.sparkSession.sparkContext.defaultParallelism
        chunk_bytes = chunk_bytes or int(
            np.clip(10 * math.sqrt(total_bytes), *CHUNK_BYTES)
        )
        num_chunks = max(2 * num_cores, math.ceil(total_bytes / chunk_bytes))
        self._buckets = max(2 * num_cores, num_chunks // _CHUNKS_PER_BUCKET)
        self._tasks = estimate_shuffle_partitions(docs.sparkSession, total_bytes)
        self._docs = valid_docs.withColumn(
            "chunk", expr(f"pmod(xxhash64(doc_id), {num_chunks})")
        )
        self._replies: DataFrame | None = None

    def ask(
        self, aggregation: KeyAggregation, build_requests: Callable[[Chunk], pa.Table]
    ) -> None:
        """Add an aggregation to the plan. ``build_requests`` must return the result of :meth:`Chunk.ask` for it."""

        def aggregate_bucket(requests: pa.Table) -> pa.Table:
            if requests["bucket"][0].as_py() < 0:
                return requests.drop_columns("keys")
            keys, offsets = unpack(requests["keys"], aggregation.key_type)
            key_groups = KeyGroups(keys)
            totals = key_groups.reduce(
                aggregation.combine,
                unpack(requests["values"], aggregation.value_type)[0].astype(np.int64),
            )
            results = key_groups.spread(
                aggregation.answer(totals).astype(aggregation.value_type)
            )
            return requests.select(["chunk", "bucket"]).append_column(
                "values", pack(results, offsets)
            )

        self._replies = self._grouped(
            self.finish(build_requests, _REQUEST_SCHEMA), "bucket"
        ).applyInArrow(aggregate_bucket, _RESPONSE_SCHEMA)

    def finish(
        self, process_chunk: Callable[[Chunk], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``process_chunk`` to each chunk, with the responses to its latest request, and return the rows."""
        buckets = self._buckets
        # Assign fresh column IDs to avoid an ambiguous self-join, since the responses derive from the same chunks.
        chunks = self._grouped(self._docs.toDF(*self._docs.columns), "chunk")
        if self._replies is None:
            return chunks.applyInArrow(
                lambda docs: process_chunk(Chunk(docs, None, buckets)), schema
            )
        cogrouped = chunks.cogroup(self._grouped(self._replies, "chunk"))
        return cogrouped.applyInArrow(
            lambda docs, responses: process_chunk(Chunk(docs, responses, buckets)),
            schema,
        )

    def _grouped(self, df: DataFrame, key: str) -> GroupedData:
        return (df.repartition(self._tasks, key) if self._tasks else df).groupBy(key)
