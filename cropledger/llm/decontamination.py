"""Benchmark decontamination: find and remove passages from test items in training documents.

The items' normalised word n-grams (windows) are broadcast as a hash set, and every window of every
document is looked up map-side. Each hit is then verified word by word, so the result is exact and
the corpus is never shuffled.

If the benchmark is too large for that, a fixed-size Bloom filter of the hashes is broadcast instead,
and candidate windows are verified with a join. The corpus is read twice, regardless of benchmark size.
"""

import string
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    inline,
    lit,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    translate,
    unhex,
)

from cropledger.functions import evaluate_once
from cropledger.llm.arrays import HashIndex, lengths_to_offsets, concat_ranges
from cropledger.llm.frames import (
    get_or_build_on_worker,
    make_text_udf,
    with_struct_fields,
)
from cropledger.llm.words import ALPHANUMERIC, SPANS_TYPE, Words, remove_spans
from cropledger.operators.joins import broadcast_if_small, join_aggregate
from cropledger.session import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BROADCAST_BYTES = 16 * 1024**2

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_HITS_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
)
_CANDIDATE_FIELDS = ("first", "after", "start", "end", "ngram")
_CANDIDATE_TYPE = (
    "struct<first: bigint, after: bigint, start: bigint, end: bigint, ngram: string>"
)
# In addition to an item's text, the index stores one 64-bit hash and five 32-bit integers per word.
_INDEX_BYTES_PER_WORD = 28
_BLOOM_BITS_PER_WINDOW = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with the n-gram overlap between each full ``text`` and ``benchmark`` (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item
    contributes all its windows of ``window`` words, or a single window if it is shorter. Of a document's
    ``n_words``, ``n_hit`` fall within a matching window; ``hit_spans`` holds their byte ranges and
    ``item_ids`` the matched items, as distinct sorted strings. A document is ``contaminated`` if it has
    at least one hit and hits cover at least ``min_hit_percent`` of its words.

    Null text has no words in either table, and either table may be empty. An item with a null ID matches
    but isn't listed. A very long text needs about 20x its size in memory. Rows are evaluated independently,
    including duplicates, and existing columns with the output names are replaced. At most ``broadcast_bytes``
    are broadcast. If the hash set is larger, the hits are joined back to the columns of ``docs`` that are used.
    """
    items = _normalize_benchmark(benchmark)
    if _fits_in_broadcast(items, broadcast_bytes):
        item_table = items.selectExpr(
            "item_id", "array_join(words, ' ') AS text"
        ).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(
            {"source": _WindowIndex(item_table, window)}
        )
        hits = with_struct_fields(
            docs, make_text_udf(partial(_scan, shared), _HITS_SCHEMA)("text")
        )
    else:
        hits = _join_hits(
            docs, _find_hits_by_join(docs, items, window, broadcast_bytes)
        )
    return hits.withColumns(
        {
            "item_ids": sort_array("item_ids"),
            "contaminated": _is_contaminated(min_hit_percent),
        }
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop contaminated documents from ``docs``, or remove every matching span from their ``text``.

    The columns are unchanged. See :func:`find_contamination` for the other parameters.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    if remove == "documents" and not _fits_in_broadcast(
        _normalize_benchmark(benchmark), broadcast_bytes
    ):
        text_hits = _find_hits_by_join(
            docs, _normalize_benchmark(benchmark), window, broadcast_bytes
        )
        contaminated_keys = text_hits.filter(_is_contaminated(min_hit_percent)).select(
            "text_key"
        )
        return docs.join(
            broadcast_if_small(contaminated_keys),
            _text_key() == contaminated_keys["text_key"],
            "left_anti",
        )
    nested_docs = docs.select(struct("*").alias("doc"), "text")
    hits = find_contamination(
        nested_docs, benchmark, window, min_hit_percent, broadcast_bytes
    )
    if remove == "documents":
        return hits.filter("NOT contaminated").select("doc.*")
    remove_spans_udf = make_text_udf(
        lambda texts, spans: {"text": remove_spans(texts, spans)}, "text string"
    )
    cleaned = with_struct_fields(hits, remove_spans_udf("text", "hit_spans"))
    return cleaned.select(
        col("doc").withField("text", col("text")).alias("doc")
    ).select("doc.*")


def _is_contaminated(min_hit_percent: int) -> Column:
    return expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words")


def _text_key() -> Column:
    return unhex(sha2("text", 256))


def _normalize_benchmark(benchmark: DataFrame) -> DataFrame:
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = evaluate_once(regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0))
    return benchmark.select(col("item_id").cast("string"), words.alias("words")).filter(
        "size(words) > 0"
    )


def _fits_in_broadcast(items: DataFrame, broadcast_bytes: int) -> bool:
    size_expr = f"sum(octet_length(concat_ws(' ', item_id, words)) + {_INDEX_BYTES_PER_WORD}L * size(words))"
    return (items.agg(expr(size_expr)).first()[0] or 0) <= broadcast_bytes


def _iter_window_hashes(
    words: Words, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each of ``lengths`` with the start indices and hashes of all windows of that length."""
    words_remaining = words.room()
    for length in lengths:
        starts = np.flatnonzero(words_remaining >= length)
        yield length, starts, words.hash_windows(starts, length)


class _WindowIndex:
    """Index of the windows in a table of ``item_id`` and normalised ``text``, mapping hashes to word positions."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"], ALPHANUMERIC)
        encoded = words.spelled(np.arange(len(words))).dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._word_nos = encoded.indices.to_numpy()
        self._item_ids = items["item_id"].combine_chunks()

        lengths = np.minimum(words.counts, window)[words.owners()]
        starts = np.flatnonzero(words.room() >= lengths)
        hashes = words.hash_windows(starts, lengths[starts])
        order = np.argsort(hashes)
        starts, hashes, lengths = starts[order], hashes[order], lengths[starts[order]]
        # Deduplicate identical windows, so that a hit is verified once for all items that contain it.
        duplicates = (
            np.flatnonzero((hashes[1:] == hashes[:-1]) & (lengths[1:] == lengths[:-1]))
            + 1
        )
        for offset in range(window):
            offsets = np.minimum(offset, lengths[duplicates] - 1)
            duplicates = duplicates[
                self._word_nos[starts[duplicates] + offsets]
                == self._word_nos[starts[duplicates - 1] + offsets]
            ]
        distinct = np.delete(np.arange(len(starts), dtype=np.int32), duplicates)
        self.hashes = hashes[distinct]
        self._item_offsets = np.append(distinct, np.int32(len(starts)))
        self._starts, self._lengths, self._items = (
            array.astype(np.int32)
            for array in (starts[distinct], lengths[distinct], words.owners()[starts])
        )
        self._distinct_lengths = np.unique(self._lengths)

    def occurrences(
        self, words: Words, index: HashIndex
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, length and window ID of each verified match. ``index`` is built from ``hashes``."""
        matches = [np.empty((2, 0), np.int64)]
        for length, starts, hashes in _iter_window_hashes(
            words, self._distinct_lengths
        ):
            hit_indices, window_ids = index.find(hashes)
            hits = np.stack([starts[hit_indices], window_ids])[
                :, self._lengths[window_ids] == length
            ]
            for offset in range(length):
                expected = self._vocabulary.take(
                    self._word_nos[self._starts[hits[1]] + offset]
                )
                hits = hits[
                    :,
                    pc.equal(words.spelled(hits[0] + offset), expected).to_numpy(
                        zero_copy_only=False
                    ),
                ]
            matches.append(hits)
        starts, window_ids = np.concatenate(matches, axis=1)
        return starts, self._lengths[window_ids], window_ids

    def item_ids(self, window_ids: np.ndarray) -> list[str]:
        """Return the distinct IDs of the items that contain any of the given windows."""
        window_ids = np.unique(window_ids)
        starts = self._item_offsets[window_ids]
        item_indices = self._items[
            concat_ranges(starts, self._item_offsets[window_ids + 1] - starts)
        ]
        return (
            self._item_ids.take(np.unique(item_indices))
            .drop_null()
            .unique()
            .to_pylist()
        )


def _scan(shared: Broadcast, texts: pa.Array) -> dict:
    window_index = shared.value["source"]
    index = get_or_build_on_worker(shared, lambda source: HashIndex(source.hashes))
    words = Words(texts, ALPHANUMERIC, lower=True)
    starts, lengths, window_ids = window_index.occurrences(words, index)
    is_hit = words.covered(starts, lengths)

    order = np.argsort(starts)
    item_ids = [[]] * len(texts)
    hit_offsets = np.searchsorted(starts[order], words.firsts)
    for text_idx in np.flatnonzero(np.diff(hit_offsets)):
        item_ids[text_idx] = window_index.item_ids(
            window_ids[order[hit_offsets[text_idx] : hit_offsets[text_idx + 1]]]
        )
    return {
        "n_words": words.counts,
        "n_hit": words.count(is_hit),
        "hit_spans": words.spans(is_hit),
        "item_ids": item_ids,
    }


def _find_hits_by_join(
    docs: DataFrame, items: DataFrame, window: int, filter_bytes: int
) -> DataFrame:
    """Materialize the ``text_key`` and ``_HITS_SCHEMA`` fields of each text with a hit. Duplicates are verified once."""
    starts = items.selectExpr(
        "*", f"explode(sequence(1, greatest(size(words) - {window} + 1, 1))) AS start"
    )
    ngram_expr = f"array_join(slice(words, start, {window}), ' ') AS ngram"
    windows = materialize(
        starts.selectExpr(
            ngram_expr, f"least(size(words), {window}) AS length", "item_id"
        ).distinct()
    )
    lengths = windows.agg(collect_set("length")).first()[0]
    shared = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(windows, filter_bytes)
    )
    scan_udf = make_text_udf(
        partial(_find_candidate_windows, shared, lengths),
        f"n_words bigint, candidates array<{_CANDIDATE_TYPE}>",
    )
    scanned = with_struct_fields(docs.select("text"), scan_udf("text"))
    keyed = scanned.filter("size(candidates) > 0").select(
        _text_key().alias("text_key"), "n_words", "candidates"
    )
    candidates = materialize(
        keyed.dropDuplicates(["text_key"]).select(
            "text_key", "n_words", inline("candidates")
        )
    )
    shared.unpersist()

    window_spec = Window.partitionBy("text_key").orderBy("first", "after")
    prev_max_end = F.max("after").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        join_aggregate(candidates, windows.select("ngram").distinct(), ["ngram"])
        .withColumn("follows_gap", col("first") > prev_max_end)
        .withColumn("span_no", count_if("follows_gap").over(window_spec))
        .groupBy("text_key", "n_words", "span_no")
        .agg(
            expr("struct(min(start) AS start, max(end) AS end) AS span"),
            expr("max(after) - min(first) AS n_hit"),
        )
        .groupBy("text_key", "n_words")
        .agg(
            F.sum("n_hit").alias("n_hit"),
            sort_array(collect_list("span")).alias("hit_spans"),
        )
    )
    matched_items = join_aggregate(
        windows, candidates.select("ngram", "text_key").distinct(), ["ngram"]
    )
    return materialize(
        spans.join(
            matched_items.groupBy("text_key").agg(
                collect_set("item_id").alias("item_ids")
            ),
            "text_key",
        )
    )


def _join_hits(docs: DataFrame, text_hits: DataFrame) -> DataFrame:
    word_count_udf = make_text_udf(
        lambda texts: {"n_words": Words(texts, ALPHANUMERIC).counts}, "n_words bigint"
    )
    key_col, hits_col = (
        "_" * (extra + max(map(len, docs.columns))) for extra in (1, 2)
    )
    hits_by_key = text_hits.select(
        col("text_key").alias(key_col), struct("*").alias(hits_col)
    )
    joined = (
        with_struct_fields(docs, word_count_udf("text"))
        .withColumn(key_col, _text_key())
        .join(hits_by_key, key_col, "left")
    )
    defaults = {"n_hit": lit(0), "hit_spans": F.array(), "item_ids": F.array()}
    hit_columns = {
        name: coalesce(col(hits_col)[name], default)
        for name, default in defaults.items()
    }
    return joined.withColumns(hit_columns).drop(key_col, hits_col)


def _bloom_positions(
    hashes: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's slot index and bit mask in a Bloom filter of ``num_slots`` 64-bit words."""
    bits = (
        np.uint64(1) << (hashes >> 6 * i & 63) for i in range(_BLOOM_BITS_PER_WINDOW)
    )
    return ((hashes >> 6 * _BLOOM_BITS_PER_WINDOW) % num_slots).view(np.int64), reduce(
        np.bitwise_or, bits
    ).view(np.int64)


def _build_bloom_filter(windows: DataFrame, filter_bytes: int) -> np.ndarray:
    bloom = np.zeros(max(filter_bytes // 8, 1), np.int64)
    num_slots = len(bloom)

    def compute_positions(ngrams: pa.Array) -> dict:
        words = Words(ngrams, ALPHANUMERIC)
        slot, bits = _bloom_positions(
            words.hash_windows(words.firsts[:-1], words.counts), num_slots
        )
        return {"slot": slot, "bits": bits}

    positions = with_struct_fields(
        windows.select("ngram"),
        make_text_udf(compute_positions, "slot bigint, bits bigint")("ngram"),
    )
    slot_masks = positions.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
    bloom[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return bloom


def _find_candidate_windows(
    bloom: Broadcast, lengths: Sequence[int], texts: pa.Array
) -> dict:
    """Return each text's windows that pass the Bloom filter, with their word range, byte range and n-gram."""
    words = Words(texts, ALPHANUMERIC, lower=True)
    word_ranges = [np.empty((2, 0), np.int64)]
    for length, starts, hashes in _iter_window_hashes(words, lengths):
        slots, bits = _bloom_positions(hashes, len(bloom.value))
        word_ranges.append(
            starts[bloom.value[slots] & bits == bits] + np.array([[0], [length]])
        )
    start_idx, end_idx = np.unique(np.concatenate(word_ranges, axis=1), axis=1)
    tokens = words.spelled(concat_ranges(start_idx, end_idx - start_idx)).view(
        pa.string()
    )
    ngrams = pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(end_idx - start_idx), tokens), " "
    )
    text_offsets = words.offsets[words.owners()[start_idx]]
    fields = [
        start_idx,
        end_idx,
        words.starts[start_idx] - text_offsets,
        words.ends[end_idx - 1] - text_offsets,
        ngrams,
    ]
    candidates = pa.StructArray.from_arrays(fields, _CANDIDATE_FIELDS)
    candidates_by_text = pa.ListArray.from_arrays(
        np.searchsorted(start_idx, words.firsts), candidates
    )
    return {"n_words": words.counts, "candidates": candidates_by_text}
