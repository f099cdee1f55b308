"""Substring deduplication: remove repeated passages, keeping their first occurrence.

Repeats are found level by level. All short windows are counted; a window of twice the length is a
candidate only if both of its halves are repeated, and so on. Most text is pruned at the first
level. :func:`find_repeats` keeps doubling until no candidates remain. For removal, the levels stop
at the minimum repeat length, since every longer repeat is a run of such windows.
"""

from collections.abc import Callable
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cropledger.llm.arrays import KeyGroups, mix64
from cropledger.llm.census import (
    LOG_FREQUENCY,
    MIN_VALUE,
    IS_REPEATED,
    ChunkAggregator,
    Chunk,
)
from cropledger.llm.words import SPANS_TYPE, Words, remove_spans
from cropledger.session import materialize

WINDOW_WORDS = 20
# Windows shorter than this repeat too often by chance to be useful for pruning.
MIN_LEVEL_LENGTH = 5

_RESULT_SCHEMA = f"doc_id bigint, text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
_LEVEL_SCHEMA = f"""
    doc_id bigint, length bigint, n_windows bigint, spans {SPANS_TYPE}, candidates {SPANS_TYPE}, text string"""

# Returns a boolean mask over a chunk's words, true where a candidate window starts.
CandidateFinder = Callable[[Chunk, Words], np.ndarray]


def level_lengths(window: int) -> list[int]:
    """Return the window length of each level up to ``window``. Each is double the previous one, or one less."""
    half = (window + 1) // 2
    return [*level_lengths(half), window] if half >= MIN_LEVEL_LENGTH else [window]


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, chunk_bytes: int | None = None
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document.
    Words are split on ASCII whitespace and are not normalized; windows are compared by two
    fingerprints. All windows are matched against the original input, not the deduplicated text.

    Returns one row per document: ``doc_id``, the remaining ``text`` with its formatting preserved,
    ``n_words``, ``n_removed``, and ``removed_spans`` as byte ranges of the original. Null text stays
    null and has no words. Rows are deduplicated by ``doc_id``, keeping the minimum text; rows with a
    null ``doc_id`` are dropped, and other columns are ignored. Empty input produces empty output. Even
    a very long text is processed by a single task, which needs about 30 times its size in memory.
    """
    aggregator, candidates = _plan_candidate_pruning(docs, window, chunk_bytes)
    aggregator.ask(MIN_VALUE, partial(_request_first_doc_ids, candidates, window))
    return aggregator.finish(partial(_remove_later_occurrences, window), _RESULT_SCHEMA)


def find_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, chunk_bytes: int | None = None
) -> DataFrame:
    """Measure repeat lengths by doubling the window length until no candidates remain.

    Returns a row for each ``doc_id`` and ``length`` (``window`` words, twice that, and so on) at which
    the document has windows that occur more than once in the corpus, including first occurrences.
    ``n_windows`` is their count and ``spans`` the byte ranges they cover. Only documents that still
    have candidates advance to the next level. Nulls and duplicate ids are handled as in
    :func:`remove_repeated_passages`; documents without repeats are omitted.
    """
    aggregator, candidates = _plan_candidate_pruning(docs, window, chunk_bytes)
    levels = []
    while True:
        length = window << len(levels)
        aggregator.ask(
            IS_REPEATED, partial(_request_repeat_flags, candidates, window, length)
        )
        level = materialize(
            aggregator.finish(partial(_list_repeats, window, length), _LEVEL_SCHEMA)
        )
        levels.append(level.drop("candidates", "text"))
        remaining_docs = level.filter("text IS NOT NULL")
        if remaining_docs.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        aggregator = ChunkAggregator(remaining_docs, chunk_bytes, ["candidates"])
        candidates = _restore_candidates


def _plan_candidate_pruning(
    docs: DataFrame, window: int, chunk_bytes: int | None
) -> tuple[ChunkAggregator, CandidateFinder]:
    """Plan the pruning levels below ``window``. Return the aggregator and the candidate finder for that length."""
    if window < 1:
        raise ValueError("window must be at least one word")
    aggregator = ChunkAggregator(docs, chunk_bytes)
    *lower_levels, top_level = pairwise([0, *level_lengths(window)])
    for shorter, length in lower_levels:
        aggregator.ask(
            LOG_FREQUENCY,
            partial(
                _ask_how_common, partial(_extend_candidates, shorter, length), length
            ),
        )
    return aggregator, partial(_extend_candidates, *top_level)


def _ask_how_common(candidates: CandidateFinder, length: int, chunk: Chunk) -> pa.Table:
    words = Words(chunk.texts)
    is_candidate = candidates(chunk, words)
    keys = words.hash_windows(np.flatnonzero(is_candidate), length)
    return chunk.ask(
        LOG_FREQUENCY,
        keys,
        keys,
        np.ones(len(keys), np.int32),
        np.packbits(is_candidate),
    )


def _request_repeat_flags(
    candidates: CandidateFinder, window: int, length: int, chunk: Chunk
) -> pa.Table:
    words = Words(chunk.texts)
    is_candidate = candidates(chunk, words)
    keys, partition_keys = _fingerprint_doubled_windows(
        words, np.flatnonzero(is_candidate), window, length
    )
    return chunk.ask(
        IS_REPEATED,
        keys,
        partition_keys,
        np.ones(len(keys), np.int32),
        np.packbits(is_candidate),
    )


def _request_first_doc_ids(
    candidates: CandidateFinder, length: int, chunk: Chunk
) -> pa.Table:
    words = Words(chunk.texts)
    is_candidate = candidates(chunk, words)
    positions = np.flatnonzero(is_candidate)
    keys, partition_keys = _fingerprint_windows(words, positions, length)
    return chunk.ask(
        MIN_VALUE,
        keys,
        partition_keys,
        chunk.doc_ids[words.owners()[positions]],
        np.packbits(is_candidate),
    )


def _restore_candidates(chunk: Chunk, words: Words) -> np.ndarray:
    return words.within(chunk.rows["candidates"])


def _extend_candidates(
    shorter: int, length: int, chunk: Chunk, words: Words
) -> np.ndarray:
    """Mark the start of each ``length``-word window whose prefix and suffix of ``shorter`` words are both repeated."""
    is_candidate = words.room() >= length
    if shorter:
        positions = _get_requested_positions(chunk)
        keys = words.hash_windows(positions, shorter)
        is_repeated = np.zeros(len(words) + length - shorter, bool)
        is_repeated[positions] = chunk.answers(LOG_FREQUENCY, keys, keys) > 0
        is_candidate &= is_repeated[: len(words)] & is_repeated[length - shorter :]
    return is_candidate


def _list_repeats(window: int, length: int, chunk: Chunk) -> pa.Table:
    """Return the documents with repeated windows. Only those with candidates of twice the length keep their text."""
    words = Words(chunk.texts)
    positions = _get_requested_positions(chunk)
    is_repeated = np.zeros(len(words) + length, bool)
    is_repeated[positions] = chunk.answers(
        IS_REPEATED, *_fingerprint_doubled_windows(words, positions, window, length)
    )
    is_candidate = (
        is_repeated[: len(words)] & is_repeated[length:] & (words.room() >= 2 * length)
    )
    n_windows = words.count(is_repeated)
    columns = {
        "doc_id": chunk.doc_ids,
        "length": np.full(len(n_windows), length),
        "n_windows": n_windows,
        "spans": words.spans(words.covered(np.flatnonzero(is_repeated), length)),
        "candidates": words.spans(is_candidate),
        "text": pc.if_else(words.count(is_candidate) > 0, chunk.texts, None),
    }
    return pa.table(columns).filter(n_windows > 0)


def _remove_later_occurrences(window: int, chunk: Chunk) -> pa.Table:
    words = Words(chunk.texts)
    positions = _get_requested_positions(chunk)
    keys, partition_keys = _fingerprint_windows(words, positions, window)
    in_earlier_document = (
        chunk.answers(MIN_VALUE, keys, partition_keys)
        < chunk.doc_ids[words.owners()[positions]]
    )
    groups = KeyGroups(keys)
    is_duplicate = in_earlier_document | (
        groups.spread(groups.reduce(np.minimum, positions)) < positions
    )
    is_removed = words.covered(positions[is_duplicate], window)
    spans = words.spans(is_removed)
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "text": remove_spans(chunk.texts, spans),
            "n_words": words.counts,
            "n_removed": words.count(is_removed),
            "removed_spans": spans,
        }
    )


def _fingerprint_windows(
    words: Words, positions: np.ndarray, length: int
) -> list[np.ndarray]:
    return [words.hash_windows(positions, length, variant) for variant in (0, 1)]


def _fingerprint_doubled_windows(
    words: Words, positions: np.ndarray, window: int, length: int
) -> list[np.ndarray]:
    """Hash each doubled window by mixing its halves' hashes. Long rolling hashes would collide on Thue-Morse texts."""
    fingerprints = _fingerprint_windows(
        words, np.arange(len(words) - window + 1), window
    )
    while window < length:
        fingerprints, window = [
            mix64(mix64(hashes[:-window]) + hashes[window:]) for hashes in fingerprints
        ], 2 * window
    return [hashes[positions] for hashes in fingerprints]


def _get_requested_positions(chunk: Chunk) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(chunk.note(np.uint8)).view(bool))
