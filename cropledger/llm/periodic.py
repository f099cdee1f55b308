"""Detect periodic runs: consecutive repeats of a word sequence, such as the output of a model stuck in a loop.

In a text's word-by-word match matrix, equal words ``lag`` apart lie on one diagonal, and a run with
that period is a contiguous stretch of matches on it. The scan makes a single left-to-right pass and
tracks only the match lengths of the active diagonals. Each word extends the diagonals on which it
matches an earlier occurrence. All others end there and immediately emit a run if they are long enough.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cropledger.llm.arrays import lengths_to_offsets
from cropledger.llm.frames import make_text_udf, with_struct_fields
from cropledger.llm.words import Words, remove_spans

_RUNS_SCHEMA = """
    n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
    n_dropped bigint, collapsed string"""


class Run(NamedTuple):
    """A span of ``length`` words starting at word index ``start``, in which words ``period`` apart are equal."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunDetector:
    """Finds runs of at least ``min_length`` words whose smallest period repeats at least ``min_exponent`` times."""

    min_length: int = 6
    min_exponent: int = 4

    def __post_init__(self) -> None:
        if self.min_exponent < 3:
            raise ValueError("a run must hold its period at least three times")

    def detect(self, docs: DataFrame) -> DataFrame:
        """Add the ``runs`` found in the full ``text``, sorted by start and period, and the ``collapsed`` text.

        Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs are maximal and may
        overlap or contain one another. ``n_words`` is the word count, and ``n_dropped`` counts the words
        that follow the first period of a run. ``collapsed`` omits those words and preserves the layout.

        Null text stays null and, like empty text, has no words or runs. A very long text needs about
        twenty times its size in memory. Rows, including duplicates, are processed independently without a
        shuffle. Existing columns with the output names are overwritten, and empty input gives empty output.
        """
        return with_struct_fields(
            docs, make_text_udf(self._detected, _RUNS_SCHEMA)("text")
        )

    def scan(self, word_ids: np.ndarray) -> Iterator[Run]:
        """Yield the runs of one text, each as soon as the word following it is read.

        Starting a diagonal at every pair of equal words would take quadratic time. A run's diagonal
        spans several periods, so it is still found if only every second word looks back one word,
        every fourth three, every eighth seven, and so on. Skipped matches are counted when the diagonal
        is activated. Activation requires a full period of matches and a lag that is not implied by a
        shorter one, which keeps the number of active diagonals logarithmic.
        """
        words = word_ids.tolist()
        packed = word_ids.astype(np.int32).tobytes()
        last_seen: dict[int, int] = {}
        prev_positions: list[int] = []
        active_matches: dict[int, int] = {}
        sentinel = -2 * len(words)
        slack_periods = self.min_exponent - 2
        for pos, word in enumerate(words):
            if active_matches:
                for lag in list(active_matches):
                    if words[pos - lag] == word:
                        active_matches[lag] += 1
                    else:
                        yield from self._ended(pos, lag, active_matches.pop(lag))
            prev_pos, last_seen[word] = last_seen.get(word, sentinel), pos
            prev_positions.append(prev_pos)
            while (lag := pos - prev_pos) * slack_periods < 2 * (pos & -pos):
                is_redundant = any(
                    active_lag <= lag <= match_length
                    for active_lag, match_length in active_matches.items()
                )
                if not is_redundant and _ends_with_repeat(packed, pos + 1, lag):
                    active_matches[lag] = _match_length_at(words, pos, lag)
                prev_pos = prev_positions[prev_pos]
        for lag, match_length in active_matches.items():
            yield from self._ended(len(words), lag, match_length)

    def _ended(self, end: int, lag: int, match_length: int) -> Iterator[Run]:
        length = match_length + lag
        if length >= max(self.min_length, self.min_exponent * lag):
            yield Run(end - length, length, lag)

    def _detected(self, texts: pa.Array) -> dict:
        words = Words(texts)
        word_ids = (
            words.spelled(np.arange(len(words))).dictionary_encode().indices.to_numpy()
        )
        runs_by_text = [
            sorted(self.scan(text_word_ids), key=lambda run: (run.start, run.period))
            for text_word_ids in np.split(word_ids, words.firsts[1:-1])
        ]
        run_counts = np.array([len(runs) for runs in runs_by_text])
        starts, lengths, periods = (
            np.array([run for runs in runs_by_text for run in runs], np.int64)
            .reshape(-1, 3)
            .T
        )
        is_dropped = words.covered(
            np.repeat(words.firsts[:-1], run_counts) + starts + periods,
            lengths - periods,
        )
        runs = pa.StructArray.from_arrays([starts, lengths, periods], Run._fields)
        return {
            "n_words": words.counts,
            "runs": pa.ListArray.from_arrays(lengths_to_offsets(run_counts), runs),
            "n_dropped": words.count(is_dropped),
            "collapsed": remove_spans(texts, words.spans(is_dropped)),
        }


def _ends_with_repeat(packed: bytes, end: int, lag: int) -> bool:
    """Return whether the ``lag`` words before ``end`` repeat the preceding ``lag`` words. Each word id is four bytes."""
    return 2 * lag <= end and packed.startswith(
        memoryview(packed)[4 * (end - lag) : 4 * end], 4 * (end - 2 * lag)
    )


def _match_length_at(words: list[int], pos: int, lag: int) -> int:
    """Return the match length of the ``lag`` diagonal ending at ``pos``, assuming it is at least ``lag``."""
    cursor = pos - lag
    while cursor >= lag and words[cursor] == words[cursor - lag]:
        cursor -= 1
    return pos - cursor
