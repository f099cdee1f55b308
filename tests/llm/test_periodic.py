"""Test periodic run detection against a brute-force search over all periods. All texts are synthetic."""

import hashlib
import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cropledger.llm.periodic import Run, RunDetector
from cropledger.llm.queries import compute_run_digests
from cropledger.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import select_sorted


def brute_force_runs(
    words: list, min_length: int = 6, min_exponent: int = 4
) -> list[Run]:
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(words) // min_exponent + 1):
        bounds = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        ).reshape(-1, 2)
        for start, end in bounds[bounds[:, 1] - bounds[:, 0] >= period].tolist():
            min_period_by_span.setdefault((start, end - start + period), period)
    runs = (Run(*span, period) for span, period in min_period_by_span.items())
    valid_runs = (
        run for run in runs if run.length >= max(min_length, min_exponent * run.period)
    )
    return sorted(valid_runs, key=lambda run: (run.start, run.period))


def expected_digests(doc_id: int, words: list[str]) -> tuple:
    runs = brute_force_runs(words)
    dropped_positions = {
        pos
        for run in runs
        for pos in range(run.start + run.period, run.start + run.length)
    }
    longest = min(
        runs, key=lambda run: (-run.length, run.start, run.period), default=None
    )
    longest_stats = (
        (*longest, 1000 * longest.length // longest.period) if longest else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_runs, collapsed_text)
        ),
    )


NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), min_size=1, max_size=5),
    lambda children: st.builds(
        lambda parts, repeats: sum(parts, [])[:150] * repeats,
        st.lists(children),
        st.integers(1, 6),
    ),
    max_leaves=12,
)


@settings(max_examples=400, deadline=None)
@given(NESTED_REPEATS, st.integers(0, 9), st.integers(1, 12), st.integers(3, 6))
def test_scan_matches_brute_force(words, offset, min_length, min_exponent):
    words = words[offset:]
    actual = RunDetector(min_length, min_exponent).scan(np.array(words, np.int64))
    assert sorted(actual) == sorted(brute_force_runs(words, min_length, min_exponent))


def test_detects_minimum_length_run_at_any_offset():
    for period in range(1, 36):
        length = max(6, 4 * period)
        for start in range(70):
            words = [*range(100, 100 + start), *(pos % period for pos in range(length))]
            assert list(RunDetector().scan(np.array(words))) == [
                (start, length, period)
            ]
            assert not list(RunDetector().scan(np.array(words[:-1])))


def test_runs_are_ordered_by_end_position():
    assert list(RunDetector().scan(np.array(([0] * 6 + [1]) * 4))) == [
        *((start, 6, 1) for start in (0, 7, 14, 21)),
        (0, 28, 7),
    ]


@pytest.mark.parametrize(
    ("unit", "inner_runs"), [([0], 0), ([0, 1], 0), ([0] * 999 + [1], 300)]
)
def test_scans_long_run_in_subquadratic_time(unit, inner_runs):
    start_time = time.process_time()
    *nested_runs, outer_run = RunDetector().scan(
        np.array(unit * (300_000 // len(unit)))
    )
    assert (outer_run, len(nested_runs)) == ((0, 300_000, len(unit)), inner_runs)
    assert time.process_time() - start_time < 20


def test_digests_match_brute_force_for_edge_case_repetitive_and_sample_texts(
    spark, samples
):
    rng = random.Random(5)
    repetitive_texts = [
        " ".join(rng.choices(["a", "A"], [3, 1], k=length))
        for length in range(0, 200, 7)
    ]
    tied_run_texts = ["x x x x x x x x stop y z y z y z y z"] * 2
    long_texts = [" ".join(random_words(1, 5000) + random_words(2, 3000) * 4)]
    sample_texts = [
        text
        for (text,) in select_sorted(
            read_corpus_table(spark, str(samples / "sf0.001"), "documents"), "text"
        )
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *tied_run_texts,
        *long_texts,
        *sample_texts,
    ]
    digests = compute_run_digests(
        with_conflicting_columns(
            make_documents(spark, texts), "runs", "longest", "start", "collapsed"
        )
    )
    assert select_sorted(digests, *digests.columns) == [
        expected_digests(i, words_of(text)) for i, text in enumerate(texts)
    ]


def test_detect_preserves_whitespace_and_extra_columns(spark):
    texts = [
        "Buy\tnow Buy now Buy now Buy now\nor never.",
        None,
        "",
        "same " * 6,
        "same " * 6,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [1, 2, None, 4, 4]), "n_words", "other"
    )
    detected = RunDetector().detect(docs)
    assert select_sorted(
        detected, "doc_id", "n_words", "n_dropped", "collapsed", "other"
    ) == [
        (1, 10, 6, "Buy\tnow \nor never.", "clash"),
        (2, 0, 0, None, "clash"),
        *[(4, 6, 5, "same  ", "clash")] * 2,
        (None, 0, 0, "", "clash"),
    ]
    assert compute_run_digests(docs.limit(0)).collect() == []


def test_rejects_min_exponent_below_three():
    with pytest.raises(ValueError, match="three times"):
        RunDetector(min_exponent=2)
