import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cropledger.llm.queries import repeated_passages
from cropledger.llm.substrings import (
    _fingerprint_doubled_windows,
    find_repeats,
    level_lengths,
    remove_repeated_passages,
)
from cropledger.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import select_sorted


def brute_force_deduplicate(texts: list[str | None], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            removed_positions.update(
                range(start, start + window) if passage in seen else ()
            )
            seen.add(passage)
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


def test_level_lengths_double_up_to_window_size():
    assert [level_lengths(window) for window in (3, 20, 50)] == [
        [3],
        [5, 10, 20],
        [7, 13, 25, 50],
    ]


@pytest.mark.parametrize("window", [3, 13, 20])
def test_removal_matches_brute_force(spark, window):
    rng = random.Random(window)
    source_words = random_words("source", 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(random_words("long", 20_000) * 2),
    ]
    for _ in range(300):
        starts = [rng.choice([0, rng.randrange(400)]) for _ in range(rng.randrange(5))]
        texts.append(
            rng.choice(" \n").join(
                word
                for start in starts
                for word in source_words[start:][: rng.randrange(26)]
            )
        )
    order = rng.sample(range(len(texts)), len(texts))
    docs = make_documents(
        spark, [texts[i] for i in order], [i * 10**12 - 10**14 for i in order]
    )
    rows = select_sorted(
        remove_repeated_passages(docs, window, chunk_bytes=4000),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    )
    assert [
        (words_of(text), n_words, n_words - n_removed)
        for _, text, n_words, n_removed in rows
    ] == [
        (retained_words, len(words_of(text)), len(retained_words))
        for text, retained_words in zip(
            texts, brute_force_deduplicate(texts, window), strict=True
        )
    ]


def test_window_length_doubles_until_no_repeats_remain(spark):
    rng = random.Random(0)
    source_words = random_words("source", 120)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "echo " * 50,
        " ".join(source_words[:85]),
        " ".join(source_words[3:90]),
    ]
    texts += [
        " ".join(
            source_words[rng.randrange(120) :][: rng.randrange(50)]
            + random_words(seed, 9)
        )
        for seed in range(40)
    ]
    expected = []
    for length in (10, 20, 40, 80, 160):
        windows = [
            list(zip(*(words[shift:] for shift in range(length))))
            for words in map(words_of, texts)
        ]
        counts = Counter(window for doc_windows in windows for window in doc_windows)
        expected += [
            (doc_id, length, sum(counts[window] > 1 for window in doc_windows))
            for doc_id, doc_windows in enumerate(windows)
        ]
    repeats_df = find_repeats(
        with_conflicting_columns(make_documents(spark, texts), "candidates", "length"),
        10,
    )
    assert select_sorted(repeats_df, "doc_id", "length", "n_windows") == sorted(
        row for row in expected if row[2]
    )
    (span,) = repeats_df.filter("doc_id = 8 AND length = 80").first().spans
    assert texts[8][span["start"] : span["end"]] == " ".join(source_words[3:85])
    assert find_repeats(make_documents(spark, [])).isEmpty()


def test_fingerprints_do_not_collide_for_thue_morse_text_and_complement():
    texts = [
        " ".join(pair[i.bit_count() % 2] for i in range(2048))
        for pair in ("ab", "ba", "ab")
    ]
    for fingerprints in _fingerprint_doubled_windows(
        Words(pa.array(texts)), np.arange(3) * 2048, 16, 2048
    ):
        assert fingerprints[0] == fingerprints[2] != fingerprints[1]


def test_doubled_windows_do_not_cross_document_boundaries(spark):
    repeats_df = find_repeats(make_documents(spark, ["a b c d"] * 100), 4)
    assert select_sorted(repeats_df, "doc_id", "length", "n_windows") == [
        (doc_id, 4, 1) for doc_id in range(100)
    ]


def test_preserves_whitespace_and_handles_edge_case_rows(spark):
    texts = ["a b c", "a b c", "é\na  b\tc\nz", "x y z", "x y z", "y y y", None]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [1, 1, 2, None, 3, 3, 4]), "chunk", "n_words"
    )
    assert select_sorted(
        remove_repeated_passages(docs, 3), "doc_id", "text", "removed_spans"
    ) == [
        (1, "a b c", []),
        (2, "é\n\nz", [{"start": 3, "end": 9}]),
        (3, "x y z", []),
        (4, None, []),
    ]
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()


def test_text_shuffle_is_reused_across_levels(spark, samples, capsys):
    result_df = repeated_passages(spark, str(samples / "sf0.001"))
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert (
        len(re.findall("FileScan", final_plan)),
        len(re.findall("ReusedExchange", final_plan)),
    ) == (1, 3)
