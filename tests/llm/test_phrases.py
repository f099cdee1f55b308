"""Tests for collocation mining against a brute-force n-gram count. All texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from cropledger.llm import phrases
from cropledger.llm.occurrences import Occurrences
from cropledger.llm.phrases import count_phrases, mine_collocations, score_collocations
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import select_sorted


def all_phrases(texts: list, max_words: int) -> Counter:
    segments = (
        segment
        for text in texts
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text))
    )
    return Counter(
        tuple(words[start : start + length])
        for words in (re.findall(r"[^\x20\x09]+", segment) for segment in segments)
        for length in range(1, max_words + 1)
        for start in range(len(words) - length + 1)
    )


def expected_top_phrases(
    lang: str, texts: list, max_words: int, min_count: int, top: int
) -> list[tuple]:
    counts = all_phrases(texts, max_words)
    total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
    candidates = {
        " ".join(phrase): count
        for phrase, count in counts.items()
        if len(phrase) > 1 and count >= min_count
    }
    rows = []
    for phrase, count in candidates.items():
        containing_counts = (
            candidates[other]
            for other in candidates
            if other != phrase and f" {phrase} " in f" {other} "
        )
        if 2 * max(containing_counts, default=0) < count:
            words = tuple(phrase.split(" "))
            split_counts = [
                (counts[words[:split]], counts[words[split:]])
                for split in range(1, len(words))
            ]
            score, split = min(
                (10**6 * count**2 // (left * right), split)
                for split, (left, right) in enumerate(split_counts)
            )
            rows.append((phrase, count, *split_counts[split], total_words, score))
    rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return [(lang, rank, *row) for rank, row in enumerate(rows[:top], start=1)]


def random_text(seed: int, length: int) -> str:
    rng = random.Random(seed)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "～",
        "🌾",
        "new york",
        "New York City",
        "x y",
        "\x00",
        *random_words(seed, 2),
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?!"]
    return "".join(rng.choice(words) + rng.choice(separators) for _ in range(length))


@pytest.mark.parametrize(("max_words", "min_count", "top"), [(3, 10, 2000), (5, 3, 25)])
def test_top_phrases_match_brute_force(spark, max_words, min_count, top):
    texts_by_lang = {
        "en": [*EDGE_CASE_TEXTS, *(random_text(seed, 150) for seed in range(40))],
        "de": [random_text(1, 60)] * 12,
        "und": [random_text(seed, 300) for seed in range(8)],
        "": ["...", "only one"],
    }
    langs = [lang for lang, texts in texts_by_lang.items() for _ in texts]
    langs[langs.index("und")] = None
    texts = sum(texts_by_lang.values(), [])
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts), lang=langs),
        "part",
        "phrase",
        "count",
        "n",
    )
    collocations_df = mine_collocations(docs, max_words, min_count, per_language=top)
    expected = [
        row
        for lang in sorted(texts_by_lang)
        for row in expected_top_phrases(
            lang, texts_by_lang[lang], max_words, min_count, top
        )
    ]
    assert select_sorted(collocations_df, *collocations_df.columns) == expected
    assert len(expected) > 50


def test_counts_are_exact_with_many_partitions_and_long_text(spark):
    texts = [*(random_text(seed, 40) for seed in range(60)), "the end " * 100_000]
    counts_df = count_phrases(
        make_documents(spark, texts, lang=["en"] * len(texts)),
        min_count=4,
        part_bytes=20_000,
    )
    expected = sorted(
        (" ".join(phrase), count)
        for phrase, count in all_phrases(texts, 3).items()
        if count >= 4
    )
    assert select_sorted(counts_df, "phrase", "count") == expected

    once_per_partition_docs = make_documents(
        spark, [f"rare pair {n}" for n in range(10)], lang=["en"] * 10
    )
    assert select_sorted(
        count_phrases(once_per_partition_docs, part_bytes=1), "phrase", "count", "n"
    ) == [(phrase, 10, 30) for phrase in ("pair", "rare", "rare pair")]


def test_positional_join_requires_same_segment_and_adjacent_position():
    words = Occurrences.of_words(
        pa.array(["a b rare a b. rare rare rare rare rare a", "b a"])
    )
    bigrams = words.among(pa.array(["a", "b"])).extended()
    assert bigrams.phrases.take(bigrams.phrase_nos).to_pylist() == ["a b", "a b", "b a"]
    assert (bigrams.pieces.tolist(), bigrams.positions.tolist()) == (
        [0, 0, 2],
        [0, 3, 0],
    )
    assert not len(bigrams.extended().phrases)


def test_occurrences_are_never_shuffled(spark, monkeypatch, capsys):
    original_persist = phrases._persist
    monkeypatch.setattr(
        phrases,
        "_persist",
        lambda df, buckets: df.explain("formatted") or original_persist(df, buckets),
    )
    count_phrases(make_documents(spark, ["a b c"] * 10, lang=["en"] * 10))
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert len(shuffle_inputs) == 2 and not any(
        "positions" in columns or "text" in columns for columns in shuffle_inputs
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 10**15
    phrase_counts = {"a": large_count + 1, "b": large_count, "a b": large_count}
    phrase_counts |= {
        "x": 10**9,
        "y": 99,
        "z": 2 * 10**9,
        "x y": 30,
        "y z": 40,
        "x y z": 10,
    }
    rows = [("en", *entry, 3 * large_count) for entry in phrase_counts.items()]
    counts_df = spark.createDataFrame(rows, ["lang", "phrase", "count", "n"])
    assert select_sorted(
        score_collocations(counts_df), "phrase", "l", "r", "score"
    ) == [
        ("a b", large_count + 1, large_count, 999_999),
        ("x y", 10**9, 99, 0),
        ("x y z", 10**9, 40, 0),
        ("y z", 99, 2 * 10**9, 0),
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "?"], ["word."] * 10])
def test_input_without_phrases_returns_no_rows(spark, texts):
    assert (
        mine_collocations(
            make_documents(spark, texts, lang=[None] * len(texts))
        ).collect()
        == []
    )


def test_shard_responses_use_one_bit_per_phrase(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = phrases.materialize
    monkeypatch.setattr(
        phrases,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    texts = [
        " ".join(f"word{n}" for n in range(2000)) + f" rare{copy}" for copy in range(3)
    ]
    counts_df = count_phrases(
        make_documents(spark, texts, lang=["en"] * 3),
        max_words=2,
        min_count=3,
        part_bytes=10_000,
    )
    expected = sorted(
        (" ".join(phrase), count)
        for phrase, count in all_phrases(texts, 2).items()
        if count >= 3
    )
    assert select_sorted(counts_df, "phrase", "count") == expected
    responses = materialized_dfs[0].filter("part IS NOT NULL").drop("lang").collect()
    payload_size = sum(
        len(value)
        for row in responses
        for value in row
        if isinstance(value, str | bytes | bytearray)
    )
    assert payload_size <= 3 * 2001 / 8 + len(responses)
