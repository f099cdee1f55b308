"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cropledger.llm import decontamination
from cropledger.llm.arrays import HashIndex
from cropledger.llm.decontamination import decontaminate, find_contamination
from cropledger.llm.tables import SCHEMAS
from cropledger.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import select_sorted


def normalize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = normalize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = normalize_words(item_text)
        for ngram in (
            item_words[start : start + 13]
            for start in range(max(len(item_words) - 12, bool(item_words)))
        ):
            for start in (
                start
                for start in range(len(words))
                if words[start : start + len(ngram)] == ngram
            ):
                hit_positions.update(range(start, start + len(ngram)))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 16])
def test_hits_match_brute_force_with_hash_set_and_saturated_filter(
    spark, broadcast_bytes
):
    rng = random.Random(0)
    words = random_words("items", 60, "abcÉé1")
    items = [
        (10, " ".join(words[:30])),
        (9, ", ".join(words[10:40])),
        (9, " ".join(words[45:48])),
        (2, "ECHO-echo"),
    ]
    items += [items[0], (None, words[55]), (3, None), (4, "?!")]
    excerpts = [
        words[start : start + rng.randrange(25)]
        for start in rng.choices(range(60), k=80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            rng.choice(" _\n").join(random_words(i, rng.choice([0, 300])) + excerpt)
            for i, excerpt in enumerate(excerpts)
        ),
    ]
    texts += [
        " ".join(words[:13] + words[20:33] + ["between"] * 50_000 + words[45:48])
    ] * 2
    texts += [
        " ".join(words[:13]).upper(),
        *(" ".join(words[:13] + random_words(0, count)) for count in (247, 248)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "n_hit", "hit_spans", "item_ids"
    )
    hits = find_contamination(
        docs,
        spark.createDataFrame(items, SCHEMAS["benchmark"]),
        broadcast_bytes=broadcast_bytes,
    )
    rows = select_sorted(hits, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert rows == [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in rows[-2:]] == [True, False]
    spans = hits.filter(f"doc_id = {len(texts) - 4}").first().hit_spans
    passages = [
        texts[-4].encode()[span["start"] : span["end"]].decode().split()
        for span in spans
    ]
    assert passages == [words[:13] + words[20:33], words[45:48]]


def test_hash_collisions_do_not_count_as_hits(monkeypatch):
    monkeypatch.setattr(
        Words,
        "hash_windows",
        lambda self, starts, lengths: np.zeros(len(starts), np.uint64),
    )
    index = decontamination._WindowIndex(
        pa.table({"text": ["a b", "a c d", "b b", "a b"], "item_id": [*"1234"]}), 13
    )
    starts, lengths, matches = index.occurrences(
        Words(pa.array(["a c b a b"])), HashIndex(index.hashes)
    )
    assert (set(starts), set(lengths), sorted(index.item_ids(matches))) == (
        {3},
        {2},
        ["1", "4"],
    )


def test_removes_documents_or_spans_and_preserves_columns(spark):
    benchmark = spark.createDataFrame([(1, "the answer is é")], SCHEMAS["benchmark"])
    texts = ["Well. The answer, is é! Bye", "clean", "clean", None]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [0, 1, 1, None]), "contaminated", "doc", "text_key"
    )
    docs_removed, spans_removed = (
        decontaminate(docs, benchmark, mode) for mode in ("documents", "spans")
    )
    join_result = decontaminate(docs, benchmark, broadcast_bytes=16)
    assert (
        docs_removed.columns
        == spans_removed.columns
        == join_result.columns
        == docs.columns
    )
    assert select_sorted(join_result, "doc_id", "text") == select_sorted(
        docs_removed, "doc_id", "text"
    )
    assert select_sorted(docs_removed, "text", "contaminated") == [
        ("clean", "clash"),
        ("clean", "clash"),
        (None, "clash"),
    ]
    assert select_sorted(spans_removed, "text") == [
        ("Well. ! Bye",),
        ("clean",),
        ("clean",),
        (None,),
    ]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    empty_benchmark = spark.createDataFrame([], SCHEMAS["benchmark"])
    assert select_sorted(
        find_contamination(make_documents(spark, ["a b"]), empty_benchmark),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert decontaminate(make_documents(spark, []), empty_benchmark).isEmpty()


def test_matches_large_benchmark_without_materializing_text(spark, monkeypatch):
    rng = random.Random(0)
    vocabulary = random_words("vocabulary", 5000)
    items = [rng.choices(vocabulary, k=rng.randint(10, 18)) for _ in range(100_000)]
    leaks = [rng.choice(items)[rng.randrange(4) :] for _ in range(300)]
    texts = [
        rng.choices(vocabulary, k=rng.randrange(400)) + leak + rng.choice(leaks)
        for leak in leaks
    ]
    item_ids_by_ngram = defaultdict(set)
    for item_id, item in enumerate(items):
        for start in range(max(len(item) - 12, 1)):
            item_ids_by_ngram[tuple(item[start : start + 13])].add(str(item_id))

    def compute_expected_hits(words: list[str]) -> tuple[int, list[str]]:
        ngrams = (
            (start, tuple(words[start : start + n]))
            for start in range(len(words))
            for n in range(10, 14)
        )
        hits = [(start, ngram) for start, ngram in ngrams if ngram in item_ids_by_ngram]
        hit_positions = {
            start + offset for start, ngram in hits for offset in range(len(ngram))
        }
        return len(hit_positions), sorted(
            {item_id for _, ngram in hits for item_id in item_ids_by_ngram[ngram]}
        )

    original_materialize = decontamination.materialize
    materialized_columns = set()

    def spy_materialize(df):
        materialized_columns.update(df.columns)
        return original_materialize(df)

    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    benchmark = original_materialize(
        make_documents(spark, [" ".join(item) for item in items]).withColumnRenamed(
            "doc_id", "item_id"
        )
    )
    hits = find_contamination(
        make_documents(spark, [" ".join(words) for words in texts]), benchmark
    )
    assert select_sorted(hits, "doc_id", "n_hit", "item_ids") == [
        (i, *compute_expected_hits(words)) for i, words in enumerate(texts)
    ]
    assert "ngram" in materialized_columns and "text" not in materialized_columns
