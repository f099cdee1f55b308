"""Tests for host-level quality filtering. All hosts and pages are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from cropledger.llm.host_rules import (
    PRIOR_STRENGTHS,
    apply_host_rules,
    fit_prior,
    compute_document_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import select_sorted

HOST_SCHEMA = "host_documents bigint, host_failures bigint"
GOOD = " ".join(random_words(0, 30))
BAD = "buy now"


def expected_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_document_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "é# ", "\n", "\n", "\r\n", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        GOOD,
        GOOD,
        *("".join(rng.choices(fragments, k=count)) for count in range(80)),
    ]
    metrics = compute_document_metrics(
        with_conflicting_columns(make_documents(spark, texts), "n_words", "base_failed")
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert select_sorted(metrics, *columns) == [
        (doc_id, *expected_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_estimates_prior_from_host_counts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(2, 40, 4000)
    hosts = [
        *zip(
            doc_counts.tolist(),
            rng.binomial(doc_counts, rng.beta(2, 8, 4000)).tolist(),
            strict=True,
        ),
        (10**9, 10**9),
    ]
    assert fit_prior(spark.createDataFrame(hosts, HOST_SCHEMA)) == pytest.approx(
        (0.2, 10), rel=0.12
    )
    assert fit_prior(
        spark.createDataFrame([(10, 1)] * 5, HOST_SCHEMA)
    ) == pytest.approx((0.1, PRIOR_STRENGTHS[1]))


def test_drops_passing_page_only_when_low_quality_host_is_large(spark):
    pages = [
        (f"site{host}.example", BAD if page < host % 4 else GOOD)
        for host in range(40)
        for page in range(20)
    ]
    pages += [(f"https://WWW.spam.example/{page}", BAD) for page in range(99)] + [
        ("spam.example", GOOD)
    ]
    pages += [
        ("tiny.example", BAD),
        ("tiny.example", BAD),
        ("tiny.example", GOOD),
        (None, GOOD),
        ("", BAD),
    ]
    sources, texts = zip(*pages, strict=True)
    docs = make_documents(
        spark, texts, [None, 1, *range(1, len(texts) - 1)], source=sources
    )
    rows = select_sorted(
        apply_host_rules(with_conflicting_columns(docs, "host", "kept")),
        "host",
        "base_failed",
        "kept",
    )
    assert len(rows) == len(pages) and not any(
        failed and kept for _, failed, kept in rows
    )
    assert [host for host, failed, kept in rows if not failed and not kept] == [
        "spam.example"
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_host_rules(make_documents(spark, [], source=[])).isEmpty()


def test_small_host_is_rejected_with_weak_prior_and_kept_with_strong_prior(spark):
    texts = [
        "short",
        "short",
        *(" ".join(random_words(seed, 20)) for seed in range(12)),
    ]
    docs = make_documents(spark, texts, source=["small"] * 2 + ["a", "b", "c"] * 4)
    for strength, expected in ((0.0, (1.0, False)), (6.0, (3.5 / 8, True))):
        result = apply_host_rules(docs, prior_strengths=(strength, strength)).filter(
            "host = 'small'"
        )
        assert select_sorted(result, "host_failure_rate", "host_kept") == [expected] * 2
