"""Tests for toxicity grading. Made-up words stand in for abusive language."""

import math
import random
from itertools import product

import numpy as np
import pytest

from cropledger.llm.ordinal import (
    SparseRows,
    exceedance_probabilities,
    fit_ordinal,
    penalised_loss,
)
from cropledger.llm.queries import toxicity_grades
from cropledger.llm.tables import read_corpus_table
from cropledger.llm.toxicity import train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import select_sorted

GRADE_SCHEMA = "doc_id bigint, grade int"
MARKERS = ([], ["zorp"], ["zorp", "klux"], ["zorp", "klux", "vrizzt"])


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(len(matrix), *matrix.nonzero(), matrix[matrix.nonzero()])


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    loss_args = (
        to_sparse_rows(rng.poisson(0.5, (40, 5)).astype(float)),
        rng.integers(0, 4, 40),
        5,
        0.3,
    )
    params = rng.normal(size=8)
    losses = np.array(
        [
            [penalised_loss(params + step, *loss_args)[0] for step in np.eye(8) * eps]
            for eps in (1e-6, -1e-6)
        ]
    )
    assert np.allclose(
        penalised_loss(params, *loss_args)[1], (losses[0] - losses[1]) / 2e-6, atol=1e-5
    )


def test_loss_matches_ordinal_negative_log_likelihood():
    rng = np.random.default_rng(0)
    features = rng.poisson(0.5, (40, 5)).astype(float)
    grades = rng.integers(0, 4, 40)
    weights = rng.normal(size=5)
    thresholds, expected_loss = [-0.5, 0.25, 0.75], 0
    for score, grade in zip(features @ weights, grades, strict=True):
        exceedance_probs = [
            1,
            *(1 / (1 + math.exp(threshold - score)) for threshold in thresholds),
            0,
        ]
        expected_loss -= math.log(exceedance_probs[grade] - exceedance_probs[grade + 1])
    params = np.array([*weights, thresholds[0], *np.log(np.diff(thresholds))])
    assert penalised_loss(params, to_sparse_rows(features), grades, 5, 0.0)[
        0
    ] == pytest.approx(expected_loss, abs=1e-3)


def test_selects_all_predictive_words_as_features(spark):
    benign_words, toxic_words = (
        ["".join(word) for word in product(letters, repeat=4)]
        for letters in ("abcdef", "uvwxyz")
    )
    docs = make_documents(
        spark,
        [
            " ".join(toxic_words if doc_id % 4 == 0 else benign_words)
            for doc_id in range(80)
        ],
    )
    model = train_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS grade")
    )
    assert (
        len(model.features) == 2 * 6**4
        and (model.weights < 0).sum() == (model.weights > 0).sum()
    )
    long_docs = make_documents(
        spark, [" ".join(words * 100) for words in (benign_words, toxic_words)]
    )
    assert select_sorted(model.grade(long_docs), "doc_id", "is_toxic") == [
        (0, False),
        (1, True),
    ]


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    features = rng.poisson(0.6, (20_000, 3))
    weights = np.array([2.0, 0.0, 1.0])
    thresholds = np.array([1.0, 2.5, 5.0])
    grades = (
        rng.random((20_000, 1))
        < exceedance_probabilities(features @ weights, thresholds)
    ).sum(axis=1)
    fitted_params = fit_ordinal(to_sparse_rows(features), grades, 3, 3, 0.1)
    assert np.allclose(
        np.concatenate(fitted_params), [*weights, *thresholds], atol=0.15
    )


def test_severity_tracks_grade_on_unseen_texts_and_edge_cases_are_non_toxic(spark):
    vocabulary = random_words(0, 300)
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices(vocabulary, k=30) + MARKERS[i % 4]) for i in range(400)
    ]
    unseen_texts = [
        *texts[360:],
        *EDGE_CASE_TEXTS,
        texts[3].replace("vrizzt", "VRIZZLING!"),
    ]
    docs = make_documents(
        spark, texts[:360] + texts[:5] + [None], [*range(360), *range(5), None]
    )
    grades_df = spark.createDataFrame(
        [*((i, i % 4) for i in range(360)), (7, None), (None, 3), (8, -1)], GRADE_SCHEMA
    )
    model = train_toxicity_model(
        with_conflicting_columns(docs, "label", "grade"), grades_df, max_examples=300
    )
    graded_df = model.grade(
        with_conflicting_columns(make_documents(spark, unseen_texts), "is_toxic")
    )
    rows = select_sorted(
        graded_df, "doc_id", "severity_grade", "expected_severity", "is_toxic"
    )
    expected_grades = [0, 1, 2, 3] * 10 + [0] * len(EDGE_CASE_TEXTS)
    assert [(row[1], row[3]) for row in rows[:-1]] == [
        (grade, grade > 0) for grade in expected_grades
    ]
    assert [row[2] for row in rows[:-1]] == pytest.approx(expected_grades, abs=0.1)
    assert rows[40][2] == rows[41][2] == 0 and rows[-1][2] > 2.2


def test_predicts_non_toxic_without_training_examples(spark):
    model = train_toxicity_model(
        make_documents(spark, []), spark.createDataFrame([], GRADE_SCHEMA)
    )
    assert select_sorted(
        model.grade(make_documents(spark, ["zorp"])), "expected_severity", "is_toxic"
    ) == [(0.0, False)]
    assert model.grade(make_documents(spark, [])).isEmpty()


def test_classifies_held_out_sample_documents(spark, samples):
    docs, labels = (
        read_corpus_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_toxicity_model(
        docs, labels.filter("doc_id % 4 > 0").selectExpr("doc_id", "toxic AS grade")
    )
    held_out_df = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    predictions, true_labels = np.array(
        select_sorted(model.grade(held_out_df), "is_toxic", "toxic")
    ).T
    assert (
        predictions[true_labels == 1].mean() > 0.9
        and predictions[true_labels == 0].mean() < 0.01
    )


def test_query_grades_every_document(spark, samples):
    assert [
        row[0]
        for row in select_sorted(
            toxicity_grades(spark, str(samples / "sf0.001")), "doc_id"
        )
    ] == list(range(200))
