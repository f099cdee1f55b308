"""Tests for the quality classifier against a pairwise reference and on held-out rows. The small corpora are synthetic."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cropledger.llm.factorization import FeatureRows, Machine
from cropledger.llm.quality import (
    QualityClassifier,
    build_cutoff_report,
    extract_features,
    train_quality_classifier,
)
from cropledger.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import append_rows, select_sorted


def reference_margin(model: Machine, row: FeatureRows) -> float:
    entries = list(zip(row.features, row.values.tolist(), strict=True))
    interaction_term = sum(
        model.vectors[a] @ model.vectors[b] * x * y
        for (a, x), (b, y) in combinations(entries, 2)
    )
    return (
        model.bias[0]
        + sum(model.weights[feature] * x for feature, x in entries)
        + interaction_term
    )


def random_model(num_features: int) -> Machine:
    rng = np.random.default_rng(1)
    return Machine(
        *(rng.normal(0, 0.3, shape) for shape in (1, num_features, (num_features, 3)))
    )


def make_labels(spark, label_rows: list[tuple]):
    return spark.createDataFrame(label_rows, "doc_id bigint, quality int")


def test_factorized_margins_match_pairwise_reference():
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(1, 60))]
    rows = extract_features(pa.array(texts), np.arange(len(texts)))
    model = random_model(rows.features.max() + 1)
    single_rows = [
        extract_features(pa.array([text], pa.string()), np.array([i]))
        for i, text in enumerate(texts)
    ]
    assert model.margins(rows) == pytest.approx(
        [reference_margin(model, row) for row in single_rows]
    )
    assert all(len(set(row.features)) == len(row.features) for row in single_rows)


def test_gradient_matches_finite_differences():
    rows = FeatureRows(
        np.array([0, 3, 5, 6]),
        np.array([0, 1, 3, 1, 2, 0]),
        np.array([1, 0.5, 2, 1, -1, 0.3]),
    )
    model = random_model(4)
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        margins = np.array(
            [reference_margin(model, rows.take(np.array([i]))) for i in range(3)]
        )
        return np.logaddexp(0, (1 - 2 * labels) * margins).sum()

    for params, gradients in zip(model, model.gradient(rows, labels)[1], strict=True):
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_learns_interactions_between_words_and_metadata(spark):
    rng = random.Random(2)
    cases = [
        (rng.choice(["recipe", "lemmas"]), rng.choice(["kitchen", "algebra"]))
        for _ in range(600)
    ]
    texts = [
        " ".join([word] * 3 + random_words(i, 3)) for i, (word, _) in enumerate(cases)
    ]
    true_labels = [
        (i, int((word == "recipe") == (shelf == "kitchen")))
        for i, (word, shelf) in enumerate(cases)
    ]
    docs = make_documents(spark, texts, shelf=[shelf for _, shelf in cases])
    classifier = train_quality_classifier(
        docs, make_labels(spark, true_labels[:400]), ["shelf"]
    )
    assert (
        select_sorted(classifier.score(docs), "doc_id", "predicted")[400:]
        == true_labels[400:]
    )

    classifier.machine.vectors[:] = 0
    assert (
        len(
            set(select_sorted(classifier.score(docs), "doc_id", "predicted"))
            & set(true_labels[400:])
        )
        < 160
    )


def test_classifies_held_out_documents_without_label_language_or_source_leakage(
    spark, sample_dir, tmp_path
):
    docs, labels = (
        pq.read_table(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    true_labels = {row["doc_id"]: row["quality"] for row in labels.to_pylist()}
    scores = select_sorted(
        quality_scores(spark, sample_dir), "doc_id", "held_out", "score", "predicted"
    )
    assert len(scores) == len(docs)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, _, _ in scores
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in scores
    )
    held_out_preds = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in true_labels
    }
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    held_out_preds[doc_id] == quality
                    for doc_id in held_out_preds
                    if true_labels[doc_id] == quality
                ]
            )
            > 0.85
        )

    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out_preds)}
        for row in labels.to_pylist()
    ]
    append_rows(
        str(tmp_path), "labels", pa.Table.from_pylist(flipped_labels, labels.schema)
    )
    masked_docs = [
        row | {"lang": "xx", "source": None} for row in reversed(docs.to_pylist())
    ]
    for offset in range(3):
        append_rows(
            str(tmp_path),
            "documents",
            pa.Table.from_pylist(masked_docs[offset::3], docs.schema),
        )
    assert (
        select_sorted(
            quality_scores(spark, str(tmp_path)),
            "doc_id",
            "held_out",
            "score",
            "predicted",
        )
        == scores
    )


def test_handles_edge_case_rows_and_labels(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(3, 100_000)),
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 20, 20, None]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids, shelf=[None] * len(texts)),
        "score",
        "label",
        "hashes",
        "doc",
    )
    docs = docs.selectExpr("*", "IF(doc_id = 4, double('nan'), NULL) AS size")
    label_rows = [
        (0, 0),
        (3, 1),
        (4, 0),
        (4, 1),
        (5, None),
        (6, 7),
        (8, 1),
        (20, 1),
        (None, 0),
        (99, 1),
    ]
    metadata_columns = ["shelf", "size", "a.b"]
    scored_df = train_quality_classifier(
        docs, make_labels(spark, label_rows), metadata_columns
    ).score(docs)
    scores = select_sorted(scored_df, "doc_id", "score")
    assert [doc_id for doc_id, _ in scores] == ids and all(
        0 < score < 1 for _, score in scores
    )
    assert (
        scores[0][1] == scores[1][1] < 0.5 < scores[8][1] and scores[-2] == scores[-3]
    )
    assert scores[4][1] == pytest.approx(0.5, abs=0.1) and set(
        select_sorted(scored_df, "label")
    ) == {("clash",)}
    retrained_classifier = train_quality_classifier(
        docs, make_labels(spark, label_rows * 2), metadata_columns
    )
    assert select_sorted(retrained_classifier.score(docs), "doc_id", "score") == scores


def test_scores_default_to_one_half_without_training_examples(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    classifier = train_quality_classifier(docs, make_labels(spark, []))
    assert set(select_sorted(classifier.score(docs), "score", "predicted")) == {
        (0.5, 1)
    }
    assert classifier.score(docs.limit(0)).collect() == []


@pytest.mark.parametrize("qualities", [[(3, 1), (4, 0), (7, 0)], []])
def test_model_save_load_round_trip(spark, out_dir, qualities):
    docs = make_documents(
        spark, EDGE_CASE_TEXTS, shelf=["a", None] * (len(EDGE_CASE_TEXTS) // 2)
    )
    classifier = train_quality_classifier(
        docs, make_labels(spark, qualities), ["shelf"]
    )
    with pytest.raises(ValueError):
        QualityClassifier.load(spark, out_dir)
    classifier.save(spark, out_dir)
    loaded = QualityClassifier.load(spark, out_dir)
    assert loaded.metadata == ("shelf",) and all(
        map(np.array_equal, loaded.machine, classifier.machine)
    )


def test_cutoff_report_matches_filtering_at_each_cutoff(spark):
    rng = random.Random(4)
    scores = [(n, rng.randrange(101) / 100) for n in range(300)] + [
        (0, 1.0),
        (None, 0.29),
    ]
    true_labels = {n: int(rng.random() < score) for n, score in scores[:200]}
    scored_df = with_conflicting_columns(
        spark.createDataFrame([*scores, (1, None)], "doc_id bigint, score double"),
        "step",
        "good",
    )
    labels = make_labels(
        spark, [*true_labels.items(), *true_labels.items(), (None, 1), (250, None)]
    )
    report = build_cutoff_report(scored_df, labels).collect()
    assert sorted(row.cutoff for row in report) == sorted(
        {min(score, 0.99) for _, score in scores}
    )
    for cutoff, *metrics in report:
        retained_ids = [doc_id for doc_id, score in scores if score >= cutoff]
        retained_labels = [true_labels[n] for n in retained_ids if n in true_labels]
        total_positives = sum(true_labels.get(n, 0) for n, _ in scores)
        assert metrics == pytest.approx(
            [
                len(retained_ids),
                len(retained_ids) / len(scores),
                np.mean(retained_labels),
                sum(retained_labels) / total_positives,
            ]
        )
    assert build_cutoff_report(scored_df.limit(0), labels).collect() == []
