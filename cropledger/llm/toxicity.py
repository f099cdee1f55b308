"""Toxicity grading using ordinal regression on word and word stem features.

All grades share one weight per feature and differ only in their threshold, so a word that makes a
text more likely to be toxic also makes it more likely to be severely toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from cropledger.llm.arrays import KeyGroups, HashIndex, pack, slice_by_size, unpack
from cropledger.llm.frames import (
    sample_labelled_documents,
    make_text_udf,
    with_struct_fields,
)
from cropledger.llm.ordinal import SparseRows, exceedance_probabilities, fit_ordinal
from cropledger.llm.words import ALPHANUMERIC, Words
from cropledger.session import materialize

# Prefix lengths in bytes used as the stems of longer words. Stems generalize to inflections and compounds.
STEM_BYTES = (4, 6, 8)
# Minimum deviance of a feature's grades from the mean grade for it to be selected (about three standard errors).
MIN_FEATURE_SIGNIFICANCE = 9.0
# A feature's value is log1p of its occurrences per this many words (about one page).
PAGE_WORDS = 400

_COUNT_BATCH_BYTES = 2 * 1024**2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted hashes of the selected ``features``, their ``weights``, and ordered ``thresholds``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grade(self, docs: DataFrame) -> DataFrame:
        """Score each full ``text`` and add the prediction columns, replacing any with the same names.

        ``expected_severity`` is the mean of the predicted grade distribution and ``severity_grade``
        is its median. ``toxic_probability`` is the probability of a grade above 0, and ``is_toxic``
        is true when it exceeds 0.5. All are 0 or false for a text that is null or has no words.
        Rows are scored independently, with no truncation, deduplication or shuffle. Empty input
        produces empty output.
        """
        schema = "expected_severity double, severity_grade int, toxic_probability double, is_toxic boolean"
        return with_struct_fields(docs, make_text_udf(self._graded, schema)("text"))

    def _graded(self, texts: pa.Array) -> dict:
        words = Words(texts, ALPHANUMERIC, lower=True)
        probs = exceedance_probabilities(
            _build_feature_rows(words, self.features).times(self.weights),
            self.thresholds,
        )
        probs[words.counts == 0] = 0
        return {
            "expected_severity": probs.sum(axis=1),
            "severity_grade": (probs > 0.5).sum(axis=1),
            "toxic_probability": probs[:, 0],
            "is_toxic": probs[:, 0] > 0.5,
        }


def train_toxicity_model(
    docs: DataFrame, grades: DataFrame, max_examples: int = 10_000, penalty: float = 1.0
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` documents labelled by ``grades`` (``doc_id``, ``grade``).

    Grades are integers from 0 (harmless) upwards; null and negative grades are ignored. Feature
    counting is distributed, and every feature significantly associated with higher or lower grades
    is selected, with no cap on their number. More significant features are regularized less.

    Duplicate grades count once, and a document with several distinct grades gives one example per
    grade. Rows with a null ``doc_id`` are ignored; for a duplicate ``doc_id``, the minimum text is used.
    If no example has a grade above 0, as with empty inputs, the model classifies nothing as toxic.
    """
    sample = materialize(
        sample_labelled_documents(
            docs, grades.filter("grade >= 0"), "grade", max_examples
        )
    )
    max_grade, mean_grade = sample.agg(F.max("label"), avg("label")).first()
    if not max_grade:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), np.array([np.inf]))

    features, feature_scales = _select_features(sample, mean_grade)
    features_udf = make_text_udf(
        partial(_pack_feature_rows, features=features), "columns binary, values binary"
    )
    examples = with_struct_fields(sample, features_udf("text")).drop("text").toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    (columns, offsets), (values, _) = unpack(examples["columns"], np.int32), unpack(
        examples["values"], np.float32
    )
    rows = np.repeat(np.arange(len(examples)), np.diff(offsets))
    feature_matrix = SparseRows(
        len(examples), rows, columns, values * feature_scales[columns]
    )
    weights, thresholds = fit_ordinal(
        feature_matrix, examples["label"].to_numpy(), len(features), max_grade, penalty
    )
    return ToxicityModel(features, weights * feature_scales, thresholds)


def _select_features(
    sample: DataFrame, mean_grade: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the significant features and their scales, ``sqrt(deviance / minimum deviance)``."""
    counts = sample.mapInArrow(
        _count_features, "feature bigint, texts bigint, grades bigint"
    )
    totals = counts.groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("grades").alias("grades")
    )
    deviance = "2 * (IF(grades > 0, grades * ln(grades / expected), 0) - grades + expected) AS evidence"
    candidates = totals.filter("texts > 1").withColumn(
        "expected", mean_grade * col("texts")
    )
    selected = (
        candidates.selectExpr("feature", deviance)
        .filter(f"evidence >= {MIN_FEATURE_SIGNIFICANCE}")
        .toArrow()
    )
    features, order = np.unique(
        selected["feature"].to_numpy().view(np.uint64), return_index=True
    )
    return features, np.sqrt(
        selected["evidence"].to_numpy()[order] / MIN_FEATURE_SIGNIFICANCE
    )


def _extract_feature_occurrences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem occurrence."""
    text_indices = [words.owners()]
    hashes = [words.hashes()]
    for length in STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > length)
        text_indices.append(text_indices[0][long_words])
        hashes.append(
            ~words.hash_bytes(
                words.starts[long_words], words.starts[long_words] + length
            )
        )
    return np.concatenate(text_indices), np.concatenate(hashes)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates per feature: the number of texts containing it and the sum of their grades."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1,
            _COUNT_BATCH_BYTES,
        ):
            text_indices, features = _extract_feature_occurrences(
                Words(batch["text"][rows], ALPHANUMERIC, lower=True)
            )
            pair_groups = KeyGroups(features + text_indices.view(np.uint64))
            features = pair_groups.pick(features)
            grades = batch["label"][rows].to_numpy()[pair_groups.pick(text_indices)]
            groups = KeyGroups(features)
            counts = [
                groups.pick(features).view(np.int64),
                groups.sizes,
                groups.reduce(np.add, grades.astype(np.int64)),
            ]
            yield pa.record_batch(counts, ["feature", "texts", "grades"])


def _build_feature_rows(words: Words, features: np.ndarray) -> SparseRows:
    text_indices, hashes = _extract_feature_occurrences(words)
    found, columns = HashIndex(features).find(hashes)
    flat_indices, counts = np.unique(
        text_indices[found] * len(features) + columns, return_counts=True
    )
    rows, columns = np.divmod(flat_indices, max(len(features), 1))
    return SparseRows(
        len(words.counts),
        rows,
        columns,
        np.log1p(PAGE_WORDS * counts / words.counts[rows]),
    )


def _pack_feature_rows(texts: pa.Array, features: np.ndarray) -> dict:
    num_rows, rows, columns, values = _build_feature_rows(
        Words(texts, ALPHANUMERIC, lower=True), features
    )
    offsets = np.searchsorted(rows, np.arange(num_rows + 1))
    return {
        "columns": pack(columns.astype(np.int32), offsets),
        "values": pack(values.astype(np.float32), offsets),
    }
