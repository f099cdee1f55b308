"""Score text quality with a factorisation machine over hashed words, structural statistics and metadata.

All three feature groups share one feature space, so any two features can interact. For example, a high
symbol ratio may be harmless alongside the words of a formula, as may heavy repetition in a short text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    least,
    lit,
    rint,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import NumericType

from cropledger.llm.arrays import lengths_to_offsets, pack, unpack
from cropledger.llm.factorization import FeatureRows, Machine, fit_factorization_machine
from cropledger.llm.frames import (
    sample_labelled_documents,
    make_text_udf,
    with_struct_fields,
)
from cropledger.llm.words import Words, byte_class
from cropledger.operators.joins import join_aggregate
from cropledger.sources.filesystem import HadoopFolder

# Uppercase letters, digits, sentence punctuation, other ASCII symbols, and whitespace.
_BYTE_CLASSES = [
    byte_class(pattern)
    for pattern in (rb"[A-Z]", rb"\d", rb"[.,;:?]", rb"[!-+\-/<=>@\[-`{-~]", rb"\s")
]
_NOT_NEWLINE = byte_class(rb"[^\n]")
_PHRASE_WORDS = 3

# Feature layout: word hash bins, then metadata hash bins, then the interpolation levels of each statistic.
_WORD_BITS = 17
_METADATA_BINS = 2**14
_STATISTICS = 7 + len(_BYTE_CLASSES)
_LEVELS = 12
_LEVEL_FEATURE_OFFSET = 2**_WORD_BITS + _METADATA_BINS
_NUM_FEATURES = _LEVEL_FEATURE_OFFSET + _STATISTICS * _LEVELS


@dataclass(frozen=True)
class QualityClassifier:
    """A fixed-size factorisation ``machine`` and the names of the ``metadata`` columns it uses as features."""

    machine: Machine
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is high quality, and ``predicted``, 1 if ``score >= 0.5``.

        Null text is treated as empty and scored on structure and metadata alone. Null metadata is
        its own category. Features are ratios and logarithms, so very long texts carry no extra weight.
        Rows, including duplicates, are scored independently without a shuffle. Existing columns with
        the output names are overwritten, and empty input gives empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.machine)

        def score_batch(texts: pa.Array, *metadata: pa.Array) -> dict:
            scores = np.round(
                broadcast_model.value.probabilities(extract_features(texts, *metadata)),
                9,
            )
            return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

        score_udf = make_text_udf(score_batch, "score double, predicted int")
        return with_struct_fields(
            docs, score_udf("text", *_hash_metadata_columns(docs, self.metadata))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new ``folder``: one Parquet row per non-zero feature, followed by ``model.json``."""
        bias, weights, vectors = self.machine
        feature_ids = np.flatnonzero((weights != 0) | vectors.any(axis=1))
        rank = vectors.shape[1]
        vector_lists = pa.ListArray.from_arrays(
            np.arange(len(feature_ids) + 1) * rank, vectors[feature_ids].ravel()
        )
        feature_table = pa.table(
            {
                "feature": feature_ids,
                "weight": weights[feature_ids],
                "vector": vector_lists,
            }
        )
        spark.createDataFrame(feature_table).coalesce(1).write.parquet(
            f"{folder}/features"
        )
        record = {
            "width": len(weights),
            "rank": rank,
            "bias": bias.tolist(),
            "metadata": self.metadata,
        }
        HadoopFolder(spark, folder).add_record("model.json", record)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityClassifier":
        """Load a model written by :meth:`save`. It produces the same scores as the original."""
        record = HadoopFolder(spark, folder).read_record("model.json")
        if record is None or record["width"] != _NUM_FEATURES:
            raise ValueError(f"{folder} holds no complete model of these features")
        feature_table = spark.read.parquet(f"{folder}/features").toArrow()
        weights, vectors = (
            np.zeros(shape, np.float32)
            for shape in (_NUM_FEATURES, (_NUM_FEATURES, record["rank"]))
        )
        feature_ids = feature_table["feature"].to_numpy()
        weights[feature_ids] = feature_table["weight"].to_numpy()
        vectors[feature_ids] = (
            feature_table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(feature_ids), record["rank"])
        )
        return cls(
            Machine(np.array(record["bias"], np.float32), weights, vectors),
            tuple(record["metadata"]),
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    rank: int = 8,
    epochs: int = 3,
    penalty: float = 0.1,
) -> QualityClassifier:
    """Train on the full texts of at most ``max_examples`` documents listed in ``labels`` (``doc_id``, ``quality``).

    ``metadata`` names extra feature columns of ``docs``: numeric columns are binned by magnitude, and others
    are categorical. Labels other than 0 and 1 and rows with a null ``doc_id`` are ignored. Labels are
    deduplicated, and a document with both labels contributes one example for each. Among rows that share a
    ``doc_id``, the one with the minimum text is used. With no training examples, every score is 0.5.
    """

    def featurize(texts: pa.Array, hashes: pa.ListArray) -> dict:
        hashes_by_column = (
            hashes.flatten().to_numpy().reshape(len(texts), len(metadata)).T
        )
        offsets, features, values = extract_features(texts, *hashes_by_column)
        return {"features": pack(features, offsets), "values": pack(values, offsets)}

    hashes = (
        array(*_hash_metadata_columns(docs, metadata))
        .cast("array<bigint>")
        .alias("hashes")
    )
    sample_df = sample_labelled_documents(
        docs,
        labels.filter("quality IN (0, 1)"),
        "quality",
        max_examples,
        carry=[hashes],
    )
    examples = with_struct_fields(
        sample_df,
        make_text_udf(featurize, "features binary, values binary")("text", "hashes"),
    )
    examples = (
        examples.drop("text", "hashes")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    (features, offsets), (values, _) = unpack(examples["features"], np.int32), unpack(
        examples["values"], np.float32
    )
    feature_rows = FeatureRows(offsets, features, values)
    targets = examples["label"].to_numpy()
    return QualityClassifier(
        fit_factorization_machine(
            feature_rows, targets, _NUM_FEATURES, rank, epochs, penalty
        ),
        tuple(metadata),
    )


def build_cutoff_report(
    scored_df: DataFrame, labels: DataFrame, num_bins: int = 100
) -> DataFrame:
    """Report retention, precision and recall at the ``cutoff`` of each non-empty bin among ``num_bins`` equal score bins.

    ``kept`` and ``kept_share`` cover all rows at or above the cutoff. ``precision`` and ``recall`` use only rows
    in ``labels``, which should be held out from training, and are null if there are none. Rows with a null score
    are excluded. Labels are handled as in :func:`train_quality_classifier` and apply to every row with their ``doc_id``.
    Only ids and bin indices are shuffled, and the running totals are computed over one row per bin.
    """
    label_flags_df = labels.groupBy("doc_id").agg(
        expr("bool_or(quality = 1) AS good"), expr("bool_or(quality = 0) AS bad")
    )
    score_bin = least(
        floor(F.round(col("score") * num_bins, 9)), lit(num_bins - 1)
    ).alias("step")
    joined_df = join_aggregate(
        scored_df.filter("score IS NOT NULL").select("doc_id", score_bin),
        label_flags_df,
        ["doc_id"],
        "left",
    )
    counts = (
        count("*").alias("rows"),
        count_if("good").alias("good"),
        count_if("bad").alias("bad"),
    )
    running_window = Window.orderBy(desc("step"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    kept_count, true_positives, false_positives = (
        F.sum(name).over(running_window) for name in ("rows", "good", "bad")
    )
    return (
        joined_df.groupBy("step")
        .agg(*counts)
        .select(
            (col("step") / num_bins).alias("cutoff"),
            kept_count.alias("kept"),
            (kept_count / F.sum("rows").over(total_window)).alias("kept_share"),
            try_divide(true_positives, true_positives + false_positives).alias(
                "precision"
            ),
            try_divide(true_positives, F.sum("good").over(total_window)).alias(
                "recall"
            ),
        )
    )


def extract_features(texts: pa.Array, *metadata: pa.Array | np.ndarray) -> FeatureRows:
    """Extract sparse features from ``texts``, given one hash per text for each ``metadata`` column.

    A word bin's value is the square root of its relative frequency in the text. Each statistic is linearly
    interpolated between its two nearest levels, which lets the model learn a non-linear response to it.
    """
    words = Words(texts, lower=True)
    text_ids = np.arange(len(texts))
    word_bins = (words.hashes() >> (64 - _WORD_BITS)).view(np.int64)
    keys, counts = np.unique(
        words.owners() << _WORD_BITS | word_bins, return_counts=True
    )
    row_ids, bins = np.divmod(keys, 2**_WORD_BITS)
    feature_groups = [(row_ids, bins, np.sqrt(counts / words.counts[row_ids]))]
    for column_idx, hashes in enumerate(metadata):
        num_bins = _METADATA_BINS // len(metadata)
        feature_groups.append(
            (
                text_ids,
                2**_WORD_BITS + column_idx * num_bins + np.asarray(hashes) % num_bins,
                np.ones(len(texts)),
            )
        )
    for stat_idx, value in enumerate(_compute_structure_features(texts, words)):
        level, fraction = np.divmod(np.clip(value, 0, 1 - 1e-9) * (_LEVELS - 1), 1)
        lower_feature = (
            _LEVEL_FEATURE_OFFSET + stat_idx * _LEVELS + level.astype(np.int64)
        )
        feature_groups += [
            (text_ids, lower_feature, 1 - fraction),
            (text_ids, lower_feature + 1, fraction),
        ]
    row_ids, features, values = map(np.concatenate, zip(*feature_groups, strict=True))
    order = np.argsort(row_ids, kind="stable")
    offsets = lengths_to_offsets(np.bincount(row_ids))
    return FeatureRows(
        offsets, features[order].astype(np.int32), values[order].astype(np.float32)
    )


def _compute_structure_features(texts: pa.Array, words: Words) -> list[np.ndarray]:
    """Compute text, word and line lengths, repetition ratios and character-class ratios, each scaled to about [0, 1]."""
    lines = Words(texts, _NOT_NEWLINE)
    row_ids = words.owners()
    remaining_words = words.room()
    n_bytes = np.diff(lines.offsets)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    ngram_starts = np.flatnonzero(remaining_words >= _PHRASE_WORDS)
    ratios = [
        _count_duplicate_hashes(row_ids, words.hashes(), len(texts)) / n_words,
        _count_duplicate_hashes(
            row_ids[ngram_starts],
            words.hash_windows(ngram_starts, _PHRASE_WORDS),
            len(texts),
        )
        / n_words,
        _count_duplicate_hashes(lines.owners(), lines.hashes(), len(texts)) / n_lines,
        words.count(
            (words.hashes() == np.roll(words.hashes(), -1)) & (remaining_words > 1)
        )
        / n_words,
        *(
            np.add.reduceat(
                lines.bytes_in(char_class), lines.offsets[:-1], dtype=np.int32
            )
            / n_bytes
            for char_class in _BYTE_CLASSES
        ),
    ]
    lengths = [
        np.log2(1 + words.counts) / 16,
        np.log2(n_bytes / n_words) / 6,
        np.log2(n_words / n_lines + 1) / 10,
    ]
    return [*lengths, *map(np.sqrt, ratios)]


def _count_duplicate_hashes(
    row_ids: np.ndarray, hashes: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count, for each text, the ``hashes`` that duplicate an earlier hash in the same text."""
    row_id_bits = num_texts.bit_length()
    keys = np.sort(
        row_ids.view(np.uint64) << (64 - row_id_bits) | hashes >> row_id_bits
    )
    return np.bincount(row_ids[1:][keys[1:] == keys[:-1]], minlength=num_texts)


def _hash_metadata_columns(
    docs: DataFrame, column_names: Sequence[str]
) -> list[Column]:
    def to_categorical(name: str) -> Column:
        column = docs[f"`{name}`"]
        return (
            rint(2 * asinh(column))
            if isinstance(docs.schema[name].dataType, NumericType)
            else column
        )

    return [xxhash64(to_categorical(name)) for name in column_names]
