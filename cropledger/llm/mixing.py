"""Resample a corpus to target domain weights, using probabilistic domain assignments.

A classifier trained on a labelled table gives each document a posterior over the domains. A
document with ``t`` tokens, posterior ``p`` and sampling rate ``r`` contributes ``r * t * p``
expected tokens to those domains. The rates are fitted by projected-gradient least squares so that
the per-domain totals match the targets.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    when,
    zip_with,
)

from cropledger.functions import nested_literal, evaluate_once
from cropledger.llm.arrays import pack, unpack
from cropledger.llm.frames import (
    sample_labelled_documents,
    make_text_udf,
    uniform,
    with_struct_fields,
)
from cropledger.llm.minimize import minimize
from cropledger.llm.words import Words
from cropledger.session import materialize

_HASH_BITS = 10
_NUM_BINS = 2**_HASH_BITS
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on hashed byte-bigram frequencies."""

    domains: tuple[str, ...]
    weights: np.ndarray

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``posteriors``, ordered like ``domains``, and ``n_tokens``, the word count of the full ``text``.

        To mix by a tokenizer's counts, overwrite ``n_tokens`` afterwards. Null text is treated as empty.
        Rows are classified independently, and existing columns with the output names are overwritten.
        """
        return with_struct_fields(
            docs,
            make_text_udf(
                self._classified, "n_tokens bigint, posteriors array<double>"
            )("text"),
        )

    def _classified(self, texts: pa.Array) -> dict:
        words = Words(texts)
        posteriors = np.exp(_log_posteriors(_profiles(words), self.weights))
        offsets = np.arange(len(texts) + 1) * len(self.domains)
        return {
            "n_tokens": words.counts,
            "posteriors": pa.ListArray.from_arrays(offsets, posteriors.ravel()),
        }


@dataclass(frozen=True)
class Mixture:
    """Per-document sampling rates, represented as ``start_rate`` plus a sequence of gradient ``steps``.

    Each step has one value per domain and updates a document's rate by its dot product with the posterior.
    Rates can therefore be computed row by row, without being stored or joined.
    ``target_tokens`` and ``expected_tokens`` hold the requested and achieved token totals per domain.
    """

    start_rate: float
    max_rate: float
    steps: tuple[list[float], ...]
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    def rate(self) -> Column:
        """Return the sampling rate of a classified document, or 0 if it has no tokens."""

        def apply_step(rate: Column, step: Column) -> Column:
            deltas = zip_with(
                "posteriors", step, lambda posterior, step_size: posterior * step_size
            )
            updated_rate = aggregate(deltas, rate, lambda acc, delta: acc + delta)
            return least(greatest(updated_rate, lit(0.0)), lit(self.max_rate))

        rate = aggregate(
            nested_literal(self.steps, "array<array<double>>"),
            lit(self.start_rate),
            apply_step,
        )
        return when(col("n_tokens") > 0, rate).otherwise(0.0)

    def assign(self, classified_df: DataFrame) -> DataFrame:
        """Add each row's ``rate`` and ``copies``, the rate after stochastic rounding seeded by ``doc_id``.

        Rows with a null ``doc_id`` are seeded by their token count and posteriors. Tied posteriors need no
        tie-break, since each domain receives its proportional share.
        """
        rates_df = classified_df.withColumn("rate", evaluate_once(self.rate()))
        fallback_draw = uniform(struct("n_tokens", "posteriors"), "mixture")
        draw = when(isnull("doc_id"), fallback_draw).otherwise(
            uniform("doc_id", "mixture")
        )
        return rates_df.withColumn("copies", floor(col("rate") + draw).cast("int"))


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 4000
) -> DomainClassifier:
    """Train a classifier on at most ``max_examples`` documents listed in ``labels`` (``doc_id``, ``domain``).

    Null labels are ignored. With no training examples, the classifier has no domains.
    """

    def featurize(texts: pa.Array) -> dict:
        return {
            "profile": pack(
                _profiles(Words(texts)).ravel(),
                np.arange(len(texts) + 1) * (_NUM_BINS + 1),
            )
        }

    sample_df = sample_labelled_documents(docs, labels, "domain", max_examples)
    examples = (
        with_struct_fields(
            sample_df, make_text_udf(featurize, "profile binary")("text")
        )
        .drop("text")
        .toArrow()
    )
    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    features = unpack(examples["profile"], np.float32)[0].reshape(-1, _NUM_BINS + 1)
    domains, label_ids = np.unique(examples["label"].to_pylist(), return_inverse=True)
    one_hot = label_ids[:, None] == np.arange(len(domains))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = _log_posteriors(features, weights)
        gradient = (
            (np.exp(log_probs) - one_hot).T.astype(np.float32) @ features
        ).ravel()
        return (
            _L2_PENALTY * weights @ weights - log_probs[one_hot].sum(),
            2 * _L2_PENALTY * weights + gradient,
        )

    weights = np.zeros(len(domains) * (_NUM_BINS + 1))
    return DomainClassifier(
        tuple(domains.tolist()),
        minimize(objective, weights, 1e-4) if len(domains) else weights,
    )


def fit_mixture(
    classified_df: DataFrame,
    domains: tuple[str, ...],
    targets: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
) -> Mixture:
    """Fit sampling rates between 0 and ``max_rate`` so that expected tokens per domain match the ``targets`` weights.

    Together, the targeted domains get ``budget`` times their current token count. Targets for unknown
    domains are ignored, and domains without a target are unconstrained. Each step is one pass over
    all rows and returns one value per domain. The residual is preconditioned with the inverse Gram matrix
    of the posteriors, so a step size of 1 always reduces the loss. Fitting stops when either the largest
    residual or the largest change in a total is at most ``tolerance`` times the total target. Targets
    that are unreachable under ``max_rate`` are approximated as closely as the cap allows.
    """
    if min(budget, max_rate, tolerance) <= 0 or any(
        weight < 0 for weight in targets.values()
    ):
        raise ValueError(
            "budget, max_rate and tolerance must be positive, and no target may be negative"
        )
    mixture = Mixture(float(min(budget, max_rate)), float(max_rate), (), {}, {})
    weights = np.array([targets.get(domain, 0.0) for domain in domains])
    if not weights.sum():
        return mixture

    posteriors_df = materialize(
        classified_df.select("n_tokens", "posteriors").filter("n_tokens > 0")
    )
    shares_df = posteriors_df.selectExpr(
        "*", "posexplode(posteriors) AS (domain, share)"
    )
    gram = _sum_expected_tokens(
        shares_df, expr("n_tokens * share"), col("domain"), (len(domains), len(domains))
    )
    has_target = np.array([domain in targets for domain in domains])
    gram_inverse = np.linalg.pinv(
        gram * np.outer(has_target, has_target), 1e-9, hermitian=True
    )
    target = budget * gram.sum(axis=0)[has_target].sum() * weights / weights.sum()

    expected = mixture.start_rate * gram.sum(axis=0)
    max_change = np.inf
    while (
        min(np.abs(target - expected)[has_target].max(), max_change)
        > tolerance * target.sum()
    ):
        mixture = replace(
            mixture,
            steps=(*mixture.steps, (gram_inverse @ (target - expected)).tolist()),
        )
        tokens_df = posteriors_df.withColumn(
            "tokens", evaluate_once(mixture.rate() * col("n_tokens"))
        )
        previous, (expected,) = expected, _sum_expected_tokens(
            tokens_df, col("tokens"), lit(0), (1, len(domains))
        )
        max_change = np.abs(expected - previous).max()
    target_tokens = {
        domain: tokens
        for domain, tokens in zip(domains, target.tolist(), strict=True)
        if domain in targets
    }
    return replace(
        mixture,
        target_tokens=target_tokens,
        expected_tokens=dict(zip(domains, expected.tolist(), strict=True)),
    )


def mix_documents(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    **fit_options: float
) -> DataFrame:
    """Resample ``docs`` by repeating or dropping rows according to the fitted mixture, preserving all columns.

    ``fit_options`` are passed to :func:`fit_mixture`. Rows without words are dropped, rows with the same ``doc_id``
    and text get the same number of copies, and empty input gives empty output. The texts are never shuffled.
    """
    classifier = train_domain_classifier(docs, labels)
    classified_df = classifier.classify(
        docs.select(struct("*").alias("doc"), "doc_id", "text")
    )
    assigned_df = fit_mixture(
        classified_df, classifier.domains, targets, **fit_options
    ).assign(classified_df)
    return assigned_df.select(inline(array_repeat("doc", "copies")))


def _sum_expected_tokens(
    df: DataFrame, tokens: Column, group: Column, shape: tuple[int, int]
) -> np.ndarray:
    """Sum ``tokens`` weighted by the posterior, per group and domain."""
    exploded_df = df.select(
        tokens.alias("tokens"), group.alias("group"), posexplode("posteriors")
    )
    totals = np.zeros(shape)
    for group_idx, domain_idx, total in (
        exploded_df.groupBy("group", "pos").agg(expr("sum(tokens * col)")).collect()
    ):
        totals[group_idx, domain_idx] = total
    return totals


def _profiles(words: Words) -> np.ndarray:
    """Return each text's features: the square roots of its hashed byte-bigram frequencies, plus a bias term."""
    content = np.frombuffer(b"\n" + words.content, np.uint8)
    bins = (content[:-1].astype(np.uint16) << 8 | content[1:]) * np.uint16(40503) >> (
        16 - _HASH_BITS
    )
    lengths = np.diff(words.offsets)
    counts = np.bincount(
        np.repeat(np.arange(len(lengths)) * _NUM_BINS, lengths) + bins,
        minlength=len(lengths) * _NUM_BINS,
    )
    features = np.ones((len(lengths), _NUM_BINS + 1), np.float32)
    features[:, :_NUM_BINS] = counts.reshape(-1, _NUM_BINS) / lengths[:, None]
    return np.sqrt(features, out=features)


def _log_posteriors(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = (
        features @ weights.reshape(-1, _NUM_BINS + 1).T.astype(np.float32)
    ).astype(np.float64)
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
