"""Document quality rules and host-level filtering.

Each host's failure rate is smoothed towards the mean across hosts (empirical Bayes shrinkage), so
two bad pages don't exclude a small site, while a large site's rate is dominated by its own data.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    try_parse_url,
    when,
)

from cropledger.functions import ColumnOrName
from cropledger.llm.arrays import KeyGroups
from cropledger.llm.frames import make_text_udf, with_struct_fields
from cropledger.llm.words import Words, byte_class
from cropledger.operators.joins import join_aggregate
from cropledger.session import materialize

REPEAT_WINDOW = 5

# A document that fails a base rule is always dropped. Failing any rule counts towards its host's failure rate.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
RULES = BASE_RULES | {
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}

# Default (min, max) bounds on the prior's strength, as an equivalent number of documents.
PRIOR_STRENGTHS = (2.0, 1000.0)

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_CONTINUATION_BYTES = byte_class(rb"[\x80-\xBF]")


class BetaPrior(NamedTuple):
    """A beta prior over host failure rates, parameterized by ``mean`` and ``strength`` (alpha + beta)."""

    mean: float
    strength: float


def host_name(url: ColumnOrName) -> Column:
    """Return the host of a URL, or the value itself for a plain source name, lowercased and without a leading ``www.``."""
    host = coalesce(try_parse_url(url, lit("HOST")), url)
    return nullif(regexp_replace(lower(trim(host)), r"^www\.", ""), lit(""))


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics computed over the full ``text``, the ``failed_rules`` names, and a ``base_failed`` flag.

    Words are split on ASCII whitespace; null text has no words. ``word_chars`` counts code points in
    words, ``n_lines`` non-blank lines, ``n_dup_lines`` those that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by a 5-gram that occurs more than once in the text.
    """
    metrics_df = with_struct_fields(
        docs,
        make_text_udf(
            _compute_text_metrics,
            ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS),
        )("text"),
    )
    failed_rules = array_compact(
        array(*(when(expr(condition), name) for name, condition in RULES.items()))
    )
    return metrics_df.withColumns(
        {
            "failed_rules": failed_rules,
            "base_failed": expr(" OR ".join(BASE_RULES.values())),
        }
    )


def fit_prior(
    host_stats_df: DataFrame, strength_bounds: tuple[float, float] = PRIOR_STRENGTHS
) -> BetaPrior:
    """Fit a beta prior to host failure rates by the method of moments, correcting for sampling variance.

    Hosts with at least two documents are weighted equally, so a very large host doesn't dominate. If
    sampling noise explains all the variance, the strength is the upper limit of ``strength_bounds``.
    """
    min_strength, max_strength = strength_bounds
    if not 0 <= min_strength <= max_strength < np.inf:
        raise ValueError(
            "the prior's strengths must be finite, in ascending order and not negative"
        )
    moments_df = host_stats_df.filter("host_documents > 1").selectExpr(
        "avg(host_failures / host_documents)",
        "avg(host_failures / host_documents * (host_failures - 1) / (host_documents - 1))",
    )
    mean, mean_square = (moment or 0.0 for moment in moments_df.first())
    variance = mean_square - mean**2
    strength = mean * (1 - mean) / variance - 1 if variance > 0 else max_strength
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def evaluate_hosts(
    metrics_df: DataFrame,
    max_failure_rate: float = 0.5,
    prior_strengths: tuple[float, float] = PRIOR_STRENGTHS,
) -> DataFrame:
    """Return one row per non-null ``host`` with failure counts by rule, smoothed ``host_failure_rate`` and ``host_kept``."""
    rule_counts = (
        count_if(array_contains("failed_rules", name)).alias(name) for name in RULES
    )
    totals = expr("count(*) AS host_documents"), expr(
        "count_if(size(failed_rules) > 0) AS host_failures"
    )
    host_stats_df = materialize(
        metrics_df.filter("host IS NOT NULL").groupBy("host").agg(*totals, *rule_counts)
    )
    prior = fit_prior(host_stats_df, prior_strengths)
    smoothed_rate = (col("host_failures") + prior.mean * prior.strength) / (
        col("host_documents") + prior.strength
    )
    return host_stats_df.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_kept": smoothed_rate <= max_failure_rate,
        }
    )


def apply_host_rules(
    docs: DataFrame,
    url_col: str = "source",
    max_failure_rate: float = 0.5,
    prior_strengths: tuple[float, float] = PRIOR_STRENGTHS,
) -> DataFrame:
    """Return the ``doc_id``, quality metrics, host-level result and ``kept`` flag for each row of ``docs``.

    A document is kept unless it fails a base rule or the smoothed failure rate of its host, parsed
    from ``url_col``, exceeds ``max_failure_rate``. Documents without a host are subject only to the
    base rules. Duplicate rows are counted separately, other columns are ignored, and empty input
    gives an empty result. The text is scanned once and never shuffled. ``prior_strengths`` gives the
    (min, max) bounds on the prior's strength, as an equivalent number of documents.
    """
    docs_with_host = docs.select("doc_id", "text", host_name(url_col).alias("host"))
    metrics_df = materialize(compute_document_metrics(docs_with_host).drop("text"))
    hosts_df = evaluate_hosts(metrics_df, max_failure_rate, prior_strengths).select(
        "host", "host_failure_rate", "host_kept"
    )
    joined_df = join_aggregate(metrics_df, hosts_df, ["host"], "left")
    return joined_df.withColumn(
        "kept", expr("NOT base_failed AND coalesce(host_kept, true)")
    )


def _compute_text_metrics(texts: pa.Array) -> dict:
    words = Words(texts)

    def count_bytes(byte_set: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(words.bytes_in(byte_set)), words.offsets)
        )

    line_ends = np.flatnonzero(np.frombuffer(words.content, np.uint8) == ord("\n"))
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    has_word = np.diff(np.searchsorted(words.starts, line_ends), prepend=0) > 0
    line_text_ids = np.searchsorted(words.offsets, line_ends[has_word], "right") - 1
    line_groups = KeyGroups(
        words.hash_bytes(line_starts[has_word], line_ends[has_word])
        + line_text_ids.view(np.uint64)
    )
    n_lines = np.bincount(line_text_ids, minlength=len(texts))

    word_text_ids = words.owners()
    ngram_starts = np.flatnonzero(words.room() >= REPEAT_WINDOW)
    ngram_groups = KeyGroups(
        words.hash_windows(ngram_starts, REPEAT_WINDOW)
        + word_text_ids[ngram_starts].view(np.uint64)
    )
    word_bytes = np.bincount(
        word_text_ids, words.ends - words.starts, len(texts)
    ).astype(np.int64)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - count_bytes(_CONTINUATION_BYTES),
        "n_symbols": count_bytes(_SYMBOLS),
        "n_dup_lines": n_lines
        - np.bincount(line_groups.pick(line_text_ids), minlength=len(texts)),
        "n_repeat_words": words.count(
            words.covered(
                ngram_starts[ngram_groups.spread(ngram_groups.sizes > 1)], REPEAT_WINDOW
            )
        ),
        "n_lines": n_lines,
    }
