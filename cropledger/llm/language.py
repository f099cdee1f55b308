"""Language identification with a byte-level bidirectional recurrent network.

The network processes the full text in both directions and predicts language probabilities for every
byte. These are mean-pooled to get the document's probability for each language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from cropledger.llm import gru
from cropledger.llm.arrays import lengths_to_offsets
from cropledger.llm.frames import (
    sample_labelled_documents,
    make_text_udf,
    with_struct_fields,
)

UNDETERMINED = "und"
# Inference window size, and the maximum error in hidden states (which range from -1 to 1) at window boundaries.
WINDOW_BYTES = 128
BOUNDARY_TOLERANCE = 0.01
# Sequence length for truncated backpropagation through time.
TRAINING_WINDOW_BYTES = 64

# Above this many scores, entry states are computed first and the windows are then classified in batches.
_SCORES_PER_BATCH = 4 * 1024**2
_WINDOWS_PER_BATCH = 3000


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: the supported ``languages`` and the network weights."""

    languages: tuple[str, ...]
    network: gru.GruNetwork

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of the full ``text``, and its probability ``score``.

        Text that is null or has no letters gets ``und`` with score 0, as does all text if the model
        had no training data. Ties go to the first entry in ``languages``. Each row is classified
        independently and without a shuffle, including long texts and duplicates. Existing ``lang_pred``
        and ``score`` columns are overwritten, and empty input gives an empty result.
        """
        is_classifiable = col("text").rlike(r"\p{L}") & lit(
            self.languages != (UNDETERMINED,)
        )
        identify_udf = make_text_udf(self._pooled, "lang_pred string, score double")
        return with_struct_fields(
            docs, identify_udf(when(is_classifiable, col("text")))
        )

    def segment(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_spans``: the ``start`` byte offset and ``lang`` of each run of bytes with the same predicted language.

        Null or empty text has no spans.
        """
        return with_struct_fields(
            docs,
            make_text_udf(
                self._runs, "lang_spans array<struct<start: bigint, lang: string>>"
            )("text"),
        )

    def _pooled(self, texts: pa.Array) -> dict:
        windows, window_counts = _split_into_windows(
            texts.cast(pa.binary()).fill_null(b"").to_pylist(), WINDOW_BYTES
        )
        text_ids = np.repeat(np.arange(len(texts)), window_counts)
        totals = np.zeros((len(texts), len(self.languages)))
        for batch, probabilities in self._labelled(windows, window_counts):
            probabilities *= windows[:, batch] != gru.PADDING
            np.add.at(totals, text_ids[batch], probabilities.sum(axis=1).T)
        predictions = np.where(
            window_counts > 0,
            np.array(self.languages, object)[totals.argmax(axis=1)],
            UNDETERMINED,
        )
        return {
            "lang_pred": predictions,
            "score": np.round(
                totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1e-9), 6
            ),
        }

    def _runs(self, texts: pa.Array) -> dict:
        windows, window_counts = _split_into_windows(
            texts.cast(pa.binary()).fill_null(b"").to_pylist(), WINDOW_BYTES
        )
        labels = np.zeros(windows.shape, np.int16)
        for batch, probabilities in self._labelled(windows, window_counts):
            labels[:, batch] = probabilities.argmax(axis=0)
        labels = labels.T.ravel()
        text_offsets = lengths_to_offsets(window_counts) * WINDOW_BYTES
        is_start = (np.diff(labels, prepend=0) != 0) & (
            windows.T.ravel() != gru.PADDING
        )
        is_start[text_offsets[:-1][window_counts > 0]] = True
        span_starts = np.flatnonzero(is_start)
        list_offsets = np.searchsorted(span_starts, text_offsets)
        fields = [
            span_starts - np.repeat(text_offsets[:-1], np.diff(list_offsets)),
            pa.array(self.languages).take(labels[span_starts]),
        ]
        return {
            "lang_spans": pa.ListArray.from_arrays(
                list_offsets, pa.StructArray.from_arrays(fields, ["start", "lang"])
            )
        }

    def _labelled(
        self, windows: np.ndarray, window_counts: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        num_windows = windows.shape[1]
        text_ids = np.repeat(np.arange(len(window_counts)), window_counts)
        if windows.size * len(self.languages) <= _SCORES_PER_BATCH:
            yield slice(None), gru.predict_texts(
                self.network, windows, text_ids, BOUNDARY_TOLERANCE
            )
            return
        entry_states = gru.compute_entry_states(
            self.network, windows, text_ids, BOUNDARY_TOLERANCE
        )
        for batch in starmap(
            slice,
            pairwise(
                np.linspace(
                    0, num_windows, num_windows // _WINDOWS_PER_BATCH + 2, dtype=int
                )
            ),
        ):
            yield batch, gru.predict_positions(
                self.network, windows[:, batch], entry_states[:, batch]
            )


def train_language_model(
    docs: DataFrame, max_documents: int = 2000, units: int = 8, steps: int = 200
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a sample of at most ``max_documents`` rows.

    The sample is balanced across languages, and its texts are used in full. Rows with a null ``lang``
    or ``doc_id``, or with no letters, are ignored; empty input gives an untrained model. Rows are
    deduplicated by ``doc_id`` and ``lang``, keeping the minimum text.
    For dozens of languages, increase ``max_documents``, ``units`` and ``steps``.
    """
    sample_df = sample_labelled_documents(
        docs, docs, "lang", max_documents, balanced=True
    ).filter(col("text").rlike(r"\p{L}"))
    return fit_language_model(
        sorted((row.label, row.text.encode()) for row in sample_df.collect()),
        units,
        steps,
    )


def fit_language_model(
    examples: Sequence[tuple[str, bytes]], units: int, steps: int
) -> LanguageModel:
    """Fit a model to ``examples``, given as (language, full UTF-8 text) pairs."""
    if not examples:
        return LanguageModel(
            (UNDETERMINED,), gru.init_network(1, units, np.random.default_rng(0))
        )
    languages = sorted({lang for lang, _ in examples})
    corpora = (
        b"\n".join(text for lang, text in examples if lang == language).lower()
        for language in languages
    )
    streams = [np.frombuffer(corpus, np.uint8) for corpus in corpora]
    return LanguageModel(
        tuple(languages), gru.train(streams, TRAINING_WINDOW_BYTES, units, steps)
    )


def _split_into_windows(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ASCII-lowercased texts as padded columns of ``width`` bytes, and the number of windows per text."""
    padding = bytes([gru.PADDING])
    padded = b"".join(text.lower() + padding * (-len(text) % width) for text in texts)
    window_counts = np.array([-(-len(text) // width) for text in texts], np.int64)
    return (
        np.ascontiguousarray(np.frombuffer(padded, np.uint8).reshape(-1, width).T),
        window_counts,
    )
