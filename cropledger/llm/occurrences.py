"""In-memory form of one part of an occurrence relation: the positions of same-length phrases in a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cropledger.llm.arrays import concat_ranges, unpack
from cropledger.llm.words import Words, byte_class

# A part is stored as a single row, with each column of the relation serialized into one value.
PACKED_SCHEMA = "occurrences bigint, pieces binary, positions binary, phrase_nos binary, phrases string"

_PIECE_DELIMITERS = byte_class(rb"[.,;:!?\x0A-\x0D]")
_WORD_BYTES = byte_class(rb"[^.,;:!?\x09-\x0D\x20]")


class Occurrences(NamedTuple):
    """Columnar (piece, start position, phrase id) rows, sorted by piece and position.

    A piece is a text segment between delimiters. ``phrase_nos`` holds indices into the ``phrases`` dictionary.
    """

    pieces: np.ndarray
    positions: np.ndarray
    phrase_nos: np.ndarray
    phrases: pa.StringArray

    @classmethod
    def of_words(cls, texts: pa.Array | pa.ChunkedArray) -> "Occurrences":
        """Build the unigram occurrences of ``texts``, lowercasing A-Z. Punctuation and line breaks end a piece."""
        words = Words(texts, _WORD_BYTES, lower=True)
        piece_lengths = np.diff(
            np.searchsorted(
                words.starts, np.flatnonzero(words.bytes_in(_PIECE_DELIMITERS))
            ),
            prepend=0,
        )
        pieces = np.repeat(np.arange(len(piece_lengths)), piece_lengths)
        encoded = (
            words.spelled(np.arange(len(words))).view(pa.string()).dictionary_encode()
        )
        return cls(
            pieces,
            concat_ranges(0, piece_lengths),
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    @classmethod
    def unpacked(cls, row: pa.Table | pa.RecordBatch) -> "Occurrences":
        """Deserialize a row produced by :meth:`packed`."""
        return cls(
            *(unpack(row[name], "<i4")[0] for name in cls._fields[:3]),
            decode_phrase_lists(row["phrases"]).flatten()
        )

    def packed(self) -> dict:
        """Serialize the relation as a single row of ``PACKED_SCHEMA``."""
        columns = {
            name: [getattr(self, name).astype("<i4").tobytes()]
            for name in self._fields[:3]
        }
        phrases = encode_phrase_lists(self.phrases, np.array([0, len(self.phrases)]))
        return {"occurrences": [len(self.pieces)], **columns, "phrases": phrases}

    def extended(self) -> "Occurrences":
        """Extend phrases by one word with a merge self-join on equal piece and adjacent position.

        Both sides are sorted and unique on the join key, so a row can only match the next row.
        """
        left = np.flatnonzero(
            (self.pieces[1:] == self.pieces[:-1])
            & (self.positions[1:] == self.positions[:-1] + 1)
        )
        pairs = pa.array(
            self.phrase_nos[left].astype(np.int64) << 32 | self.phrase_nos[left + 1]
        ).dictionary_encode()
        left_ids, right_ids = np.divmod(pairs.dictionary.to_numpy(), 2**32)
        first_words = pc.list_element(
            pc.split_pattern(self.phrases, " ", max_splits=1), 0
        )
        phrases = pc.binary_join_element_wise(
            first_words.take(left_ids), self.phrases.take(right_ids), " "
        )
        return Occurrences(
            self.pieces[left], self.positions[left], pairs.indices.to_numpy(), phrases
        )

    def counts(self) -> np.ndarray:
        """Return the occurrence count of each entry in ``phrases``."""
        return np.bincount(self.phrase_nos, minlength=len(self.phrases))

    def among(self, allowed_phrases: pa.StringArray) -> "Occurrences":
        """Keep the rows whose phrase is in ``allowed_phrases`` (a semi-join), preserving order."""
        is_allowed = pc.is_in(self.phrases, allowed_phrases).to_numpy(
            zero_copy_only=False
        )
        rows = np.flatnonzero(is_allowed[self.phrase_nos])
        remapped_ids = np.cumsum(is_allowed)[self.phrase_nos[rows]] - 1
        return Occurrences(
            self.pieces[rows],
            self.positions[rows],
            remapped_ids,
            self.phrases.filter(is_allowed),
        )


def encode_phrase_lists(phrases: pa.StringArray, offsets: np.ndarray) -> pa.StringArray:
    """Encode each slice of ``phrases`` between consecutive ``offsets`` as one newline-delimited string."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, phrases), "\n")


def decode_phrase_lists(encoded: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    """Decode the output of :func:`encode_phrase_lists`. Only non-empty lists round-trip."""
    return pc.split_pattern(
        encoded.combine_chunks() if isinstance(encoded, pa.ChunkedArray) else encoded,
        "\n",
    )
