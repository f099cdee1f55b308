"""Vectorized word splitting for batches of texts, with 64-bit hashes of words and word windows.

All operations run on the UTF-8 bytes of a whole batch, which avoids creating a Python object per word.
Separators are ASCII, so they never split a multi-byte character.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cropledger.llm.arrays import lengths_to_offsets, pack, concat_ranges, mix64, unpack

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Odd multipliers for two independent rolling hashes.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Words:
    """The words (maximal runs of ``word_bytes``) in a batch of texts, indexed across the whole batch.

    ``content`` holds the concatenated texts, each followed by a newline, and ``offsets`` their start positions.
    Word ``i`` is ``content[starts[i]:ends[i]]``; text ``t`` has ``counts[t]`` words starting at index ``firsts[t]``.
    Null texts have no words. If ``lower`` is set, A-Z is lowercased first.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        word_bytes: bytes = NOT_SPACE,
        lower: bool = False,
    ):
        texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        content, self.offsets = unpack(
            pc.ascii_lower(texts) if lower else texts, np.uint8
        )
        self.content = content.tobytes()
        boundaries = np.flatnonzero(np.diff(self.bytes_in(word_bytes), prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.firsts)
        self._hashes: np.ndarray | None = None
        self._rolling: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __len__(self) -> int:
        return len(self.starts)

    def bytes_in(self, class_table: bytes) -> np.ndarray:
        """Return a mask of the bytes in ``content`` that belong to the given :func:`byte_class`."""
        return np.frombuffer(self.content.translate(class_table), bool)

    def owners(self) -> np.ndarray:
        """Return the text index of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def room(self) -> np.ndarray:
        """Return the length of the longest window that starts at each word and stays within its text."""
        return np.repeat(self.firsts[1:], self.counts) - np.arange(len(self))

    def spelled(self, indices: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of the words at ``indices``."""
        lengths = self.ends[indices] - self.starts[indices]
        return pack(
            np.frombuffer(self.content, np.uint8)[
                concat_ranges(self.starts[indices], lengths)
            ],
            lengths_to_offsets(lengths),
        )

    def hash_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte range of ``content``, reading eight bytes at a time."""
        blocks = np.ndarray(
            len(self.content) + 1, "<u8", self.content + bytes(8), strides=(1,)
        )
        lengths = ends - starts
        hashes = mix64(
            blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_ranges = np.flatnonzero(lengths > 8)
        counts = (lengths[long_ranges] - 1) // 8
        offsets = 8 * concat_ranges(1, counts)
        tail = blocks[np.repeat(starts[long_ranges], counts) + offsets]
        tail &= _LOW_BYTE_MASKS[
            np.minimum(np.repeat(lengths[long_ranges], counts) - offsets, 8)
        ]
        hashes[long_ranges] += np.add.reduceat(
            mix64(mix64(tail) + offsets.view(np.uint64)),
            lengths_to_offsets(counts)[:-1],
        )
        return mix64(hashes)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        if self._hashes is None:
            self._hashes = self.hash_bytes(self.starts, self.ends)
        return self._hashes

    def hash_windows(
        self, window_starts: np.ndarray, lengths: np.ndarray | int, variant: int = 0
    ) -> np.ndarray:
        """Hash the windows of ``lengths`` words at ``window_starts``. ``variant`` 1 selects a second hash function."""
        if variant not in self._rolling:
            base = _HASH_BASES[variant]
            prefix_sums = np.zeros(len(self) + 1, np.uint64)
            np.cumsum(
                self.hashes() * np.full(len(self), base, np.uint64).cumprod(),
                out=prefix_sums[1:],
            )
            self._rolling[variant] = (
                prefix_sums,
                np.full(len(self), pow(base, -1, 2**64), np.uint64).cumprod(),
            )
        prefix_sums, inverse_powers = self._rolling[variant]
        return mix64(
            (prefix_sums[window_starts + lengths] - prefix_sums[window_starts])
            * inverse_powers[window_starts]
        )

    def covered(
        self, window_starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of the words covered by any window of ``lengths`` words at ``window_starts``."""
        size = len(self) + 1
        return (
            np.cumsum(
                np.bincount(window_starts, minlength=size)
                - np.bincount(window_starts + lengths, minlength=size)
            )[:-1]
            > 0
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.firsts))

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's ``[start, end)`` byte ranges for runs of consecutive words selected by ``mask``."""
        starts, ends, span_offsets = self._runs(mask)
        text_starts = np.repeat(self.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return pa.ListArray.from_arrays(span_offsets, spans)

    def within(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the words that lie within their text's ``spans``. The inverse of :meth:`spans`."""
        text_starts = np.repeat(self.offsets[:-1], spans.value_lengths().to_numpy())
        start, stop = (
            np.searchsorted(self.starts, text_starts + bound.to_numpy())
            for bound in spans.flatten().flatten()
        )
        return self.covered(start, stop - start)

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.firsts] = False
        starts = self.starts[mask & ~continues_run[:-1]]
        return (
            starts,
            self.ends[mask & ~continues_run[1:]],
            np.searchsorted(starts, self.offsets),
        )


def remove_spans(texts: pa.Array | pa.ChunkedArray, spans: pa.ListArray) -> pa.Array:
    """Remove the sorted, disjoint byte ranges ``spans`` from ``texts``, preserving the surrounding whitespace."""
    content, offsets = unpack(texts, np.uint8)
    counts = spans.value_lengths().to_numpy()
    starts, ends = (
        np.repeat(offsets[:-1], counts) + bound.to_numpy()
        for bound in spans.flatten().flatten()
    )
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(content)
    )
    kept_bytes = content[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    result = pack(
        kept_bytes,
        offsets - lengths_to_offsets(ends - starts)[lengths_to_offsets(counts)],
    ).view(pa.string())
    return pc.if_else(texts.is_valid(), result, None)
