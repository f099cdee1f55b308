"""Simple-8b encoding of unsigned integers, based on Anh and Moffat, "Index compression using 64-bit words" (2010).

The top 4 bits of each 64-bit word select how the other 60 are divided among values. Every block of
``BLOCK_VALUES`` values starts a new word at a recorded offset, so any block can be decoded
independently and encoding can be vectorized across blocks.
"""

from typing import NamedTuple

import numpy as np

from cropledger.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 1024

# (values per word, bits per value), indexed by selector. Selector 0 is the escape: its word holds an
# index into a table of the values that don't fit in 60 bits.
LAYOUTS = [
    (count, 60 // count)
    for count in (1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 120)
]
ESCAPE_SELECTOR = 0

_VALUES_PER_SELECTOR = np.array([count for count, _ in LAYOUTS])
_VALUES_PER_BATCH = 512 * BLOCK_VALUES
_NO_SELECTOR = 255


class Packed(NamedTuple):
    """Encoded values: the ``words``, each block's starting word offset plus the end offset, and the ``escapes``."""

    words: np.ndarray
    block_offsets: np.ndarray
    escapes: np.ndarray


class Simple8bEncoder:
    """Streaming encoder for unsigned values that buffers little raw input. ``count`` is the number of values added."""

    def __init__(self) -> None:
        self.count = 0
        self._waiting = np.empty(0, np.uint32)
        self._words = [np.empty(0, np.uint64)]
        self._escapes = [np.empty(0, np.uint64)]
        self._block_lengths = [np.empty(0, np.int64)]

    def add(self, values: np.ndarray) -> None:
        """Append ``values``. The result doesn't depend on how the input is split across calls."""
        self.count += len(values)
        self._waiting = np.concatenate([self._waiting, values])
        while len(self._waiting) >= _VALUES_PER_BATCH:
            self._pack_some()

    def finish(self) -> Packed:
        """Flush the buffer and return all encoded values. No values may be added afterwards."""
        if len(self._waiting):
            self._pack_some()
        words, block_lengths, escapes = map(
            np.concatenate, (self._words, self._block_lengths, self._escapes)
        )
        words[words >> 60 == ESCAPE_SELECTOR] = np.arange(len(escapes))
        return Packed(words, lengths_to_offsets(block_lengths), escapes)

    def _pack_some(self) -> None:
        batch, self._waiting = np.split(self._waiting, [_VALUES_PER_BATCH])
        selectors = _find_densest_selectors(batch)
        starts = _find_word_starts(selectors)
        self._words.append(_pack_words(batch, starts, selectors[starts]))
        self._block_lengths.append(np.bincount(starts // BLOCK_VALUES))
        self._escapes.append(batch[batch >= 2**60].astype(np.uint64))


def encode(values: np.ndarray) -> Packed:
    """Encode unsigned ``values``, greedily packing as many as fit into each word."""
    encoder = Simple8bEncoder()
    encoder.add(values)
    return encoder.finish()


def decode(packed: Packed, start: int, stop: int) -> np.ndarray:
    """Decode the values in the range ``[start, stop)``, reading only the blocks that contain them."""
    first_block = start // BLOCK_VALUES
    end_block = -(-stop // BLOCK_VALUES)
    words = packed.words[
        packed.block_offsets[first_block] : packed.block_offsets[end_block]
    ]
    selectors = (words >> 60).astype(np.uint8)
    offsets = lengths_to_offsets(_VALUES_PER_SELECTOR[selectors])
    values = np.empty(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        (count, bits), word_indices = LAYOUTS[selector], np.flatnonzero(
            selectors == selector
        )
        selected_words = words[word_indices]
        positions = offsets[word_indices]
        for slot in range(count):
            values[positions + slot] = (selected_words >> slot * bits) & (2**bits - 1)
        if selector == ESCAPE_SELECTOR:
            values[positions] = packed.escapes[values[positions]]
    return values[start - first_block * BLOCK_VALUES :][: stop - start]


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the densest selector for a word starting at each position. If one fits, all lower ones do too."""
    bit_masks = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        bit_masks |= bit_masks >> shift
    widths = np.full(
        -(-len(values) // BLOCK_VALUES) * BLOCK_VALUES, _NO_SELECTOR, np.uint8
    )
    widths[: len(values)] = np.bitwise_count(bit_masks)
    max_widths = widths.reshape(-1, BLOCK_VALUES)
    selectors, span = np.zeros_like(max_widths), 1
    for count, bits in LAYOUTS[1:]:
        max_widths = np.maximum(
            max_widths[:, : BLOCK_VALUES - count + 1], max_widths[:, count - span :]
        )
        span = count
        selectors[:, : max_widths.shape[1]] += (max_widths <= bits).view(np.uint8)
    return selectors.ravel()[: len(values)]


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the position of each word's first value, advancing one word at a time in all blocks at once."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions += _VALUES_PER_SELECTOR[selectors[positions]]
        positions = positions[
            (positions % BLOCK_VALUES > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def _pack_words(
    values: np.ndarray, starts: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    words = np.zeros(len(starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        if selector != ESCAPE_SELECTOR:
            (count, bits), word_indices = LAYOUTS[selector], np.flatnonzero(
                selectors == selector
            )
            selected_words = np.full(len(word_indices), selector << 60, np.uint64)
            positions = starts[word_indices]
            for slot in range(count):
                selected_words |= (
                    values[positions + slot].astype(np.uint64) << slot * bits
                )
            words[word_indices] = selected_words
    return words
