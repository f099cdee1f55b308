"""NumPy building blocks for work inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values, with the constants of the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they lie back to back, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of the ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into slices whose ``sizes`` exceed ``budget`` by less than their last item."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = min(int(np.searchsorted(offsets, offsets[start] + budget)), len(sizes))
        yield slice(start, stop)
        start = stop


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The runs of ``values`` between ``offsets``, each as one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, content]
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a binary or string column, as :func:`pack` takes them. Null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, content = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


class KeyGroups:
    """The groups of equal ``keys``, in order of key."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        ordered = keys[self._order]
        is_head = np.ones(len(keys), bool)
        is_head[1:] = ordered[1:] != ordered[:-1]
        self._heads = np.flatnonzero(is_head)
        self.sizes = np.diff(self._heads, append=len(keys))

    def pick(self, values: np.ndarray) -> np.ndarray:
        """One of each group's ``values``."""
        return values[self._order[self._heads]]

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Combine each group's ``values``."""
        return operation.reduceat(values[self._order], self._heads)

    def spread(self, per_group: np.ndarray) -> np.ndarray:
        """For each of the original keys, the value of its group."""
        values = np.empty(len(self._order), per_group.dtype)
        values[self._order] = np.repeat(per_group, self.sizes)
        return values


class HashIndex:
    """A set of sorted, evenly spread 64-bit ``hashes``. A table of their leading bits turns most misses away."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        self._shift = 64 - (len(hashes).bit_length() + 5)
        self._is_taken = np.zeros(2 ** (64 - self._shift), bool)
        self._is_taken[hashes >> self._shift] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of a position in ``wanted`` and a position in the set that hold the same value."""
        likely = np.flatnonzero(self._is_taken[(wanted >> self._shift).view(np.int64)])
        first, after = (
            np.searchsorted(self._hashes, wanted[likely], side)
            for side in ("left", "right")
        )
        return np.repeat(likely, after - first), concat_ranges(first, after - first)
