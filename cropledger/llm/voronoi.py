"""Voronoi partitioning for a Jaccard similarity join over the sets within a single task.

Jaccard distance (one minus the similarity) is a metric. Suppose two sets are within the join radius
of each other but have different nearest pivots. By the triangle inequality, neither is more than twice
the radius further from the other's pivot than from its own. It is therefore enough to replicate the
sets in that window to the neighbouring cell and join each cell independently. See Jacox and Samet,
"Metric Space Similarity Joins" (2008).
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

# Each split adds two bits to a member's mask: GUEST (replicated from another cell) and JOINED (connected to the pivot).
GUEST, JOINED = 2, 1
JOINED_BITS_MASK = int("01" * 32, 2)

# Split a region only if less than this fraction of its pairs would remain to be compared.
_MAX_SPLIT_RATIO = 0.8
# Floating-point tolerance for pruning pairs by distance. Matches are decided in exact integer arithmetic.
_EPSILON = 1e-9
_COLUMNS_PER_BATCH = 8192


class Region(NamedTuple):
    """Documents to search for similar pairs. Pairs whose ``settled`` masks share a bit can be skipped."""

    doc_ids: np.ndarray
    sets: np.ndarray
    settled: np.ndarray

    def subset(self, selection: np.ndarray) -> "Region":
        """Return a region containing only the members in ``selection``."""
        return Region(*(column[selection] for column in self))

    def is_open(self) -> bool:
        """Return whether the region may still contain a pair to compare."""
        return len(self.doc_ids) > 1 and not np.bitwise_and.reduce(self.settled)


class Cell(NamedTuple):
    """A pivot's partition of a region: the indices of its ``members``, with their pivot distances and flags."""

    pivot_id: int
    members: np.ndarray
    distances: np.ndarray
    is_joined: np.ndarray
    settled: np.ndarray

    def unjoined(self) -> "Cell":
        """Return the cell with its joined flags cleared, for finding all pairs rather than just components."""
        return self._replace(
            is_joined=np.zeros_like(self.is_joined), settled=self.settled & ~JOINED
        )


def compare_sets(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard distance matrix and boolean match matrix for two arrays of non-empty sets."""
    sizes = [np.array([len(elements) for elements in sets]) for sets in (left, right)]
    vocabulary = np.sort(np.concatenate(right))
    vocabulary = vocabulary[np.append(True, vocabulary[1:] != vocabulary[:-1])]
    indices = [
        _incidence_indices(sets, counts, vocabulary)
        for sets, counts in zip((left, right), sizes, strict=True)
    ]
    intersection = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(vocabulary), _COLUMNS_PER_BATCH):
        width = min(_COLUMNS_PER_BATCH, len(vocabulary) - start)
        matrices = [np.zeros((len(counts), width), np.float32) for counts in sizes]
        for matrix, (rows, columns) in zip(matrices, indices, strict=True):
            in_batch = (columns >= start) & (columns < start + width)
            matrix[rows[in_batch], columns[in_batch] - start] = 1
        intersection += (matrices[0] @ matrices[1].T).astype(np.int64)
    union = sizes[0][:, None] + sizes[1] - intersection
    return (
        1 - intersection / union,
        intersection * threshold.denominator >= union * threshold.numerator,
    )


def partition_region(
    region: Region, num_candidates: int, sample_size: int, threshold: Fraction
) -> list[Cell]:
    """Partition a region into Voronoi cells, each including its replication window.

    Pivots are chosen from the first ``num_candidates`` members. The rest of the first ``sample_size``
    members are used to estimate whether splitting saves enough comparisons; if not, a single cell is
    returned. Members that match a cell's pivot, directly or transitively through candidates, are
    flagged ``JOINED`` and need not be compared with each other. The same holds for members replicated
    from other cells, which are flagged ``GUEST``.
    """
    window = 2 * float(1 - threshold) + _EPSILON
    distances, is_match = compare_sets(
        region.sets, region.sets[:num_candidates], threshold
    )
    pivots: list[int] = []
    for candidate in np.argsort(distances[:sample_size].sum(axis=0), kind="stable"):
        if (distances[candidate, pivots] > window).all():
            pivots.append(candidate)

    nearest_pivot = distances[:, pivots].argmin(axis=1)
    in_window = (
        distances[:, pivots] <= distances[:, pivots].min(axis=1, keepdims=True) + window
    )
    in_cell = in_window & (np.arange(len(pivots)) <= nearest_pivot[:, None])
    holdout = in_cell[num_candidates:sample_size]
    if np.square(holdout.sum(axis=0)).sum() >= _MAX_SPLIT_RATIO * len(holdout) ** 2:
        pivots = pivots[:1]
        nearest_pivot = np.zeros_like(nearest_pivot)
        in_cell = np.ones_like(in_cell)

    components = _connected_components(is_match[:num_candidates])
    cells = []
    for cell_index, pivot in enumerate(pivots):
        members = np.flatnonzero(in_cell[:, cell_index])
        is_joined = is_match[members][:, components == components[pivot]].any(axis=1)
        settled = (
            region.settled[members] << 2
            | (nearest_pivot[members] != cell_index) * GUEST
            | is_joined * JOINED
        )
        cells.append(
            Cell(
                region.doc_ids[pivot],
                members,
                distances[members, pivot],
                is_joined,
                settled,
            )
        )
    return cells


def expand_pivot_component(region: Region, cell: Cell, threshold: Fraction) -> Cell:
    """Extend the pivot's component with members that match a joined member or were connected to one earlier."""
    _, sets, settled = region.subset(cell.members)
    was_joined = settled & JOINED > 0
    is_joined = cell.is_joined | was_joined & (was_joined & cell.is_joined).any()
    if not is_joined.all():
        is_joined[~is_joined] = compare_sets(
            sets[~is_joined], sets[is_joined], threshold
        )[1].any(axis=1)
    return cell._replace(is_joined=is_joined, settled=cell.settled | is_joined * JOINED)


def find_spanning_edges(region: Region, threshold: Fraction) -> Iterator[np.ndarray]:
    """Yield edges, as two-row arrays of ids, that give the same connected components as all matching pairs."""
    if not region.is_open():
        return
    cells = partition_region(
        region, math.isqrt(len(region.doc_ids)), len(region.doc_ids), threshold
    )
    for cell in cells:
        subregion = region.subset(cell.members)._replace(settled=cell.settled)
        yield np.stack(
            np.broadcast_arrays(subregion.doc_ids[cell.is_joined], cell.pivot_id)
        )
        if len(cells) > 1:
            yield from find_spanning_edges(subregion, threshold)
        elif subregion.is_open():
            may_match = (
                np.abs(cell.distances[:, None] - cell.distances)
                <= float(1 - threshold) + _EPSILON
            )
            may_match &= (cell.settled[:, None] & cell.settled == 0) & ~np.eye(
                len(may_match), dtype=bool
            )
            doc_ids, sets, _ = subregion.subset(may_match.any(axis=1))
            if len(doc_ids):
                yield np.stack(
                    [
                        doc_ids,
                        doc_ids[
                            _connected_components(
                                compare_sets(sets, sets, threshold)[1]
                            )
                        ],
                    ]
                )


def find_similar_pairs(
    region: Region, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield all matching pairs not excluded by ``settled``, as arrays of smaller ids, larger ids and similarities."""
    if not region.is_open():
        return
    cells = partition_region(
        region, math.isqrt(len(region.doc_ids)), len(region.doc_ids), threshold
    )
    if len(cells) > 1:
        for cell in map(Cell.unjoined, cells):
            yield from find_similar_pairs(
                region.subset(cell.members)._replace(settled=cell.settled), threshold
            )
    else:
        doc_ids, sets, settled = region
        distances, is_match = compare_sets(sets, sets, threshold)
        left, right = np.nonzero(
            is_match & (settled[:, None] & settled == 0) & (doc_ids[:, None] < doc_ids)
        )
        yield doc_ids[left], doc_ids[right], 1 - distances[left, right]


def _incidence_indices(
    sets: np.ndarray, sizes: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    elements = np.concatenate(sets)
    columns = np.minimum(np.searchsorted(vocabulary, elements), len(vocabulary) - 1)
    in_vocabulary = vocabulary[columns] == elements
    return np.repeat(np.arange(len(sets)), sizes)[in_vocabulary], columns[in_vocabulary]


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric, reflexive adjacency matrix with the smallest node index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
