"""An exact Jaccard similarity join on word shingles, using pivot-based Voronoi partitioning.

Unrelated texts are all at a distance of about 1 from each other, so pivots sampled from the whole
corpus would put every document in every region's boundary window. The initial pivots are therefore
chosen by prefix filtering: two similar documents must share one of their rarest shingles, called
*anchors*, and the lowest-id document with an anchor is the pivot for all documents that have it.
:mod:`cropledger.llm.voronoi` then partitions these regions recursively: across the cluster while
they are too large for one task, and within each task after that.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, ceil, expr, greatest, xxhash64

from cropledger.llm.arrays import lengths_to_offsets, pack, mix64, unpack
from cropledger.llm.census import LOG_FREQUENCY, MIN_VALUE, ChunkAggregator, Chunk
from cropledger.llm.voronoi import (
    JOINED_BITS_MASK,
    GUEST,
    JOINED,
    Region,
    expand_pivot_component,
    partition_region,
    find_spanning_edges,
    find_similar_pairs,
)
from cropledger.llm.words import Words
from cropledger.operators.components import contract_to_stars
from cropledger.operators.joins import broadcast_if_small, join_aggregate
from cropledger.session import materialize

_PROFILE_SCHEMA = """
    doc_id bigint, n_shingles bigint, original_id bigint, n_shared bigint, shingles binary, anchors array<bigint>"""
_MEMBER_COLUMNS = ("region", "doc_id", "n_shingles", "largest_partner")
_ASSIGNMENT_SCHEMA = """
    region bigint, doc_id bigint, n_shingles bigint, largest_partner bigint,
    pivot_id bigint, settled bigint, is_joined boolean, advanced boolean"""
# Bucket by log size, so sets whose sizes differ by a few percent go to different blocks.
_SIZE_BUCKET_EXPR = "floor(25 * ln(n_shingles))"
_EDGE_SCHEMA = "doc_id bigint, other_id bigint"
_PAIR_SCHEMA = f"{_EDGE_SCHEMA}, similarity double"
# A member that is not yet connected to any pivot, and so must still be compared with its whole region.
_IS_UNRESOLVED_EXPR = (
    f"settled & {JOINED_BITS_MASK}L = 0 AND largest_partner >= n_shingles"
)
# Random sampling is used only while comparing all block pairs would cost more than this many times as much.
_BLOCKS_PER_SAMPLE = 4


class SimilarityGraph(NamedTuple):
    """The similarity graph of a corpus, with identical shingle sets collapsed into their lowest-id (canonical) document.

    ``membership`` maps every ``doc_id`` to its canonical ``original_id``. ``pairs`` has one row per edge
    between canonical documents: ``doc_id``, the greater ``other_id``, and their ``similarity``.
    """

    membership: DataFrame
    pairs: DataFrame

    def counts(self) -> DataFrame:
        """Return each ``doc_id`` with its ``original_id`` and degree ``n_links``, counting exact duplicates."""
        group_sizes = self.membership.groupBy("original_id").count()
        directed_edges = self.pairs.selectExpr(
            "stack(2, doc_id, other_id, other_id, doc_id) AS (own_id, original_id)"
        )
        neighbor_sizes = join_aggregate(
            directed_edges, group_sizes, ["original_id"]
        ).selectExpr("own_id AS original_id", "count")
        degrees = (
            neighbor_sizes.unionByName(group_sizes)
            .groupBy("original_id")
            .agg(expr("sum(count) - 1 AS n_links"))
        )
        return join_aggregate(self.membership, degrees, ["original_id"]).select(
            "doc_id", "original_id", "n_links"
        )


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a single
    shingle; a null or blank text matches nothing. Rows with the same ``doc_id`` are treated as one
    document with the minimum text, and rows with a null ``doc_id`` are skipped. Other columns are
    ignored, and empty input gives an empty result. Each text is processed whole by one task, which
    needs about 30 times the text's size in memory.

    The other settings only affect partitioning: a region is split into blocks of about
    ``block_documents`` documents or ``block_shingles`` shingles, and a task holds at most two blocks.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_documents: int = 128
    block_shingles: int = 500_000
    chunk_bytes: int | None = None

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie in (0, 1]"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

        Identical sets are deduplicated before the join, and documents already known to be connected are
        not compared. In a large near-duplicate cluster, only documents that resemble the rest but match
        very few of them need an exhaustive comparison. The components are still exact.
        """
        profiles = materialize(self._profiles(docs))
        sets = profiles.filter("size(anchors) > 0").select("doc_id", "shingles")
        tiles, edge_dfs = self._divide(
            self._first_regions(profiles), sets, every_link=False
        )
        edge_dfs.append(_in_tasks(tiles, sets, self._join_tile, _EDGE_SCHEMA))
        components_df = _connected_components(edge_dfs).withColumnRenamed(
            "node", "original_id"
        )
        labeled_df = join_aggregate(
            profiles.select("doc_id", "n_shingles", "original_id"),
            components_df,
            ["original_id"],
            "left",
        )
        return labeled_df.selectExpr(
            "doc_id", "n_shingles", "coalesce(other, original_id) AS component_id"
        )

    def links(self, docs: DataFrame) -> SimilarityGraph:
        """Return all matching pairs with their similarity. Identical sets are collapsed, not expanded into pairs.

        The number of pairs is quadratic in the number of distinct near-duplicates. The work is distributed
        across tasks, but :meth:`components` is much cheaper if only the clusters are needed.
        """
        profiles = materialize(self._profiles(docs))
        sets = profiles.filter("size(anchors) > 0").select("doc_id", "shingles")
        tiles, _ = self._divide(self._first_regions(profiles), sets, every_link=True)
        pairs = _in_tasks(tiles, sets, self._list_tile, _PAIR_SCHEMA).distinct()
        return SimilarityGraph(profiles.select("doc_id", "original_id"), pairs)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates from ``docs``, keeping the lowest ``doc_id`` per connected component and all columns."""
        duplicate_ids = materialize(
            self.components(docs).filter("doc_id <> component_id").select("doc_id")
        )
        return docs.join(
            broadcast_if_small(duplicate_ids),
            docs["doc_id"] == duplicate_ids["doc_id"],
            "left_anti",
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _profiles(self, docs: DataFrame) -> DataFrame:
        aggregator = ChunkAggregator(docs, self.chunk_bytes)
        aggregator.ask(MIN_VALUE, self._ask_for_originals)
        aggregator.ask(LOG_FREQUENCY, self._ask_how_common)
        return aggregator.finish(self._profile, _PROFILE_SCHEMA)

    def _shingle_sets(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as one flat array, along with the set sizes."""
        words = Words(chunk.texts, lower=True)
        words_remaining = words.room()
        is_start = words_remaining >= self.shingle_words
        is_start[words.firsts[:-1][words.counts > 0]] = True
        starts = np.flatnonzero(is_start)
        shingles = words.hash_windows(
            starts, np.minimum(words_remaining[starts], self.shingle_words)
        )
        offsets = np.searchsorted(starts, words.firsts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_distinct = np.ones(len(shingles) + 1, bool)
        is_distinct[1:-1] = shingles[1:] != shingles[:-1]
        is_distinct[offsets] = True
        distinct_idx = np.flatnonzero(is_distinct[:-1])
        return shingles[distinct_idx], np.diff(np.searchsorted(distinct_idx, offsets))

    def _ask_for_originals(self, chunk: Chunk) -> pa.Table:
        return chunk.ask(
            MIN_VALUE,
            *_fingerprint_sets(*self._shingle_sets(chunk)),
            chunk.doc_ids,
            np.empty(0),
        )

    def _ask_how_common(self, chunk: Chunk) -> pa.Table:
        shingles, sizes = self._shingle_sets(chunk)
        canonical_ids = np.where(
            sizes > 0,
            chunk.answers(MIN_VALUE, *_fingerprint_sets(shingles, sizes)),
            chunk.doc_ids,
        )
        shingles = shingles[np.repeat(canonical_ids == chunk.doc_ids, sizes)]
        return chunk.ask(
            LOG_FREQUENCY,
            shingles,
            shingles,
            np.ones(len(shingles), np.int32),
            canonical_ids,
        )

    def _profile(self, chunk: Chunk) -> pa.Table:
        """Compute each document's anchors, rarest first, and include its shingle set if it has any anchors.

        Shingles unique to one set are the rarest but cannot be anchors; ``n_shared`` counts the
        rest. A document with too few shared shingles has no anchors and no matches.
        """
        shingles, sizes = self._shingle_sets(chunk)
        canonical_ids = chunk.note(np.int64)
        canonical_sizes = sizes * (canonical_ids == chunk.doc_ids)
        shingles = shingles[np.repeat(canonical_sizes > 0, sizes)]
        offsets = lengths_to_offsets(canonical_sizes)
        log_frequencies = chunk.answers(LOG_FREQUENCY, shingles, shingles)
        n_shared = np.diff(lengths_to_offsets(log_frequencies > 0)[offsets])
        min_overlap = -(
            -canonical_sizes * self._ratio.numerator // self._ratio.denominator
        )
        n_anchors = np.clip(n_shared - min_overlap + 1, 0, n_shared)
        anchors = [np.empty(0, np.uint64)]
        for doc_idx in np.flatnonzero(n_anchors):
            doc_slice = slice(offsets[doc_idx], offsets[doc_idx + 1])
            shared_by_frequency = np.argsort(log_frequencies[doc_slice], kind="stable")[
                -n_shared[doc_idx] :
            ]
            anchors.append(
                shingles[doc_slice][shared_by_frequency[: n_anchors[doc_idx]]]
            )
        return pa.table(
            {
                "doc_id": chunk.doc_ids,
                "n_shingles": sizes,
                "original_id": canonical_ids,
                "n_shared": n_shared,
                "shingles": pack(
                    shingles[np.repeat(n_anchors > 0, canonical_sizes)],
                    lengths_to_offsets(canonical_sizes * (n_anchors > 0)),
                ),
                "anchors": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_anchors),
                    np.concatenate(anchors).view(np.int64),
                ),
            }
        )

    def _first_regions(self, profiles: DataFrame) -> DataFrame:
        """Assign each document to the pivot's region for every anchor that could produce a match.

        If an anchor is the rarest shingle two sets share, only later shingles can add to their overlap
        (positional filtering). This bounds the size of a match, ``largest_partner``. A document is flagged
        ``GUEST`` if the bound is below its own size, since two such documents cannot match each other.
        """
        numerator, denominator = self._ratio.as_integer_ratio()
        postings = profiles.selectExpr(
            "doc_id", "n_shingles", "n_shared", "posexplode(anchors) AS (rank, anchor)"
        )
        max_match_size = expr(
            f"(n_shared - rank) * {numerator + denominator} div {numerator} - n_shingles"
        )
        postings = postings.select(
            "anchor", "doc_id", "n_shingles", max_match_size.alias("largest_partner")
        )
        min_host_size = expr(
            "min(n_shingles) FILTER (WHERE largest_partner >= n_shingles) AS smallest_host"
        )
        pivots = postings.groupBy("anchor").agg(
            F.min("doc_id").alias("region"), F.count("*").alias("count"), min_host_size
        )
        return (
            join_aggregate(postings, pivots.filter("count > 1"), ["anchor"])
            .filter("largest_partner >= smallest_host")
            .groupBy("region", "doc_id", "n_shingles")
            .agg(F.max("largest_partner").alias("largest_partner"))
            .selectExpr(
                "*",
                f"IF(largest_partner < n_shingles, {GUEST}L, 0L) AS settled",
                "true AS advanced",
            )
        )

    def _divide(
        self, members: DataFrame, sets: DataFrame, every_link: bool
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Recursively partition the regions into tiles that each fit in one task.

        Unless ``every_link`` is set, members are connected to their pivots during partitioning. The
        resulting (``doc_id``, ``other_id``) edges are also returned, as one DataFrame per level.
        """
        edge_dfs = []
        leaf_dfs = []
        partition_block = partial(self._divide_block, every_link)
        while True:
            members = materialize(self._open_regions(members))
            leaf_dfs.append(members.filter("NOT is_crowded"))
            oversized_df = members.filter("is_crowded")
            if oversized_df.isEmpty():
                break
            assignments = materialize(
                _in_tasks(
                    self._with_samples(oversized_df),
                    sets,
                    partition_block,
                    _ASSIGNMENT_SCHEMA,
                )
            )
            edge_dfs.append(
                assignments.filter("is_joined").selectExpr(
                    "doc_id", "pivot_id AS other_id"
                )
            )
            members = assignments.withColumn(
                "region", xxhash64("region", "pivot_id")
            ).drop("pivot_id", "is_joined")
        leaf_members = reduce(DataFrame.unionByName, leaf_dfs)
        if not every_link:
            leaf_members = self._connect_by_lot(leaf_members, sets, edge_dfs)
        return materialize(self._tiles(leaf_members)), edge_dfs

    def _connect_by_lot(
        self, members: DataFrame, sets: DataFrame, edge_dfs: list[DataFrame]
    ) -> DataFrame:
        """Use random sampling to resolve most members of sparse but largely connected regions, such as templated pages.

        Each member is assigned to a few random groups of two blocks each, and the edges found are appended to
        ``edge_dfs``. The region's largest component is then marked as resolved. The number of samples doubles
        each round while many members remain unresolved.
        """
        for num_samples in (2**exponent for exponent in count(1)):
            is_large = f"blocks > {_BLOCKS_PER_SAMPLE * num_samples}"
            large_regions = (
                members.filter(f"{is_large} AND {_IS_UNRESOLVED_EXPR}")
                .groupBy("region")
                .agg(self._blocks())
                .filter(is_large)
            )
            if large_regions.isEmpty():
                return members
            replicated_df = join_aggregate(
                members, large_regions.select("region"), ["region"]
            ).selectExpr(
                "*", f"explode(sequence({num_samples}, {2 * num_samples - 1})) AS draw"
            )
            task_expr = "xxhash64(draw, pmod(xxhash64(region, doc_id, draw), ceil(blocks / 2))) AS task"
            groups = materialize(
                replicated_df.selectExpr("region", "doc_id", "settled", task_expr)
            )
            edge_dfs.append(
                materialize(_in_tasks(groups, sets, self._join_tile, _EDGE_SCHEMA))
            )

            labeled_df = members.join(
                _connected_components(edge_dfs).selectExpr(
                    "node AS doc_id", "other AS root"
                ),
                "doc_id",
                "left",
            )
            component_sizes = labeled_df.groupBy("region", "root").agg(
                F.count("root").alias("size")
            )
            largest_components = component_sizes.groupBy("region").agg(
                expr("max(struct(size, root)).root AS largest")
            )
            settled_bits = expr(
                f"shiftleft(settled, 2) | IF(root = largest, {JOINED}L, 0L)"
            )
            flagged_df = join_aggregate(
                labeled_df, largest_components, ["region"]
            ).withColumn("settled", settled_bits)
            members = materialize(flagged_df.drop("root", "largest"))

    def _blocks(self) -> Column:
        by_rows = F.count("*") / self.block_documents
        by_shingles = F.sum("n_shingles") / self.block_shingles
        return ceil(greatest(by_rows, by_shingles)).alias("blocks")

    def _open_regions(self, members: DataFrame) -> DataFrame:
        """Keep members of regions that may still contain a candidate pair, and add each region's size.

        A multi-block region is flagged ``is_crowded`` and gets new pivots if it was just created, or if
        its previous pivots connected a large fraction of its unresolved members and many still remain.
        """
        n_unresolved = f"count_if({_IS_UNRESOLVED_EXPR})"
        should_split = f"bool_and(advanced) OR {n_unresolved} >= {self.block_documents} AND {n_unresolved} <= 2 * count_if(advanced)"
        agg_exprs = (
            "count(*) AS population",
            "min(doc_id) AS first_id",
            f"{should_split} AS is_promising",
        )
        regions = (
            members.groupBy("region")
            .agg(
                self._blocks(),
                bit_and("settled").alias("common"),
                *map(expr, agg_exprs),
            )
            .filter("population > 1 AND common = 0")
            .selectExpr(
                "region",
                "blocks",
                "population",
                "first_id",
                "blocks > 1 AND is_promising AS is_crowded",
            )
        )
        return join_aggregate(members, regions, ["region"])

    def _with_samples(self, oversized_df: DataFrame) -> DataFrame:
        """Assign one task per block, replicating the region's sample to each so they all choose the same pivots."""
        is_sampled = f"pmod(xxhash64(doc_id, region), population) < {math.ceil(self.block_documents / 2)}"
        sample_df = oversized_df.filter(f"{is_sampled} OR doc_id = first_id")
        replicated_df = sample_df.selectExpr(
            "*", "explode(sequence(0, blocks - 1)) AS task", "true AS is_sample"
        )
        return replicated_df.union(
            oversized_df.selectExpr(
                "*", "pmod(xxhash64(doc_id), blocks) AS task", "false AS is_sample"
            )
        )

    def _divide_block(self, every_link: bool, rows: pa.Table) -> pa.Table:
        rows = _shuffle_rows(rows).sort_by([("is_sample", "descending")])
        sample_size = int(rows["is_sample"].to_numpy().sum())
        region, assignments = _build_region(rows), []
        cells = partition_region(
            region, math.ceil(sample_size / 2), sample_size, self._ratio
        )
        for cell in (
            (
                cell.unjoined()
                if every_link
                else expand_pivot_component(region, cell, self._ratio)
            )
            for cell in cells
        ):
            cell_columns = {
                "pivot_id": np.full(len(cell.members), cell.pivot_id),
                "settled": cell.settled,
                "is_joined": cell.is_joined,
                "advanced": (len(cells) > 1)
                | cell.is_joined
                & (region.settled[cell.members] & JOINED_BITS_MASK == 0),
            }
            members = pa.table(
                {name: rows[name].take(cell.members) for name in _MEMBER_COLUMNS}
                | cell_columns
            )
            assignments.append(members.filter(cell.members >= sample_size))
        return pa.concat_tables(assignments)

    def _tiles(self, leaf_members: DataFrame) -> DataFrame:
        """Assign one task per small region, and one per candidate block pair in regions that pivots could not split."""
        large_df = leaf_members.filter("blocks > 1").selectExpr(
            *_MEMBER_COLUMNS, "settled", f"{_SIZE_BUCKET_EXPR} AS size_class"
        )
        bucket_keys = ["region", "settled", "size_class"]
        size_bounds = F.min("n_shingles").alias("smallest"), F.max(
            "largest_partner"
        ).alias("largest_wanted")
        buckets = large_df.groupBy(bucket_keys).agg(self._blocks(), *size_bounds)
        # Filter each member against its region's few buckets before exploding them into many blocks.
        paired_df = (
            join_aggregate(large_df, buckets, bucket_keys)
            .join(buckets.selectExpr("region", "struct(*) AS other"), "region")
            .filter("settled & other.settled = 0")
            .filter(
                "largest_partner >= other.smallest AND other.largest_wanted >= n_shingles"
            )
            .withColumn("number", expr("explode(sequence(0, other.blocks - 1))"))
            .withColumn(
                "block",
                expr("xxhash64(settled, size_class, pmod(xxhash64(doc_id), blocks))"),
            )
            .withColumn(
                "partner", xxhash64("other.settled", "other.size_class", "number")
            )
        )
        task_expr = "xxhash64(least(block, partner), greatest(block, partner)) AS task"
        small_df = leaf_members.filter("blocks = 1").selectExpr(
            "region", "doc_id", "settled", "0L AS task"
        )
        return small_df.unionByName(
            paired_df.selectExpr("region", "doc_id", "settled", task_expr)
        )

    def _join_tile(self, rows: pa.Table) -> pa.Table:
        edges = [
            np.empty((2, 0), np.int64),
            *find_spanning_edges(_build_region(_shuffle_rows(rows)), self._ratio),
        ]
        return pa.table(list(np.concatenate(edges, axis=1)), ["doc_id", "other_id"])

    def _list_tile(self, rows: pa.Table) -> pa.Table:
        empty_columns = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        columns = zip(
            empty_columns,
            *find_similar_pairs(_build_region(_shuffle_rows(rows)), self._ratio),
            strict=True,
        )
        return pa.table(
            [np.concatenate(column) for column in columns],
            ["doc_id", "other_id", "similarity"],
        )


def _connected_components(edge_dfs: list[DataFrame]) -> DataFrame:
    """Map each connected document (``node``) to the lowest id in its component (``other``)."""
    endpoint_exprs = (
        "greatest(doc_id, other_id) AS node",
        "least(doc_id, other_id) AS other",
    )
    return contract_to_stars(
        materialize(
            reduce(DataFrame.unionByName, edge_dfs)
            .selectExpr(*endpoint_exprs)
            .filter("node <> other")
        )
    )


def _fingerprint_sets(shingles: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    prefix_sums = (
        np.concatenate([np.zeros(1, np.uint64), values.cumsum()])
        for values in (shingles, mix64(shingles))
    )
    return [
        np.diff(prefix_sum[lengths_to_offsets(sizes)]) for prefix_sum in prefix_sums
    ]


def _in_tasks(
    members: DataFrame,
    sets: DataFrame,
    work: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each (``region``, ``task``) group. Shingle sets are joined to the members only at this stage."""
    task_groups = sets.join(broadcast_if_small(members), "doc_id").groupBy(
        "region", "task"
    )
    return task_groups.applyInArrow(lambda rows: work(rows), schema)


def _shuffle_rows(rows: pa.Table) -> pa.Table:
    return rows.take(
        np.argsort(
            mix64(
                (rows["doc_id"].to_numpy() ^ ~rows["region"].to_numpy()).view(np.uint64)
            )
        )
    )


def _build_region(rows: pa.Table) -> Region:
    shingles, offsets = unpack(rows["shingles"], np.uint64)
    sets = np.fromiter(np.split(shingles, offsets[1:-1]), object, len(rows))
    return Region(rows["doc_id"].to_numpy(), sets, rows["settled"].to_numpy())
