import math
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from cropledger.llm.queries import SHARD_COUNT, document_shards
from cropledger.llm.sharding import MAX_SHARDS, assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import select_sorted


def assert_balanced_and_contiguous(assignments_df, shard_count: int):
    rows = (
        assignments_df.select("doc_id", "size", "shard", "slot").toArrow().to_pandas()
    )
    assert set(rows["shard"]) == set(range(shard_count))
    assert (
        rows.groupby("shard")["size"].sum() - rows["size"].sum() / shard_count
    ).abs().max() <= rows["size"].max()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard")["slot"]
    )
    return rows


def test_sample_shards_are_balanced(spark, sample_dir):
    assignments_df = document_shards(spark, sample_dir)
    rows = assert_balanced_and_contiguous(assignments_df, SHARD_COUNT)
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")["text"]
    )
    assert dict(zip(rows["doc_id"], rows["size"], strict=True)) == {
        doc_id: len(text.encode()) + 16 for doc_id, text in texts.items()
    }
    assert (
        rows.groupby(rows["doc_id"].map(texts))["shard"].nunique() - 1
    ).sum() < SHARD_COUNT
    assert select_sorted(
        assignments_df, "doc_id", "text_crc32", "law", "grown_shard"
    ) == sorted(
        (doc_id, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts.items()
    )


def test_splits_at_weighted_median_of_widest_dimension(spark):
    lengths = [random.Random(doc_id).randrange(200) for doc_id in range(301)]
    docs = make_documents(
        spark, [f"{doc_id:03d}" + "x" * length for doc_id, length in enumerate(lengths)]
    )
    docs = docs.selectExpr("*", "1 AS narrow", "doc_id AS wide")

    def split_at_weighted_median(ids: list[int]) -> list[list[int]]:
        sizes = [lengths[doc_id] + 19 for doc_id in ids]
        split = min(range(len(ids)), key=lambda i: abs(2 * sum(sizes[:i]) - sum(sizes)))
        return [ids[:split], ids[split:]]

    leaves = [
        leaf
        for half in split_at_weighted_median(list(range(301)))
        for leaf in split_at_weighted_median(half)
    ]
    assignments_df = assign_shards(
        docs, ["narrow", "wide"], target_bytes=(sum(lengths) + 19 * 301) // 4 + 1
    )
    assert select_sorted(assignments_df, "doc_id", "shard") == [
        (doc_id, shard) for shard, leaf in enumerate(leaves) for doc_id in leaf
    ]


def test_kd_tree_matches_reference_in_three_dimensions(spark):
    rng, max_coord = random.Random(0), 2**16 - 1
    axes = [
        rng.sample([0, max_coord, *rng.sample(range(1, max_coord), 238)], 240)
        for _ in range(3)
    ]
    texts = [f"{doc_id:03d}" + "x" * rng.randrange(200) for doc_id in range(240)]

    def build_leaves(
        ids: list[int], num_leaves: int, candidate_axes: list[list[int]] = axes
    ) -> list[list[int]]:
        if num_leaves == 1:
            return [ids]
        ids = sorted(
            ids,
            key=max(
                candidate_axes, key=lambda axis: np.ptp(np.take(axis, ids))
            ).__getitem__,
        )
        cumulative_sizes = np.cumsum([len(texts[doc_id]) + 16 for doc_id in ids])
        split = (
            1 + np.abs(cumulative_sizes - (cumulative_sizes[-1] // 2 + 0.1)).argmin()
        )
        return build_leaves(ids[:split], num_leaves // 2) + build_leaves(
            ids[split:], num_leaves // 2
        )

    # Numeric columns are asinh-transformed, so these values map to just above the integer coordinates in `axes`.
    columns = (
        [
            math.sinh(min(coord + 0.5 * (coord > 0), max_coord) / max_coord)
            for coord in axis
        ]
        for axis in axes
    )
    docs = spark.createDataFrame(
        zip(range(240), texts, *columns, strict=True), ["doc_id", "text", "x", "y", "z"]
    )
    assignments = select_sorted(
        assign_shards(docs, ["x", "y", "z"], shard_count=8), "doc_id", "shard"
    )
    # All dimensions have the same range at the root, so any of them is a valid first split.
    valid_trees = [
        list(map(sorted, build_leaves(list(range(240)), 8, [axis]))) for axis in axes
    ]
    assert [
        [doc_id for doc_id, shard in assignments if shard == leaf] for leaf in range(8)
    ] in valid_trees


def test_writes_balanced_shards_with_skew_nulls_and_duplicates(spark, out_dir):
    texts = ["the same text"] * 6000 + EDGE_CASE_TEXTS[:6] * 2
    docs = make_documents(
        spark,
        texts,
        [1, *range(1, 6010), None, 1],
        source=["other"] + ["hot"] * 6005 + [None] * 6,
    )
    docs = with_conflicting_columns(docs, "size", "point", "shard", "key").selectExpr(
        "*", "IF(doc_id > 9, NULL, double('nan')) AS x"
    )
    assignments_df = write_shards(docs, ["source", "x"], out_dir, shard_count=3)
    assert len(assert_balanced_and_contiguous(assignments_df, 3)) == len(texts)
    written_df = spark.read.parquet(out_dir)
    assert select_sorted(
        written_df, "doc_id", "text", "source", "size"
    ) == select_sorted(docs, "doc_id", "text", "source", "size")
    assert select_sorted(written_df, "doc_id", "shard", "slot") == select_sorted(
        assignments_df, "doc_id", "shard", "slot"
    )


def test_oversized_document_is_assigned_to_a_shard(spark):
    [(shard, slot)] = select_sorted(
        assign_shards(make_documents(spark, ["x" * 10**6]), ["text"], shard_count=2),
        "shard",
        "slot",
    )
    assert shard in (0, 1) and slot == 0


def test_handles_empty_input_and_rejects_too_many_shards(spark):
    assert assign_shards(make_documents(spark, []), ["text"], shard_count=2).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(make_documents(spark, []), ["text"], shard_count=MAX_SHARDS + 1)
