"""Sharding by a k-d tree: shards of nearly equal bytes, each a compact box of metadata.

Only built-in column functions are used. The texts are read once; the tree is then grown level by
level over a narrow table, with all nodes of a level searched in the same jobs. Only the tree
itself, and a coarse histogram per node, is held outside the cluster.
"""

import math
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asinh,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    nanvl,
    row_number,
    sha2,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    unhex,
    xxhash64,
)
from pyspark.sql.types import NumericType

from cropledger.functions import nested_literal, evaluate_once
from cropledger.operators.joins import join_aggregate
from cropledger.session import materialize

ROW_OVERHEAD_BYTES = 16
# The tree becomes a constant of the plan, so its size is checked.
MAX_SHARDS = 2**17

# Along each dimension a document has one 63-bit key: its coordinate, then its text, then its id.
_COORDINATE_BITS = 16
_TEXT_BITS = 23
_ID_BITS = 24
_TIEBREAK_BITS = _TEXT_BITS + _ID_BITS
_ALL_LEFT, _ALL_RIGHT = 2**63 - 1, -1
_BINS_PER_PASS, _LEAST_BINS_PER_NODE = 2**13, 8
_LEAST_LANES, _ROWS_PER_LANE = 32, 1_000_000
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS[XXX]"


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 2**30,
    shard_count: int | None = None,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Give every row of ``docs`` a ``shard`` and a ``slot`` in it, both counted from 0 without gaps.

    Each node is cut at the weighted median of its widest dimension, until the leaves are down to
    ``target_bytes``, or to the size that gives ``shard_count`` of them. A node with an odd number
    of leaves is cut at the matching quantile instead. Numbers are measured on a logarithmic scale,
    other values by a hash, and both relative to their range in the corpus. Slots are in a shuffled
    but repeatable order.

    Equal texts share one point and lie side by side, so a cut parts at most one such group. Ties,
    as in a source that holds much of the corpus, are cut like any other range. A null text has
    no bytes, a null number counts as 0, and any other null is a value of its own. Repeated rows
    get a slot each. A shard stays empty only where single documents outweigh it.

    Returns ``doc_id``, ``text_hash``, ``size``, ``shard``, ``slot``, and the expressions ``carry``
    as the fields of ``carried``; no rows for no documents.
    """
    points = materialize(
        docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            expr(f"coalesce(octet_length(text), 0) + {ROW_OVERHEAD_BYTES}L AS size"),
            F.array(*(_to_coordinate(docs, name) for name in dimensions)).alias(
                "point"
            ),
            struct(*carry or ["doc_id"]).alias("carried"),
        )
    )
    axes = range(len(dimensions))
    row_count, total_bytes, lows, highs = points.agg(
        count("*"), F.sum("size"), *_min_max_bounds("point", axes)
    ).first()
    shard_count = shard_count or max(1, math.ceil((total_bytes or 0) / target_bytes))
    if not 1 <= shard_count <= MAX_SHARDS:
        raise ValueError(
            f"{shard_count} shards are asked for; there can be 1 to {MAX_SHARDS}"
        )

    keyed = materialize(_with_split_keys(points, lows, highs))
    levels: list[list[dict]] = []
    while 2 ** len(levels) < shard_count:
        levels.append(
            _find_level_splits(
                _assign_tree_nodes(keyed, levels), axes, len(levels), shard_count
            )
        )
    shard = expr(f"int(shiftright(node * {shard_count}L, {len(levels)}))")
    lanes = max(_LEAST_LANES, row_count // shard_count // _ROWS_PER_LANE)
    placed = _assign_slots(
        _assign_tree_nodes(keyed, levels).withColumn("shard", shard), lanes
    )
    return placed.select("doc_id", "text_hash", "size", "shard", "slot", "carried")


def write_shards(
    docs: DataFrame, dimensions: Sequence[str], folder: str, **size: int
) -> DataFrame:
    """Write every row of ``docs`` to the new ``folder``, as ``shard=N`` in slot order, and return the placement.

    ``size`` is the ``target_bytes`` or ``shard_count`` of :func:`assign_shards`. A row finds its place by a digest
    of all its columns, so only exact copies stand in for each other. Columns ``shard`` and ``slot`` are replaced.
    """
    as_text = to_json(
        struct("*"),
        dict.fromkeys(("timestampFormat", "timestampNTZFormat"), _TIMESTAMP_FORMAT),
    )
    key = unhex(sha2(as_text, 256)).alias("key")
    placement = assign_shards(docs, dimensions, carry=[key], **size)
    rows = docs.select(key, struct("*").alias("doc")).dropDuplicates(["key"])
    placed = join_aggregate(
        placement.select("carried.key", "shard", "slot"), rows, ["key"]
    )
    others = (
        col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    )
    in_order = placed.repartition("shard").sortWithinPartitions("shard", "slot")
    in_order.select(*others, "shard", "slot").write.partitionBy("shard").parquet(folder)
    return placement.drop("carried")


def _to_coordinate(docs: DataFrame, name: str) -> Column:
    if not isinstance(docs.schema[name].dataType, NumericType):
        return xxhash64(name).cast("double")
    scaled = nanvl(coalesce(asinh(name), lit(0.0)), lit(0.0))
    return greatest(least(scaled, lit(1000.0)), lit(-1000.0))


def _min_max_bounds(array: str, axes: range) -> list[Column]:
    return [
        F.array(*(bound(col(array)[axis]) for axis in axes)) for bound in (F.min, F.max)
    ]


def _with_split_keys(
    points: DataFrame, lows: Sequence[float], highs: Sequence[float]
) -> DataFrame:
    shared = points.groupBy("text_hash").agg(
        min_by("point", xxhash64("doc_id", "point")).alias("point")
    )
    by_text = shiftleft(shiftrightunsigned("text_hash", 64 - _TEXT_BITS), _ID_BITS)
    by_id = shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS)

    def key(axis: int) -> Column:
        low = lit(lows[axis] or 0.0)
        high = lit(highs[axis] or 0.0)
        place = coalesce(try_divide(col("point")[axis] - low, high - low), lit(0))
        return (
            shiftleft(floor(place * (2**_COORDINATE_BITS - 1)), _TIEBREAK_BITS)
            + by_text
            + by_id
        )

    keys = F.array(*map(key, range(len(lows))))
    return (
        join_aggregate(points.drop("point"), shared, ["text_hash"])
        .withColumn("keys", keys)
        .drop("point")
    )


def _assign_tree_nodes(keyed: DataFrame, levels: list[list[dict]]) -> DataFrame:
    """Walk each row down the tree. The children of node ``n`` are ``2n`` and ``2n + 1`` of the next level."""

    def descend(node: Column, level: Column) -> Column:
        return 2 * node + (col("keys")[level[node].axis] > level[node].cut).cast("int")

    tree = nested_literal(levels, "array<array<struct<axis: int, cut: bigint>>>")
    return keyed.withColumn("node", evaluate_once(aggregate(tree, lit(0), descend)))


def _find_level_splits(
    rows: DataFrame, axes: range, depth: int, shard_count: int
) -> list[dict]:
    """For each node at ``depth``, the ``axis`` to split and the greatest key ``cut`` that goes left."""
    splits = [{"axis": 0, "cut": _ALL_LEFT} for _ in range(2**depth)]
    searches: list[dict | None] = [None] * 2**depth
    for node, size, lows, highs in (
        rows.groupBy("node")
        .agg(F.sum("size"), *_min_max_bounds("keys", axes))
        .collect()
    ):
        first, middle, end = (
            (2 * node + child) * shard_count // 2 ** (depth + 1) for child in range(3)
        )
        if first < middle < end:
            axis = splits[node]["axis"] = max(
                axes, key=lambda axis: (highs[axis] - lows[axis]) >> _TIEBREAK_BITS
            )
            wanted = size * (middle - first) // (end - first)
            searches[node] = {
                "axis": axis,
                "low": lows[axis],
                "high": highs[axis],
                "wanted": wanted,
            }
        elif first == middle:
            splits[node]["cut"] = _ALL_RIGHT
    while any(searches):
        for node, bins in groupby(
            sorted(_compute_histograms(rows, searches).collect()),
            key=lambda row: row.node,
        ):
            wanted = searches[node]["wanted"]
            while wanted > (found := next(bins)).size:
                wanted -= found.size
            narrowed = {
                **searches[node],
                "low": found.low,
                "high": found.high,
                "wanted": wanted,
            }
            searches[node] = narrowed if found.low < found.high else None
            splits[node]["cut"] = (
                found.low if 2 * wanted >= found.size else found.low - 1
            )
    return splits


def _compute_histograms(rows: DataFrame, searches: list[dict | None]) -> DataFrame:
    """For each node that is still searched, the bytes in the bins of the key range that holds its median."""
    search = nested_literal(
        searches, "array<struct<axis: int, low: bigint, high: bigint>>"
    )[col("node")]
    bins = max(_LEAST_BINS_PER_NODE, _BINS_PER_PASS // sum(map(bool, searches)))
    return (
        rows.select(
            "node",
            "size",
            search.alias("search"),
            col("keys")[search.axis].alias("key"),
        )
        .filter("key BETWEEN search.low AND search.high")
        .groupBy(
            "node",
            expr(
                f"(key - search.low) div ((search.high - search.low) div {bins} + 1) AS bin"
            ),
        )
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("size"),
        )
    )


def _assign_slots(placed: DataFrame, lanes: int) -> DataFrame:
    """Number the rows of each shard. Its lanes are numbered apart, so no task sorts a whole shard."""
    laned = placed.selectExpr(
        "*", "xxhash64(doc_id, text_hash) AS draw", f"pmod(draw, {lanes}) AS lane"
    )
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - col(
        "count"
    )
    starts = (
        laned.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", before.alias("first_slot"))
    )
    numbered = laned.withColumn(
        "rank", row_number().over(Window.partitionBy("shard", "lane").orderBy("draw"))
    )
    return numbered.join(starts, ["shard", "lane"]).withColumn(
        "slot", expr("first_slot + rank - 1")
    )
