"""Join helpers that mitigate key skew and avoid shuffling wide tables."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from cropledger.functions import evaluate_once

# With a few numeric columns per row, this is a hash table of some tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

# Number of 64-bit words per Bloom filter block. Each id sets one bit per word.
_WORDS_PER_BLOCK = 8
# The false positive rate is about 0.1% at the usual load; at the maximum load, most non-matching ids pass.
_USUAL_IDS_PER_BLOCK = 32
_MOST_IDS_PER_BLOCK = 200


def join_aggregate(
    df: DataFrame, aggregated_df: DataFrame, join_key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a DataFrame aggregated by ``join_key``, allowing Spark's skew join optimization to apply.

    Spark splits a skewed join only if both sides come directly from a shuffle. ``aggregated_df`` is
    already partitioned by the join key and would not be reshuffled, so the key is wrapped to hide
    that partitioning from the optimizer. This costs one extra shuffle of the small side.
    """
    return df.join(
        aggregated_df.withColumn(join_key[0], evaluate_once(col(join_key[0]))),
        list(join_key),
        how,
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``max_rows``; otherwise return it unchanged.

    Broadcasting avoids shuffling the wide side of the join. This triggers a count, so ``df``
    should be materialized rather than backed by an expensive plan.
    """
    return broadcast(df) if df.count() <= max_rows else df


def prefilter_by_ids(
    df: DataFrame, ids: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Approximately filter ``df`` to the ids in the single-column ``ids``, without shuffling ``df``.

    The id range is pushed down to the scan. Up to ``max_rows`` ids are also broadcast for a semi join;
    larger sets use a Bloom filter of at most ``max_rows`` blocks. If that filter would be saturated,
    only the range filter applies. False positives can remain, so follow this with an exact join.
    """
    (id_col,) = ids.columns
    id_count, min_id, max_id = ids.agg(
        count(id_col), F.min(id_col), F.max(id_col)
    ).first()
    in_range = df.filter(col(id_col).between(min_id, max_id))
    if id_count <= max_rows:
        return in_range.join(broadcast(ids), id_col, "left_semi")
    if id_count > _MOST_IDS_PER_BLOCK * max_rows:
        return in_range
    return bloom_semi_join(
        in_range, ids, min(math.ceil(id_count / _USUAL_IDS_PER_BLOCK), max_rows)
    )


def bloom_semi_join(df: DataFrame, ids: DataFrame, num_blocks: int) -> DataFrame:
    """Semi-join ``df`` to the single-column ``ids`` without shuffling ``df``. May return false positives.

    The ids are hashed into a blocked Bloom filter; see Putze, Sanders and Singler, "Cache-, Hash- and
    Space-Efficient Bloom Filters" (2007). The filter is built by an aggregation and broadcast as a table of
    at most ``num_blocks`` rows, regardless of the number of ids. Each row of ``df`` probes one block.
    """
    (id_col,) = ids.columns

    def compute_block_and_masks(key: Column) -> tuple[Column, list[Column]]:
        key_hash = xxhash64(key.cast(df.schema[id_col].dataType))
        shifts = (
            shiftrightunsigned(xxhash64(key_hash), 6 * i).bitwiseAND(63)
            for i in range(_WORDS_PER_BLOCK)
        )
        masks = [
            call_function("shiftleft", lit(1).cast("bigint"), shift.cast("int"))
            for shift in shifts
        ]
        return pmod(key_hash, lit(num_blocks)), masks

    block_index, masks = compute_block_and_masks(col(id_col))
    words = (bit_or(mask).alias(f"word_{i}") for i, mask in enumerate(masks))
    bloom_filter = ids.groupBy(block_index.alias("block")).agg(*words)
    bit_checks = (
        bloom_filter[f"word_{i}"].bitwiseAND(mask) != 0 for i, mask in enumerate(masks)
    )
    return df.join(
        broadcast(bloom_filter),
        [bloom_filter["block"] == block_index, *bit_checks],
        "left_semi",
    )
