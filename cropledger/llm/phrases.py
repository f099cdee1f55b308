"""Mine phrase collocations level by level from occurrence relations.

The algorithm is SETM; see Houtsma and Swami, "Set-Oriented Mining for Association Rules in Relational
Databases" (1995). A (piece, position, phrase) relation is stored in sorted order. Each level
merge-joins it with itself on piece and adjacent position, counts each phrase, and semi-joins the
occurrences with the frequent phrases. The result is stored as the next level's relation.

The relation is split into single-language parts of several megabytes of text and bucketed by part, so
occurrences are never shuffled. Only each part's distinct phrases are shuffled, to the shard that sums
their counts. The shard returns a bitmask with one bit per phrase, so its output size does not grow as a
larger corpus makes more phrases frequent. Even the most common phrase costs only one entry per part.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cropledger.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    slice_by_size,
    unpack,
)
from cropledger.llm.frames import TEXT_BATCH_BYTES, limit_arrow_batch_size
from cropledger.llm.occurrences import (
    PACKED_SCHEMA,
    Occurrences,
    decode_phrase_lists,
    encode_phrase_lists,
)
from cropledger.llm.words import Words, byte_class
from cropledger.operators.joins import join_aggregate
from cropledger.operators.ranking import get_top_n_per_key
from cropledger.session import generate_temp_path, materialize
from cropledger.sources.buckets import BucketSpec, choose_bucket_spec

# Each part writes to every shard. To keep many phrases in each shuffle record, the part size grows with the
# square root of the corpus size, within these bounds. A task needs about thirty times the part size in memory.
PART_BYTES = (4 * 1024**2, 64 * 1024**2)

_PARTS_PER_BUCKET, _PARTS_PER_SHARD = 4, 2
_RELATION_SCHEMA = f"part bigint, lang string, {PACKED_SCHEMA}"
_PARTIAL_COUNTS_SCHEMA = (
    "lang string, shard bigint, part bigint, phrases string, counts binary"
)
# ``marks`` is a bitmask of the frequent phrases in one ``part``'s partial counts. A row with a null ``part``
# instead lists all frequent phrases of the shard.
_FREQUENT_SCHEMA = "lang string, shard bigint, part bigint, marks binary, phrases string, totals array<bigint>"
# Rows can be several megabytes, so have Parquet check the page size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_NOT_NEWLINE = byte_class(rb"[^\n]")


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    absorbed_percent: int = 50,
    per_language: int = 2000,
) -> DataFrame:
    """Return the top collocations for each language.

    Chains :func:`count_phrases`, :func:`score_collocations` and :func:`top_phrases_per_language`.
    """
    scored_df = score_collocations(
        count_phrases(docs, max_words, min_count), absorbed_percent
    )
    return top_phrases_per_language(materialize(scored_df), per_language)


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    part_bytes: int | None = None,
) -> DataFrame:
    """Count every ``phrase`` of up to ``max_words`` words that occurs at least ``min_count`` times in its ``lang``.

    The full ``text`` is split into pieces at ``.,;:!?`` and line breaks, then into words at spaces and
    tabs, with A-Z lowercased. Phrases never cross a piece boundary, and their words are joined by single spaces.
    ``count`` is exact and includes overlapping occurrences; ``n`` is the language's total word count.

    Null ``lang`` becomes ``und``, and null text is treated as empty. A very long text gets its own part.
    Duplicate rows are each counted, other columns are ignored, and empty input gives empty output.
    """
    if min(max_words, min_count) < 1:
        raise ValueError("max_words and min_count must be at least 1")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts_df = docs.selectExpr("coalesce(string(lang), 'und') AS lang", "text").where(
        "text <> ''"
    )
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    part_bytes = part_bytes or int(np.clip(10 * math.sqrt(total_bytes), *PART_BYTES))
    buckets = choose_bucket_spec(
        spark, "part", total_bytes, _PARTS_PER_BUCKET * part_bytes
    )
    num_shards = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // (_PARTS_PER_SHARD * part_bytes),
    )

    relation = words_df = _persist(
        texts_df.mapInArrow(
            partial(_build_word_relation, part_bytes), _RELATION_SCHEMA
        ),
        buckets,
    )
    level_dfs = []
    for length in range(1, max_words + 1):
        frequent_df = materialize(
            _count_frequent_phrases(relation, length, num_shards, min_count)
        )
        level_dfs.append(frequent_df.where("part IS NULL"))
        if length == max_words or frequent_df.isEmpty():
            break
        relation = _persist(
            _semi_join(
                relation, length, num_shards, frequent_df.where("part IS NOT NULL")
            ),
            buckets,
        )

    counts = reduce(DataFrame.unionByName, level_dfs).selectExpr(
        "lang", r"inline(arrays_zip(split(phrases, '\n'), totals)) AS (phrase, count)"
    )
    return counts.join(
        materialize(words_df.groupBy("lang").agg(F.sum("occurrences").alias("n"))),
        "lang",
    )


def score_collocations(counts: DataFrame, absorbed_percent: int = 50) -> DataFrame:
    """Score each multi-word phrase from :func:`count_phrases` by its lowest-scoring split.

    If a phrase occurs ``a`` times and the two sides of a split ``l`` and ``r`` times, the split's ``score`` is
    ``a * a / (l * r)`` in millionths, computed exactly and rounded down. Ties go to the first split. A phrase
    is excluded if a longer phrase containing it accounts for at least ``absorbed_percent`` of its occurrences.
    """
    phrases_df = counts.where("contains(phrase, ' ')").selectExpr(
        "*", "size(split(phrase, ' ')) AS length"
    )
    # A phrase is never more frequent than its subphrases, so only phrases one word longer need checking.
    subphrases = expr(
        "array(substring_index(phrase, ' ', length - 1), substring_index(phrase, ' ', 1 - length))"
    )
    subphrases_df = phrases_df.where("length > 2").withColumn(
        "phrase", explode(subphrases)
    )
    superphrase_counts_df = subphrases_df.groupBy("lang", "phrase").agg(
        F.max("count").alias("in_longer")
    )
    splits_df = (
        phrases_df.join(superphrase_counts_df, ["lang", "phrase"], "left")
        .where(f"in_longer IS NULL OR 100 * in_longer < {absorbed_percent:d} * count")
        .selectExpr(
            "lang",
            "phrase",
            "count AS a",
            "n",
            "length",
            "explode(sequence(1, length - 1)) AS cut",
        )
    )
    for count_col, index_expr in (("l", "cut"), ("r", "cut - length")):
        side_counts_df = counts.selectExpr(
            "lang", "phrase AS side", f"count AS {count_col}"
        )
        with_side_df = splits_df.withColumn(
            "side", expr(f"substring_index(phrase, ' ', {index_expr})")
        )
        splits_df = join_aggregate(with_side_df, side_counts_df, ["lang", "side"]).drop(
            "side"
        )
    score_expr = "1000000 * CAST(a AS decimal(19)) * a div (CAST(l AS decimal(19)) * r)"
    min_split_df = splits_df.groupBy("lang", "phrase", "a", "n").agg(
        expr(f"min(struct({score_expr} AS score, cut, l, r)) AS at")
    )
    return min_split_df.select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")


def top_phrases_per_language(scored_df: DataFrame, per_language: int) -> DataFrame:
    """Return each language's top phrases by ``score`` and ``a`` descending, then by byte order. ``rank`` starts at 1.

    ``scored_df`` should be materialized. Ranking uses a salted key first, so only the top rows of each
    salt bucket reach the single task that ranks a language.
    """
    order_by = "score DESC, a DESC, phrase"
    num_salts = 1 + math.isqrt(scored_df.count() // max(per_language, 1))
    candidates_df = get_top_n_per_key(
        scored_df,
        ["lang", f"pmod(xxhash64(phrase), {num_salts})"],
        order_by,
        per_language,
    )
    ranked_df = get_top_n_per_key(candidates_df, ["lang"], order_by, per_language)
    return ranked_df.selectExpr(
        "lang", "bigint(rank_no) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _persist(relation: DataFrame, buckets: BucketSpec) -> DataFrame:
    """Write a relation to shared storage and read it back, so that retried tasks see the same parts."""
    path = generate_temp_path(relation.sparkSession)
    buckets.write(relation.where("occurrences > 0"), path, **_LARGE_ROW_WRITE_OPTIONS)
    return buckets.read(relation.sparkSession, path, relation.schema)


def _build_word_relation(
    part_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    part_ids = count(TaskContext.get().partitionId() << 32)
    for texts in _rebatch_by_size(batches, part_bytes):
        for lang in texts["lang"].unique():
            words = Occurrences.of_words(
                texts["text"].filter(pc.equal(texts["lang"], lang))
            )
            yield pa.record_batch(
                {"part": [next(part_ids)], "lang": pa.repeat(lang, 1), **words.packed()}
            )


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], part_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables of about ``part_bytes``, regardless of Spark's batch size."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for row_slice in slice_by_size(sizes, min(part_bytes, TEXT_BATCH_BYTES)):
            buffer.append(batch[row_slice])
            buffered_bytes += int(sizes[row_slice].sum())
            if buffered_bytes >= part_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _generate_candidates(part: pa.Table | pa.RecordBatch, length: int) -> Occurrences:
    """Return a part's occurrences of ``length``-word phrases. Recomputing the merge join is faster than storing it."""
    occurrences = Occurrences.unpacked(part)
    return occurrences.extended() if length > 1 else occurrences


def _partition_phrases(
    phrases: pa.StringArray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition ``phrases``, returning the indices that sort them by shard and the phrase count per shard."""
    shard_ids = (Words(phrases, _NOT_NEWLINE).hashes() % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    return np.argsort(shard_ids, kind="stable"), np.bincount(shard_ids)


def _count_frequent_phrases(
    relation: DataFrame, length: int, num_shards: int, min_count: int
) -> DataFrame:
    """Count candidates per part, sum the counts per shard, and return the frequent phrases as ``_FREQUENT_SCHEMA``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_FREQUENT_SCHEMA))

    def count_per_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            candidates = _generate_candidates(part, length)
            order, shard_sizes = _partition_phrases(candidates.phrases, num_shards)
            shard_ids = np.flatnonzero(shard_sizes)
            offsets = lengths_to_offsets(shard_sizes[shard_sizes > 0])
            yield pa.record_batch(
                {
                    "lang": pa.repeat(part["lang"][0], len(shard_ids)),
                    "shard": shard_ids,
                    "part": pa.repeat(part["part"][0], len(shard_ids)),
                    "phrases": encode_phrase_lists(
                        candidates.phrases.take(order), offsets
                    ),
                    "counts": pack(candidates.counts()[order].astype("<i4"), offsets),
                }
            )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        phrases = decode_phrase_lists(partial_counts["phrases"]).flatten()
        encoded, (counts, offsets) = phrases.dictionary_encode(), unpack(
            partial_counts["counts"], "<i4"
        )
        totals = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(totals, encoded.indices.to_numpy(), counts.astype(np.int64))
        is_frequent = totals >= min_count
        frequent_ids = np.flatnonzero(is_frequent)
        masks = np.split(is_frequent[encoded.indices.to_numpy()], offsets[1:-1])
        columns = [
            pa.repeat(partial_counts["lang"][0], len(partial_counts) + 1),
            pa.repeat(partial_counts["shard"][0], len(partial_counts) + 1),
            [*partial_counts["part"].to_pylist(), None],
            [*(np.packbits(mask).tobytes() for mask in masks), None],
            [
                *[None] * len(partial_counts),
                "\n".join(encoded.dictionary.take(frequent_ids).to_pylist()),
            ],
            [*[None] * len(partial_counts), totals[frequent_ids]],
        ]
        return pa.table(columns, schema=arrow_schema).filter(
            np.array([mask.any() for mask in (*masks, is_frequent)])
        )

    return (
        relation.mapInArrow(count_per_part, _PARTIAL_COUNTS_SCHEMA)
        .groupBy("lang", "shard")
        .applyInArrow(merge_counts, _FREQUENT_SCHEMA)
    )


def _semi_join(
    relation: DataFrame, length: int, num_shards: int, frequent_df: DataFrame
) -> DataFrame:
    """Keep the candidate occurrences of frequent phrases. Only the bitmasks are shuffled, to their parts' buckets."""

    def filter_frequent(part: pa.Table, shard_masks: pa.Table) -> pa.Table:
        candidates = _generate_candidates(part, length)
        (order, shard_sizes), (masks, offsets) = _partition_phrases(
            candidates.phrases, num_shards
        ), unpack(shard_masks["marks"], np.uint8)
        phrase_positions = concat_ranges(
            lengths_to_offsets(shard_sizes)[shard_masks["shard"].to_numpy()],
            8 * np.diff(offsets),
        )
        filtered = candidates.among(
            candidates.phrases.take(
                order[phrase_positions[np.unpackbits(masks).view(bool)]]
            )
        )
        return pa.table(
            {"part": part["part"], "lang": part["lang"], **filtered.packed()}
        )

    cogrouped = relation.groupBy("part").cogroup(
        frequent_df.select("part", "shard", "marks").groupBy("part")
    )
    return cogrouped.applyInArrow(filter_frequent, _RELATION_SCHEMA)
