"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Any, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    isnull,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cropledger.llm.arrays import slice_by_size
from cropledger.session import BATCH_BYTES as BATCH_BYTES
from cropledger.session import BATCH_SETTING as BATCH_SETTING
from cropledger.session import limit_arrow_batch_size

# Bytes of text processed per batch, sized so that the working arrays fit in the CPU cache.
TEXT_BATCH_BYTES = 512 * 1024

# Approximate maximum bytes of text per shuffle partition, even if the session configures fewer partitions.
TASK_BYTES = 128 * 1024**2

# Classes are stored in the model, so a label column with higher cardinality is treated as an error.
MAX_CLASSES = 1000

Built = TypeVar("Built")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of ``text`` in bytes, plus 16 bytes of overhead per row."""
    return docs.agg(expr("sum(coalesce(octet_length(text), 0) + 16L)")).first()[0] or 0


def estimate_shuffle_partitions(spark: SparkSession, size: int) -> int | None:
    """Return the partition count for shuffling ``size`` bytes of text, or None if the session's setting is enough."""
    num_partitions = math.ceil(size / TASK_BYTES)
    return (
        num_partitions
        if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def make_text_udf(
    func: Callable[..., Mapping[str, Any]], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps a batch of texts to the fields of ``schema``.

    The first column holds the texts; any others are passed as extra arguments. ``func`` receives whole
    texts in batches of about ``TEXT_BATCH_BYTES``, regardless of Spark's batch size.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy() + 256
        results = (
            func(*(column[rows] for column in columns))
            for rows in slice_by_size(sizes, TEXT_BATCH_BYTES)
        )
        batches = [
            pa.record_batch(dict(result), arrow_schema).to_struct_array()
            for result in results
        ]
        return pa.chunked_array(batches, pa.struct(arrow_schema)).combine_chunks()

    # Mark as nondeterministic, or Catalyst would evaluate it once for a filter on its result and again for the projection.
    return arrow_udf(apply, return_type).asNondeterministic()


def get_or_build_on_worker(
    broadcast_var: Broadcast, build: Callable[[Any], Built]
) -> Built:
    """Apply ``build`` to the source in a ``{"source": ...}`` broadcast, caching the result while the worker holds it."""
    if "built" not in broadcast_var.value:
        broadcast_var.value["built"] = build(broadcast_var.value["source"])
    return broadcast_var.value["built"]


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand ``struct_col``, the output of a :func:`make_text_udf` UDF, into columns, replacing any with the same names."""
    limit_arrow_batch_size(rows.sparkSession)
    temp_col = "_" * (1 + max(map(len, rows.columns)))
    rows = rows.withColumn(temp_col, struct_col)
    return rows.withColumns(
        {name: col(temp_col)[name] for name in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def uniform(key: Column | str, salt: str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing ``key`` with ``salt``."""
    return shiftrightunsigned(xxhash64(lit(salt), key), 11) / float(2**53)


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    balanced: bool = False,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for a deterministic sample of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and the column named by ``label_col``; rows with a null in either are
    dropped. If ``balanced``, each class gets an equal share, or all its rows if it has fewer. Only the
    sampled IDs are broadcast, and only their texts and the named expressions in ``carry`` are shuffled.
    """
    labels = labels.select("doc_id", col(label_col).alias("label")).dropna()
    class_counts = dict(
        labels.groupBy("label").count().orderBy("label").take(MAX_CLASSES + 1)
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} different values")
    population = lit(float(sum(class_counts.values())))
    if balanced and class_counts:
        scaled_counts = [
            float(count * len(class_counts)) for count in class_counts.values()
        ]
        population = map_from_arrays(lit(list(class_counts)), lit(scaled_counts))[
            col("label")
        ]
    sample_rank = uniform("doc_id", "training sample") * population
    sampled_labels = (
        labels.where(sample_rank < max_rows)
        .orderBy(sample_rank, "label")
        .limit(max_rows)
    )
    examples = docs.select("doc_id", struct("text", *carry).alias("doc")).join(
        broadcast(sampled_labels), "doc_id"
    )
    min_doc = F.min(struct(isnull("doc.text"), "doc"))["doc"]
    sample = (
        examples.groupBy("doc_id", "label")
        .agg(min_doc.alias("doc"))
        .select("doc_id", "label", "doc.*")
    )
    return sample.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
