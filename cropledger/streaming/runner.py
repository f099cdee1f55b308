"""Run a file stream until all available input has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cropledger.session import using_settings
from cropledger.sources.output import Output
from cropledger.streaming.progress import recording_progress

# State never expires, so keep it on disk: RocksDB supports point lookups and checkpoints only each batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def catch_up(
    stream: DataFrame,
    output: Output,
    name: str,
    apply_batch: Callable[[DataFrame], object],
) -> None:
    """Call ``apply_batch`` on each micro-batch of files the stream ``name`` has not yet processed, then stop."""
    run_stream_with_batch_ids(
        stream, output, name, lambda batch_df, _: apply_batch(batch_df)
    )


def run_stateful_stream(
    updates: DataFrame,
    output: Output,
    name: str,
    apply_batch: Callable[[DataFrame], object],
    state_partitions: int | None = None,
) -> None:
    """Run a stateful stream like :func:`catch_up`, but in update mode: each batch holds only the updated keys' rows.

    The first run fixes the number of state partitions at ``state_partitions`` (default: one per core).
    State store settings already configured on the session take precedence.
    """
    spark = output.spark
    settings = {
        key: spark.conf.get(key, None) or default
        for key, default in _STATE_STORE_CONFIG.items()
    }
    settings["spark.sql.shuffle.partitions"] = str(
        state_partitions or spark.sparkContext.defaultParallelism
    )
    with using_settings(spark, settings):
        run_stream_with_batch_ids(
            updates,
            output,
            name,
            lambda batch_df, _: apply_batch(batch_df),
            mode="update",
        )


def run_stream_with_batch_ids(
    stream: DataFrame,
    output: Output,
    name: str,
    apply_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Run a stream like :func:`catch_up`, also passing the batch ID. A replayed batch has the same ID and rows."""
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(apply_batch)
        .trigger(availableNow=True)
    )
    with recording_progress(output, name) as query_name:
        query = writer.start(
            queryName=query_name, checkpointLocation=output.path(f"checkpoints/{name}")
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
