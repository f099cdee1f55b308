"""Test helper for checking the size of Arrow batches exchanged between Spark and Python."""

from pyspark.sql import SparkSession

MAX_BATCH_BYTES = 3 * 1024**2


def session_with_batch_limit(spark: SparkSession, monkeypatch) -> SparkSession:
    """Return a new session where ``mapInArrow`` fails if an input or output batch exceeds ``MAX_BATCH_BYTES``."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > MAX_BATCH_BYTES:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def checked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: check_batch_sizes(func(check_batch_sizes(batches))),
            schema,
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)
    return spark.newSession()
