"""Validate download requests and expand them into tasks."""

from pyspark.sql import DataFrame, SparkSession

from cropledger.operators.requests import (
    expand_to_tasks,
    get_rejected_requests,
    validate_requests,
)
from cropledger.sources.output import Output
from cropledger.sources.tables import read_table


def request_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each request's month range and crop count, or its rejection reason. Writes ``refused_requests``."""
    validated = validate_requests(read_table(spark, data_dir, "harvest_requests"))
    Output(spark, out_dir).write("refused_requests", get_rejected_requests(validated))
    return validated.select(
        "request_id", "problem", "first_month", "last_month", "crop_count"
    )


def harvest_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand valid requests into one task per series, crop and month, with its listing page URL."""
    # Repartition first: one request can expand to a thousand tasks, so input size is a poor guide to the workload.
    requests = read_table(spark, data_dir, "harvest_requests")
    return expand_to_tasks(
        validate_requests(
            requests.repartition(spark.sparkContext.defaultParallelism, "request_id")
        )
    )
