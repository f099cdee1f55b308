"""Tests for row count metrics collected during table writes."""

import pytest
from pyspark.sql.functions import col

from cropledger.sources.buckets import BucketSpec
from cropledger.sources.output import Output


@pytest.mark.parametrize(
    "size, expected", [(12, {"rows": 6, "late": 2}), (0, {"rows": 0, "late": 0})]
)
def test_counts_only_written_rows(spark, out_dir, size, expected):
    columns = (
        "id AS series_id",
        "IF(id % 2 = 0, 'corn', 'cotton') AS crop",
        "date'2020-01-01' AS report_month",
    )
    df = (
        spark.range(12)
        .filter(col("id") < size)
        .selectExpr(*columns)
        .repartition(3, "series_id")
        .distinct()
    )
    output = Output(spark, out_dir)
    is_late = col("series_id") >= 8
    with output.counting("plain", late=is_late) as plain_counts, output.counting(
        "bucketed", late=is_late
    ) as bucketed_counts:
        output.write_crops("plain", df, ["corn"])
        output.write_bucketed("bucketed", df, BucketSpec("series_id", 3), ["corn"])
    assert plain_counts == bucketed_counts == expected


def test_row_count_is_zero_for_unwritten_table(spark, out_dir):
    output = Output(spark, out_dir)
    with output.counting("other") as counts:
        output.write("numbers", spark.range(3))
    assert counts == {"rows": 0}
