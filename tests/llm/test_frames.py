import numpy as np

from cropledger.llm.frames import (
    BATCH_BYTES,
    BATCH_SETTING,
    limit_arrow_batch_size,
    make_text_udf,
    with_struct_fields,
)


def test_udf_receives_long_texts_untruncated_in_bounded_batches(spark):
    def measure_sizes(texts):
        return {
            "batch": np.full(len(texts), texts.get_total_buffer_size()),
            "own": [*map(len, texts.to_pylist())],
        }

    docs = (
        spark.newSession()
        .range(0, 200, 1, 1)
        .selectExpr("repeat('x', 100000 + int(id)) AS text")
    )
    rows = (
        with_struct_fields(
            docs, make_text_udf(measure_sizes, "batch bigint, own bigint")("text")
        )
        .drop("text")
        .collect()
    )
    assert [row.own for row in rows] == list(range(100_000, 100_200))
    assert max(row.batch for row in rows) < 1.1 * BATCH_BYTES


def test_preserves_existing_session_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_SETTING) == "32m"
