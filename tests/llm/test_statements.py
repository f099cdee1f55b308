"""Tests that the corpus queries match their reference SQL statements on the sample tables."""

import duckdb
import pytest

from cropledger.llm import queries
from cropledger.llm.tables import SCHEMAS, read_corpus_table
from cropledger.statements import build_statement
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.similar_documents,
        queries.quality_verdicts,
        queries.repeated_passages,
        queries.benchmark_overlaps,
        queries.collocations,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
    assert_same_rows(
        query(spark, sample_dir),
        connection.sql(build_statement(query.__name__)).to_arrow_table(),
    )


def test_rejects_table_with_missing_columns(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "benchmark.parquet"))
    with pytest.raises(ValueError, match="item_id"):
        read_corpus_table(spark, str(tmp_path), "benchmark")
