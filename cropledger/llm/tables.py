"""Corpus table schemas and reader. Each table is a Parquet file or directory ``NAME.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its stored schema and check that it has the columns in ``SCHEMAS``. Extra columns are kept."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    missing_cols = {field.split()[0] for field in SCHEMAS[table_name].split(",")} - set(
        df.columns
    )
    if missing_cols:
        raise ValueError(f"{table_name} lacks the columns {sorted(missing_cols)}")
    return df
