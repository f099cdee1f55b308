"""Helpers for building small input tables and comparing job output with expected rows."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cropledger.sources.tables import SCHEMAS
from cropledger.statements import build_statement

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def month(text: str) -> date:
    """Return the first day of a month given as ``YYYY-MM``."""
    return date.fromisoformat(f"{text}-01")


def utc_timestamp(seconds: float = 0) -> datetime:
    """Return the timestamp ``seconds`` after the start of 2026 in UTC."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def arrow_schema(table: str) -> pa.Schema:
    """Return the declared schema of an input table as an Arrow schema."""
    fields = (field.split() for field in SCHEMAS[table].split(","))
    return pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])


def append_rows(
    data_dir: str, table: str, rows: Iterable[Mapping[str, Any]] | pa.Table
) -> None:
    """Append rows to an input table as one Parquet file. Omitted columns are null."""
    folder = Path(data_dir, f"{table}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows
        if isinstance(rows, pa.Table)
        else pa.Table.from_pylist(list(rows), arrow_schema(table))
    )
    pq.write_table(arrow_table, folder / f"{uuid.uuid4().hex}.parquet")


def lay_out(folder: Path, files: Mapping[str, bytes]) -> str:
    """Write each file to its relative path under ``folder`` and return the folder path."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set Spark options that the test session leaves at their defaults, unsetting them on exit."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_statement(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB and return its result."""
    return connect_duckdb(data_dir).sql(build_statement(name)).to_arrow_table()


def select_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return sorted_rows(df.select(*columns).toArrow())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=False
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted with nulls last."""
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def _sort_key(row: Sequence[Any]) -> list[tuple]:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return found == wanted
