"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 345 ...",
    "two parts İ É 🌾🌾\x00end\x1f",
    "x" * 70_000,
    "echo " * 300,
]


def random_words(seed: object, count: int, alphabet: str = "abcdefgh") -> list[str]:
    """Generate ``count`` random words. Duplicates are possible but rare."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 12))) for _ in range(count)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable | None = None,
    **columns,
) -> DataFrame:
    """Build a DataFrame with ``doc_id`` (sequential from 0 by default), ``text`` and extra string ``columns``."""
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, **string_columns})
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return df.withColumns({name: lit("clash") for name in (*names, "a.b")})
