"""Skew-tolerant selection of the top N rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def get_top_n_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: str,
    n: int,
    ranking: str = "row_number",
) -> DataFrame:
    """Return the top ``n`` rows per key by the SQL ordering ``order_by``, with their rank in ``rank_no``.

    Spark plans this as a window group limit on both sides of the shuffle. Each task shuffles only
    its local top rows per key, so a hot key's full set of rows never lands in one partition.
    """
    rank_no = expr(
        f"{ranking}() OVER (PARTITION BY {', '.join(key_columns)} ORDER BY {order_by})"
    )
    return df.withColumn("rank_no", rank_no).filter(f"rank_no <= {n}")


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], timestamp_column: str, id_column: str
) -> DataFrame:
    """Return the latest row per key by ``timestamp_column``, breaking ties by the highest ``id_column``."""
    return get_top_n_per_key(
        df, key_columns, f"{timestamp_column} DESC, {id_column} DESC", 1
    ).drop("rank_no")
