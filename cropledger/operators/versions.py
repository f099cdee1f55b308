"""Version histories (SCD Type 2): runs of consecutive rows with the same key and state.

Finding runs requires each key's rows in order, and a plain window would sort a hot key in one task.
To handle this skew, hot keys are split into slices of consecutive rows. Runs are found within each
slice, then merged across slice boundaries using one summary row per slice.
"""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, lit, when, xxhash64

_MIN_SLICE_ROWS = 200_000
_SAMPLES_PER_SLICE = 20


def slice_hot_keys(
    df: DataFrame,
    key: Sequence[str],
    timestamp_col: str,
    row_id_col: str,
    rows_per_slice: int | None = None,
) -> Column | None:
    """Return a column with the slice ID for hot keys and null for other keys, or None if no key is hot.

    Slice boundaries come from a sample whose size is fixed by the number of shuffle partitions. They
    follow the actual distribution of ``(timestamp_col, row_id_col)``, so bursts and ties are split as
    well. The sample only affects load balancing: any boundaries produce the same history.
    """
    total_rows = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = rows_per_slice or max(
        _MIN_SLICE_ROWS, total_rows // (4 * num_partitions)
    )
    if total_rows <= rows_per_slice:
        return None

    sort_key_sql = (
        f"array(xxhash64({', '.join(key)}), unix_micros({timestamp_col}), {row_id_col})"
    )
    samples = (
        df.sample(min(1.0, _SAMPLES_PER_SLICE / rows_per_slice), seed=0)
        .selectExpr(sort_key_sql)
        .collect()
    )
    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    samples_per_key = Counter(row[0][0] for row in samples)
    hot_samples = sorted(row[0] for row in samples if samples_per_key[row[0][0]] > step)
    if not hot_samples:
        return None

    boundaries = hot_samples[step::step]
    boundaries_sql = f"from_json('{json.dumps(boundaries)}', 'array<array<bigint>>')"
    strides = ", ".join(
        str(2**power) for power in reversed(range(len(boundaries).bit_length()))
    )
    slice_id = expr(f"""
        aggregate(array({strides}), 0, (passed, stride) ->
            IF(try_element_at({boundaries_sql}, passed + stride) <= {sort_key_sql}, passed + stride, passed))
    """)
    return when(
        xxhash64(*key).isin(sorted({sample[0] for sample in hot_samples})), slice_id
    )


def collapse_versions(
    df: DataFrame,
    key: Sequence[str],
    timestamp_col: str,
    row_id_col: str,
    slice_id: Column | None,
) -> DataFrame:
    """Collapse a key's consecutive rows with equal ``state`` into one version, in ``(timestamp_col, row_id_col)`` order.

    Duplicate rows count once, and ``state`` must not be null. Besides the key, a version has its
    ``version_no``, the ``row_id_col`` of its first row, ``valid_from``, ``valid_to``, ``row_count``,
    ``state`` and ``previous_state``. ``slice_id`` comes from :func:`slice_hot_keys`.
    """
    over_slice = f"OVER (PARTITION BY {', '.join(key)}, slice ORDER BY {timestamp_col}, {row_id_col}"
    run_starts = (
        df.select(*key, timestamp_col, row_id_col, "state")
        .distinct()
        .withColumn("slice", lit(0) if slice_id is None else slice_id)
        .selectExpr(
            "*",
            f"bigint(row_number() {over_slice})) AS position",
            f"lag(state) {over_slice}) AS previous_state",
            f"count(*) {over_slice} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_position",
        )
        .filter("NOT state <=> previous_state")
        .selectExpr(
            "*",
            f"row_number() {over_slice}) AS version_no",
            f"lead(struct({timestamp_col} AS instant, position)) {over_slice}) AS next_start",
        )
    )
    if slice_id is not None:
        run_starts = _merge_runs_across_slices(run_starts, key, timestamp_col)
    return run_starts.selectExpr(
        *key,
        "int(version_no) AS version_no",
        row_id_col,
        f"{timestamp_col} AS valid_from",
        "next_start.instant AS valid_to",
        "coalesce(next_start.position, last_position + 1) - position AS row_count",
        "state",
        "previous_state",
    )


def _merge_runs_across_slices(
    run_starts: DataFrame, key: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Merge runs that span slice boundaries and renumber their starts per key instead of per slice."""
    start_sql = f"struct({timestamp_col} AS instant, position)"
    slice_summaries = (
        run_starts.filter("slice IS NOT NULL")
        .groupBy(*key, "slice")
        .agg(
            expr("max(last_position) AS row_count"),
            expr("count(*) AS start_count"),
            expr("min_by(state, position) AS first_state"),
            expr("max_by(state, position) AS last_state"),
            expr(f"max({start_sql}) FILTER (WHERE version_no = 1) AS first_start"),
            expr(f"max({start_sql}) FILTER (WHERE version_no = 2) AS second_start"),
        )
    )
    over_key = f"OVER (PARTITION BY {', '.join(key)}"
    # If a slice's first state equals the previous slice's last state, it continues that version.
    slice_offsets = (
        slice_summaries.selectExpr(
            "*",
            f"lag(last_state) {over_key} ORDER BY slice) AS state_before",
            f"sum(row_count) {over_key} ORDER BY slice) - row_count AS rows_before",
            f"sum(row_count) {over_key}) AS rows_of_key",
        )
        .withColumn("continues", expr("first_state <=> state_before"))
        .withColumn(
            "own_start", _offset_position("IF(continues, second_start, first_start)")
        )
        .selectExpr(
            *key,
            "slice",
            "state_before",
            "continues",
            "rows_before",
            "rows_of_key",
            f"sum(start_count - int(continues)) {over_key} ORDER BY slice) - start_count AS version_shift",
            f"lead(own_start) IGNORE NULLS {over_key} ORDER BY slice) AS start_after",
        )
    )
    # Safe to broadcast: there is one row per slice, and the fixed sample size bounds the number of slices.
    return (
        run_starts.join(broadcast(slice_offsets), [*key, "slice"], "left")
        .filter("continues IS NOT TRUE OR version_no > 1")
        .withColumns(
            {
                "version_no": expr("version_no + coalesce(version_shift, 0)"),
                "position": expr("position + coalesce(rows_before, 0)"),
                "last_position": expr("coalesce(rows_of_key, last_position)"),
                "previous_state": expr("coalesce(previous_state, state_before)"),
                "next_start": coalesce(_offset_position("next_start"), "start_after"),
            }
        )
    )


def _offset_position(start_sql: str) -> Column:
    return expr(start_sql).withField(
        "position", expr(f"({start_sql}).position + coalesce(rows_before, 0)")
    )
