"""Stateful sessionization of page fetches into harvest sessions, keyed by series and split by inactivity gaps.

Each fetch starts as its own session, and sessions that overlap or fall within the gap are merged.
Each task can therefore pre-aggregate its fetches, so the state update only receives a few partial sessions.
The gap limits both those and the state to two sessions per hour, however many fetches a series has.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# A harvest session ends when the gap between consecutive page fetches of a series exceeds this.
SESSION_GAP_SECONDS = 1800

# Represent one fetch as a session. Timestamps and dates are stored as integers to avoid time zone conversion.
_SINGLE_FETCH_SESSION_EXPRS = {
    "started": "unix_micros(fetched_at)",
    "ended": "unix_micros(fetched_at)",
    "last_fetch_id": "fetch_id",
    "last_month": "unix_date(report_month)",
    "fetches": "1",
    "failures": "NOT http_status <=> 200",
}
_SESSION_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("series_id", *_SINGLE_FETCH_SESSION_EXPRS)
)
_UPDATE_SCHEMA = f"{_SESSION_SCHEMA}, superseded boolean"
_STATE_SCHEMA = ", ".join(
    f"{name} array<bigint>" for name in _SINGLE_FETCH_SESSION_EXPRS
)


def sessionize_fetches(fetches: DataFrame) -> DataFrame:
    """Return new and updated sessions from a stream of page fetches, plus those ``superseded`` by a merge.

    Fetches are deduplicated by ``fetch_id``, however late a duplicate arrives.
    """
    session_exprs = (
        f"bigint({expr}) AS {name}"
        for name, expr in _SINGLE_FETCH_SESSION_EXPRS.items()
    )
    return (
        fetches.dropDuplicates(["fetch_id"])
        .selectExpr("series_id", *session_exprs)
        .mapInPandas(lambda batches: map(unite, batches), _SESSION_SCHEMA)
        .groupBy("series_id")
        .applyInPandasWithState(
            _update_series_sessions,
            _UPDATE_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr(
            "series_id",
            "timestamp_micros(started) AS started_at",
            "timestamp_micros(ended) AS ended_at",
            "fetches",
            "failures",
            "date_from_unix_date(int(last_month)) AS stopped_month",
            "superseded",
        )
    )


def unite(sessions: pd.DataFrame) -> pd.DataFrame:
    """Merge sessions of each series that overlap or fall within the session gap. Inputs must not share a fetch."""
    sorted_sessions = sessions.sort_values(["series_id", "started"], ignore_index=True)
    prev_max_end = (
        sorted_sessions.groupby("series_id")["ended"].cummax().shift(fill_value=0)
    )
    exceeds_gap = (
        sorted_sessions["started"] - prev_max_end > SESSION_GAP_SECONDS * 1_000_000
    )
    session_ids = (exceeds_gap | ~sorted_sessions["series_id"].duplicated()).cumsum()
    aggs = dict.fromkeys(sessions.columns, "last") | {
        "started": "min",
        "fetches": "sum",
        "failures": "sum",
    }
    return (
        sorted_sessions.sort_values(["ended", "last_fetch_id"])
        .groupby(session_ids)
        .agg(aggs)
        .reset_index(drop=True)
    )


def _update_series_sessions(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    state_arrays = (
        state.get if state.exists else [[]] * len(_SINGLE_FETCH_SESSION_EXPRS)
    )
    previous = pd.DataFrame(
        dict(zip(_SINGLE_FETCH_SESSION_EXPRS, state_arrays, strict=True)), dtype="int64"
    )
    previous.insert(0, "series_id", key[0])
    current = previous
    for batch in batches:
        current = unite(pd.concat([current, batch]))
    state.update(tuple(current[name].tolist() for name in _SINGLE_FETCH_SESSION_EXPRS))
    is_changed = (
        ~pd.concat([previous, current]).duplicated().to_numpy()[len(previous) :]
    )
    is_superseded = ~previous["started"].isin(current["started"])
    yield pd.concat(
        [
            current[is_changed].assign(superseded=False),
            previous[is_superseded].assign(superseded=True),
        ]
    )
