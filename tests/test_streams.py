import random
from functools import partial
from pathlib import Path
from unittest import mock

import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from cropledger.jobs import JOBS
from cropledger.sources.journal import Journal
from cropledger.sources.output import Output
from cropledger.sources.stored_table import StoredTable
from cropledger.streaming import fetches, ingest, reports
from cropledger.streaming.progress import read_progress
from cropledger.streaming.sessions import SESSION_GAP_SECONDS, unite
from tests.rows import (
    COTTON_END_MARKER,
    make_cotton_table,
    make_download,
    load,
    make_may_report,
    make_page,
    save,
)
from tests.stops import SimulatedCrash, crash_before_commit
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    append_rows,
    month,
    select_sorted,
    run_statement,
)

# Each stream's input tables and the last table it writes.
STREAMS = {
    "stream_crop_sections": (["report_files"], "landed_sections"),
    "stream_text_values": (["saved_files"], "current_text_values"),
    "stream_panel_upsert": (["monthly_rows"], "current_panel"),
    "stream_annual_final": (["monthly_rows"], "current_annual"),
    "stream_new_links": (["listing_pages"], "seen_links"),
    "stream_link_downloads": (["listing_pages", "report_files"], "link_matches"),
    "stream_fetch_health": (["listing_pages"], "fetch_health"),
    "stream_harvest_sessions": (["listing_pages"], "harvest_sessions"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_tolerates_out_of_order_rows_duplicates_and_crash(
    spark, samples, data_dir, out_dir, name
):
    input_tables, last_table = STREAMS[name]
    pending_rows = {}
    for table in input_tables:
        rows = pq.read_table(samples / "sf0.001" / f"{table}.parquet")
        shuffled = rows.take(random.Random(table).sample(range(len(rows)), len(rows)))
        append_rows(data_dir, table, shuffled[: len(rows) * 3 // 5])
        pending_rows[table] = shuffled[len(rows) * 2 // 5 :]
    JOBS[name](spark, data_dir, out_dir)

    for table, rows in pending_rows.items():
        append_rows(data_dir, table, rows)
    with crash_before_commit(f"{last_table}/versions"), pytest.raises(
        StreamingQueryException
    ):
        JOBS[name](spark, data_dir, out_dir)
    assert_same_rows(
        JOBS[name](spark, data_dir, out_dir),
        run_statement(name, str(samples / "sf0.001")),
    )

    existing_files = set(Path(out_dir).rglob("*.parquet"))
    JOBS[name](spark, data_dir, out_dir)
    assert set(Path(out_dir).rglob("*.parquet")) == existing_files


def test_late_fetch_merges_two_sessions(spark, data_dir, out_dir):
    append_rows(
        data_dir,
        "listing_pages",
        [
            make_page("2020-01", fetched_at=utc_timestamp(-1800)),
            make_page("2020-03", fetched_at=utc_timestamp(1800)),
        ],
    )
    append_rows(
        data_dir,
        "listing_pages",
        [make_page("2020-04", fetched_at=utc_timestamp(3600.000001))],
    )
    assert fetches.stream_harvest_sessions(spark, data_dir, out_dir).count() == 3
    append_rows(
        data_dir,
        "listing_pages",
        [make_page("2020-02", fetched_at=utc_timestamp(0), http_status=None)],
    )
    sessions_df = fetches.stream_harvest_sessions(spark, data_dir, out_dir)
    assert select_sorted(
        sessions_df, "started_at", "fetches", "failures", "stopped_month"
    ) == [
        (utc_timestamp(-1800), 3, 1, month("2020-03")),
        (utc_timestamp(3600.000001), 1, 0, month("2020-04")),
    ]


def test_late_download_matches_link_from_previous_week(spark, data_dir, out_dir):
    # Log weeks start on Thursday, as does the base year of these timestamps, so offset 0 is a week boundary.
    listing_page = make_page(
        "2020-01",
        "a.txt",
        "a.txt",
        "b.txt",
        "c.txt",
        "d.txt",
        fetched_at=utc_timestamp(-100),
    )
    append_rows(data_dir, "listing_pages", [listing_page])
    append_rows(
        data_dir,
        "report_files",
        [
            make_download("a.txt", file_id=n, fetched_at=utc_timestamp(-100))
            for n in (2, 1)
        ],
    )
    append_rows(
        data_dir,
        "report_files",
        [make_download("b.txt", fetched_at=utc_timestamp(-100.5))],
    )
    fetches.stream_link_downloads(spark, data_dir, out_dir)
    late_downloads = [
        make_download(
            "c.txt", file_id=3, fetched_at=utc_timestamp(500), http_status=404
        ),
        make_download("d.txt", fetched_at=utc_timestamp(500.5)),
    ]
    append_rows(data_dir, "report_files", late_downloads)
    matches_df = fetches.stream_link_downloads(spark, data_dir, out_dir)
    assert [
        row[1:]
        for row in select_sorted(
            matches_df, "link_url", "file_id", "http_status", "wait_seconds"
        )
    ] == [
        (1, 200, 0.0),
        (None, None, None),
        (3, 404, 600.0),
        (None, None, None),
    ]


@pytest.mark.parametrize(
    ("name", "correction", "most_rows"),
    [
        ("stream_panel_upsert", load("2020-05", loaded_at=utc_timestamp(10**7)), 1),
        ("stream_annual_final", load("2020-05", loaded_at=utc_timestamp(10**7)), 40),
        (
            "stream_text_values",
            save(
                "cotton_2020_05.txt", make_cotton_table(), saved_at=utc_timestamp(10**7)
            ),
            3,
        ),
        ("stream_new_links", make_page("2020-05", "new.txt"), 2),
        (
            "stream_harvest_sessions",
            make_page("2020-05", fetched_at=utc_timestamp(10**8)),
            3,
        ),
    ],
)
def test_incremental_update_writes_only_affected_rows(
    spark, samples, data_dir, out_dir, name, correction, most_rows
):
    [table], _ = STREAMS[name]
    history = pq.read_table(samples / "sf0.001" / f"{table}.parquet")
    append_rows(data_dir, table, history)
    JOBS[name](spark, data_dir, out_dir)
    existing_files = set(Path(out_dir).rglob("*.parquet"))
    append_rows(
        data_dir, table, [correction | {"series_id": history["series_id"][0].as_py()}]
    )
    JOBS[name](spark, data_dir, out_dir)
    new_files = set(Path(out_dir).rglob("*.parquet")) - existing_files
    assert 0 < sum(pq.read_metadata(path).num_rows for path in new_files) <= most_rows


def run_single_batch(spark, job, data_dir: str, out_dir: str, table: str) -> tuple:
    """Run a stream, asserting it reads no stored rows while processing. Return its result and last batch's progress."""
    with mock.patch.object(
        StoredTable, "read", autospec=True, side_effect=StoredTable.read
    ) as read_spy:
        result_df = job(spark, data_dir, out_dir)
    assert read_spy.call_count == 1
    return (
        result_df,
        read_progress(Output(spark, out_dir), table).orderBy("batch_id").tail(1)[0],
    )


def test_new_fetch_updates_state_only_for_its_series(spark, data_dir, out_dir):
    append_rows(
        data_dir,
        "listing_pages",
        [
            make_page("2020-01", fetched_at=utc_timestamp(seconds))
            for seconds in (-(10**7), -900, 900)
        ],
    )
    append_rows(
        data_dir,
        "listing_pages",
        [make_page("2020-01", series_id=series_id) for series_id in range(2, 50)],
    )
    fetches.stream_harvest_sessions(
        spark, data_dir, out_dir, buckets=3, state_partitions=2
    )
    append_rows(
        data_dir,
        "listing_pages",
        [make_page("2020-02", fetched_at=utc_timestamp(2700))],
    )
    sessions_df, progress = run_single_batch(
        spark, fetches.stream_harvest_sessions, data_dir, out_dir, "harvest_sessions"
    )
    assert select_sorted(
        sessions_df.where("series_id = 1"), "started_at", "fetches"
    ) == [(utc_timestamp(-(10**7)), 1), (utc_timestamp(-900), 3)]
    assert (
        progress.batch_id,
        progress.input_rows,
        progress.state_rows,
        progress.state_rows_updated,
    ) == (1, 1, 52 + 49, 2)
    assert StoredTable(spark, f"{out_dir}/harvest_sessions").partitioning.endswith(
        ", 3)"
    )


def test_late_may_report_updates_three_state_keys_and_next_season(
    spark, data_dir, out_dir
):
    history = [
        make_may_report(year, 10, 8, year, series_id=series_id)
        for year in (2018, 2020, 2021)
        for series_id in range(20)
    ]
    append_rows(data_dir, "monthly_rows", [*history, load("2022-06")])
    reports.stream_annual_final(spark, data_dir, out_dir, state_partitions=2)
    append_rows(
        data_dir,
        "monthly_rows",
        [
            make_may_report(2019, 10, 5, 2000),
            make_may_report(2019, 1, 1, 1, loaded_at=utc_timestamp(-1)),
        ],
    )
    annual_df, progress = run_single_batch(
        spark, reports.stream_annual_final, data_dir, out_dir, "current_annual"
    )
    assert select_sorted(
        annual_df.where("series_id = 1"), "season", "yield", "yield_change"
    ) == [
        ("2017/18", 2018, None),
        ("2018/19", 2000, -18),
        ("2019/20", 2020, 20),
        ("2020/21", 2021, 1),
        ("2021/22", None, None),
    ]
    assert (progress.state_rows, progress.state_rows_updated) == (20 * 6, 3)


@given(
    st.lists(st.tuples(st.integers(1, 2), st.integers(-9, 9)), min_size=1, max_size=12),
    st.integers(0, 12),
)
@settings(deadline=None, max_examples=40)
def test_sessionization_is_independent_of_partitioning(fetch_events, split_index):
    half_gap_micros = SESSION_GAP_SECONDS * 500_000
    rows = [
        (series_id, step * half_gap_micros, step * half_gap_micros, n, n, 1, n % 2)
        for n, (series_id, step) in enumerate(fetch_events)
    ]
    expected = []
    for row in sorted(rows):
        last_session = expected[-1] if expected else None
        if (
            last_session
            and last_session[0] == row[0]
            and row[1] - last_session[2] <= 2 * half_gap_micros
        ):
            last_session[2:] = *row[2:5], last_session[5] + 1, last_session[6] + row[6]
        else:
            expected.append(list(row))
    columns = [
        "series_id",
        "started",
        "ended",
        "last_fetch_id",
        "last_month",
        "fetches",
        "failures",
    ]
    fetches_pdf = pd.DataFrame(rows, columns=columns)
    assert (
        unite(
            pd.concat(
                [unite(fetches_pdf[:split_index]), unite(fetches_pdf[split_index:])]
            )
        )
        .to_numpy()
        .tolist()
        == expected
    )


def test_ingest_counts_are_readable_mid_run_and_survive_crashes_before_and_after_commit(
    spark, data_dir, out_dir
):
    run_ingest = partial(
        ingest.stream_ingest_progress, spark, data_dir, out_dir, files_per_batch=1
    )
    assert run_ingest().isEmpty()
    report = make_download("a.txt", make_cotton_table() + COTTON_END_MARKER)
    for batch in (
        [report, report],
        [make_download("b.txt", "é", http_status=None)],
        [make_download("c.xls"), report],
    ):
        append_rows(data_dir, "report_files", batch)
    with crash_before_commit("ingest_counts/000000000002"), pytest.raises(
        StreamingQueryException
    ):
        run_ingest()
    ledger = ingest.IngestLedger(Output(spark, out_dir))
    original_add = Journal.add
    visible_batch_ids = set()

    def add_then_crash(journal: Journal, number: int, entry: dict) -> None:
        original_add(journal, number, entry)
        visible_batch_ids.update(select_sorted(ledger.batches(), "batch_id"))
        raise SimulatedCrash

    with mock.patch.object(Journal, "add", add_then_crash), pytest.raises(
        StreamingQueryException
    ):
        run_ingest()
    assert visible_batch_ids == {(1,), (2,)}
    assert select_sorted(
        run_ingest().where("crop = 'cotton'"), "outcome", "deliveries", "body_bytes"
    ) == [
        ("download_error", 1, 2),
        ("not_text", 1, 0),
        ("ok", 3, 3 * len(report["body"])),
    ]
    assert (
        select_sorted(ledger.sections(), "section") == [(make_cotton_table(),)] * 3
        and ledger.rejects().count() == 12
    )
    batches = select_sorted(
        read_progress(Output(spark, out_dir), ingest.DELIVERIES_TABLE),
        "batch_id",
        "input_rows",
    )
    assert [batch_id for batch_id, _ in batches] == [0, 1, 2, 3] and sum(
        row_count for _, row_count in batches
    ) == 5
