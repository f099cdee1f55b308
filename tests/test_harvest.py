from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cropledger.plans.crawl.chain import STAGES, CrawlPipeline, crawl_to_reconciliation
from cropledger.plans.download import harvest
from cropledger.plans.download.harvest import (
    SECTIONS,
    WORKSHEETS,
    fetch_backlog,
    harvest_reports,
)
from cropledger.scope import RunScope
from cropledger.sources.output import Output
from tests.rows import (
    COTTON_END_MARKER,
    FILES_URL,
    SITE_URL,
    make_cotton_grid,
    make_cotton_table,
    make_download,
    make_entry,
    make_figure,
    make_page,
    make_request,
    make_sheet_cells,
)
from tests.stops import SimulatedCrash, crash_before_commit
from tests.support import utc_timestamp, append_rows, month, select_sorted

REPORT = make_cotton_table() + COTTON_END_MARKER


def read_store(spark, out_dir: str) -> tuple[list, list]:
    sections_df, worksheets_df = (
        Output(spark, out_dir).stored_table(name).read()
        for name in (SECTIONS, WORKSHEETS)
    )
    return select_sorted(sections_df, "saved_path", "body"), select_sorted(
        worksheets_df, "saved_path", "sheet_pos", "cell_text"
    )


def expected_cell_rows(path: str, cells: list[dict]) -> list[tuple]:
    return sorted((path, cell["sheet_pos"], cell["cell_text"]) for cell in cells)


def test_harvest_reports_every_task_status(spark, data_dir, out_dir):
    append_rows(
        data_dir,
        "harvest_requests",
        [make_request("2019-01", "2019-10", crops=["cotton", "corn"])],
    )
    links = {
        "01": ["latest.txt"],
        "03": ["readme.txt"],
        "04": ["a2019.txt"],
        "05": ["latest.txt"],
    }
    links |= {
        "06": ["b2019.txt", "e2019.xls"],
        "07": ["c2019.xls"],
        "08": ["d2019.xls"],
        "09": ["e2019.xls"],
    }
    failed_pages = [
        make_page("2019-02", http_status=500),
        make_page("2019-02", http_status=None, fetched_at=utc_timestamp(1)),
    ]
    append_rows(
        data_dir,
        "listing_pages",
        [make_page(f"2019-{month_no}", *names) for month_no, names in links.items()]
        + failed_pages * 2,
    )
    files = [
        make_download("latest.txt", REPORT, file_id=1),
        make_download(
            "latest.txt", "error", http_status=500, fetched_at=utc_timestamp(9)
        ),
        make_download("a2019.txt", REPORT, series_id=2),
        make_download("b2019.txt", REPORT),
        make_download("b2019.txt", "cut off", file_id=2, fetched_at=utc_timestamp(1)),
        *(
            make_download(f"{letter}2019.xls", file_id=file_id)
            for letter, file_id in zip("cde", (3, 4, 5), strict=True)
        ),
    ]
    append_rows(data_dir, "report_files", files * 2)
    matching_cells = make_sheet_cells(make_cotton_grid(), 2, file_id=5)
    append_rows(
        data_dir,
        "report_cells",
        make_sheet_cells([["Other"]], file_id=4)
        + make_sheet_cells([["Other"]], file_id=5)
        + matching_cells * 2,
    )

    outcomes_df = harvest_reports(
        spark, data_dir, out_dir, crops=["cotton"], end=month("2019-09")
    )
    assert [
        row[1:]
        for row in select_sorted(outcomes_df, "report_month", "status", "file_id")
    ] == [
        ("known_missing", None),
        ("page_error", None),
        ("no_link", None),
        ("download_error", None),
        ("saved_text", 1),
        ("markers_not_found", 2),
        ("bad_workbook", 3),
        ("no_matching_sheet", 4),
        ("saved_sheets", 5),
    ]
    assert read_store(spark, out_dir) == (
        [("data/raw/cotton/cotton_2019_05.txt", make_cotton_table())],
        expected_cell_rows("data/raw/cotton/cotton_2019_09.xls", matching_cells),
    )
    assert select_sorted(
        fetch_backlog(spark, data_dir), "url", "tasks", "attempts", "last_status"
    ) == [
        (f"{FILES_URL}/a2019.txt", 2, 0, None),
        (f"{FILES_URL}/c2019.xls", 2, 1, 200),
        (f"{SITE_URL}?date=2019-02", 2, 2, None),
        (f"{SITE_URL}?date=2019-10", 2, 0, None),
    ]


def test_interrupted_refresh_leaves_saved_reports_intact_and_restart_replaces_them(
    spark, data_dir, out_dir
):
    append_rows(data_dir, "harvest_requests", [make_request("2020-01", "2020-02")])
    append_rows(
        data_dir,
        "listing_pages",
        [make_page("2020-01", "latest.txt"), make_page("2020-02", "latest.xls")],
    )
    append_rows(
        data_dir,
        "report_files",
        [make_download("latest.txt", REPORT), make_download("latest.xls", file_id=1)],
    )
    append_rows(
        data_dir,
        "report_cells",
        make_sheet_cells(make_cotton_grid(), 1, file_id=1)
        + make_sheet_cells(make_cotton_grid(), 2, file_id=1),
    )
    harvest_reports(spark, data_dir, out_dir)
    initial_texts, initial_cells = read_store(spark, out_dir)

    updated_cells = make_sheet_cells(make_cotton_grid(99), 3, file_id=2)
    append_rows(
        data_dir, "listing_pages", [make_page("2020-01", fetched_at=utc_timestamp(60))]
    )
    append_rows(
        data_dir,
        "report_files",
        [make_download("latest.xls", file_id=2, fetched_at=utc_timestamp(60))],
    )
    append_rows(data_dir, "report_cells", updated_cells)
    with crash_before_commit(f"{WORKSHEETS}/versions"), pytest.raises(SimulatedCrash):
        harvest_reports(spark, data_dir, out_dir, run_id="refresh")
    assert read_store(spark, out_dir) == (initial_texts, initial_cells)

    harvest_reports(spark, data_dir, out_dir, run_id="refresh")
    assert read_store(spark, out_dir) == (
        initial_texts,
        expected_cell_rows("data/raw/cotton/cotton_2020_02.xls", updated_cells),
    )


def test_restarted_crawl_skips_completed_stages_and_records_counts(
    spark, data_dir, out_dir
):
    append_rows(
        data_dir,
        "harvest_requests",
        [make_request("2020-05", "2020-06"), make_request(crops=[])],
    )
    append_rows(data_dir, "listing_pages", [make_page("2020-05", "latest.txt")])
    append_rows(
        data_dir,
        "report_files",
        [
            make_download(
                "latest.txt", make_cotton_table(harvested="8 9") + COTTON_END_MARKER
            )
        ],
    )
    append_rows(
        data_dir,
        "manual_rows",
        [make_entry("2018-05"), make_entry("2018-05", series_id=2)],
    )
    append_rows(
        data_dir,
        "published_figures",
        [
            make_figure("2019/20", "yield", 710),
            make_figure("2019/20", "planted_area", 12),
        ],
    )
    output = Output(spark, out_dir, "run")
    CrawlPipeline(data_dir, output).run(last_stage="saves")

    append_rows(
        data_dir,
        "report_files",
        [
            make_download(
                "latest.txt", "would spoil the save", fetched_at=utc_timestamp(60)
            )
        ],
    )
    annual_df = crawl_to_reconciliation(spark, data_dir, out_dir, run_id="run")
    assert select_sorted(annual_df, "season", "yield", "matches", "mismatches") == [
        ("2017/18", 2.0, 0, 0),
        ("2018/19", None, 0, 0),
        ("2019/20", 710.0, 1, 1),
    ]
    counts = [output.stage_counts(stage) for stage in STAGES]
    assert [(stage["rows"], stage["rejects"]) for stage in counts] == [
        (2, 1),
        (2, 1),
        (25, 1),
        (3, 1),
        (2, 1),
    ]


@pytest.mark.parametrize(
    "scope",
    [
        {"crops": []},
        {"crops": ["rye"]},
        {"start": month("2020-02"), "end": month("2020-01")},
    ],
)
def test_rejects_invalid_scope(scope):
    with pytest.raises(ValueError):
        RunScope(**scope)


def test_months_per_partition_decreases_as_series_count_grows():
    assert [
        harvest.get_months_per_partition(series_count)
        for series_count in (0, 2000, 5000, 10_000, 10**9)
    ] == [12, 12, 6, 3, 1]


@pytest.mark.parametrize(
    ("saves_per_partition", "rewritten"), [(3, 1), (9, 3), (36, 4)]
)
def test_monthly_run_rewrites_only_affected_partition(
    spark, data_dir, out_dir, monkeypatch, saves_per_partition, rewritten
):
    months = ["2019-12", "2020-01", "2020-02", "2020-03", "2020-04"]
    append_rows(data_dir, "harvest_requests", [make_request(months[0], months[-1])])
    append_rows(
        data_dir,
        "listing_pages",
        [make_page(year_month, "latest.txt") for year_month in months],
    )
    append_rows(
        data_dir, "report_files", [make_download("latest.txt", REPORT, file_id=1)]
    )
    with monkeypatch.context() as first_run_patch:
        first_run_patch.setattr(harvest, "SAVES_PER_PARTITION", saves_per_partition)
        harvest_reports(spark, data_dir, out_dir)
    existing_files = set(Path(out_dir, SECTIONS).rglob("*.parquet"))

    append_rows(
        data_dir,
        "report_files",
        [make_download("latest.txt", REPORT, file_id=2, fetched_at=utc_timestamp(1))],
    )
    harvest_reports(
        spark, data_dir, out_dir, start=month("2020-02"), end=month("2020-02")
    )
    new_files = set(Path(out_dir, SECTIONS).rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == rewritten
    sections_df = Output(spark, out_dir).stored_table(SECTIONS).read()
    assert select_sorted(sections_df, "report_month", "file_id") == list(
        zip(map(month, months), [1, 1, 2, 1, 1], strict=True)
    )
