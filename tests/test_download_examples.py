"""Tests for the batch and streaming download jobs, using small examples with hand-computed results."""

from datetime import UTC, datetime

from cropledger.plans.crawl.chain import crawl_to_panel
from cropledger.plans.download import archive, harvest, links
from cropledger.streaming import fetches, reports
from tests.rows import (
    COTTON_END_MARKER,
    FILES_URL,
    make_cotton_grid,
    make_cotton_table,
    make_download,
    make_entry,
    make_page,
    make_request,
    make_sheet_cells,
)
from tests.support import utc_timestamp, append_rows, month, select_sorted

REPORT = make_cotton_table() + COTTON_END_MARKER
AFTER_CUTOFF = datetime(2026, 2, 15, tzinfo=UTC)


def test_refresh_classifies_files_as_added_kept_unchanged_or_replaced(
    spark, data_dir, out_dir
):
    append_rows(data_dir, "harvest_requests", [make_request("2020-01", "2020-04")])
    pre_cutoff_pages = [
        make_page(f"2020-0{month_no}", f"{name}2020.txt")
        for month_no, name in ((2, "b"), (3, "c"), (4, "d"))
    ]
    post_cutoff_pages = [
        make_page("2020-01", "a2020.txt", fetched_at=AFTER_CUTOFF),
        make_page("2020-02", fetched_at=AFTER_CUTOFF),
    ]
    append_rows(data_dir, "listing_pages", pre_cutoff_pages + post_cutoff_pages)
    files = [
        make_download(f"{name}2020.txt", REPORT, file_id=file_id)
        for file_id, name in enumerate("abcd", start=1)
    ]
    append_rows(
        data_dir,
        "report_files",
        [
            *files,
            make_download("d2020.txt", REPORT, file_id=5, fetched_at=AFTER_CUTOFF),
        ],
    )
    harvest.harvest_reports(spark, data_dir, out_dir)
    assert select_sorted(
        harvest.harvest_refresh(spark, data_dir, out_dir),
        "saved_path",
        "file_id",
        "change_kind",
    ) == [
        ("data/raw/cotton/cotton_2020_01.txt", 1, "added"),
        ("data/raw/cotton/cotton_2020_02.txt", 2, "kept"),
        ("data/raw/cotton/cotton_2020_03.txt", 3, "unchanged"),
        ("data/raw/cotton/cotton_2020_04.txt", 5, "replaced"),
    ]


def test_status_tally_computes_task_counts_and_shares_per_year(spark, data_dir):
    append_rows(
        data_dir,
        "harvest_requests",
        [
            make_request("2018-12", "2019-02"),
            make_request("2019-01", "2019-02", series_id=2),
        ],
    )
    append_rows(data_dir, "listing_pages", [make_page("2019-02", "latest.txt")])
    append_rows(
        data_dir,
        "report_files",
        [make_download("latest.txt", REPORT, report_month=month("1999-09"))],
    )
    status_counts_df = harvest.harvest_status_tally(spark, data_dir)
    assert select_sorted(
        status_counts_df, "report_year", "status", "tasks", "series_count", "task_share"
    ) == [
        (2018, "page_error", 1, 1, 1.0),
        (2019, "known_missing", 2, 2, 0.5),
        (2019, "page_error", 1, 1, 0.25),
        (2019, "saved_text", 1, 1, 0.25),
    ]


def test_workbook_link_is_selected_by_file_name_pattern(spark, data_dir):
    names = ["other.xls", "BULLETIN0120v2.XLS", "bulletin-09-09-1999.xls"]
    append_rows(
        data_dir,
        "listing_pages",
        [
            make_page(f"2020-0{count + 1}", "a.txt", *names[:count])
            for count in range(4)
        ],
    )
    choices_df = links.workbook_link_choice(spark, data_dir)
    assert [
        row[1:]
        for row in select_sorted(choices_df, "report_month", "reason", "link_no")
    ] == [
        ("no_links", None),
        ("first", 1),
        ("short", 2),
        ("long", 3),
    ]


def test_versions_and_alias_groups_are_derived_from_url_content(spark, data_dir):
    responses = [
        ("b", "one"),
        ("b", "one"),
        ("b", None),
        ("b", "One"),
        ("b", "one"),
        ("c", "One"),
        ("a", "one"),
        ("d", ""),
    ]
    files = [
        make_download(f"{name}.txt", body, file_id=n, fetched_at=utc_timestamp(n))
        for n, (name, body) in enumerate(responses)
    ]
    append_rows(
        data_dir,
        "report_files",
        [*files, files[0], make_download("e.txt", "one", series_id=2)],
    )
    versions_df = archive.report_versions(spark, data_dir).filter(
        "endswith(url, 'b.txt')"
    )
    assert select_sorted(
        versions_df, "version_no", "file_id", "valid_from", "valid_to", "fetches"
    ) == [
        (1, 0, utc_timestamp(0), utc_timestamp(3), 2),
        (2, 3, utc_timestamp(3), utc_timestamp(4), 1),
        (3, 4, utc_timestamp(4), None, 1),
    ]
    assert select_sorted(
        archive.report_alias_groups(spark, data_dir), "url", "group_url", "group_size"
    ) == [
        *((f"{FILES_URL}/{name}.txt", f"{FILES_URL}/a.txt", 3) for name in "abc"),
        (f"{FILES_URL}/e.txt", f"{FILES_URL}/e.txt", 1),
    ]


def test_crawl_combines_text_workbook_and_manual_rows_for_requested_series_and_crops(
    spark, data_dir
):
    append_rows(data_dir, "harvest_requests", [make_request("2020-01", "2020-04")])
    append_rows(
        data_dir,
        "listing_pages",
        [make_page("2020-01", "latest.txt"), make_page("2020-03", "latest.xls")],
    )
    append_rows(
        data_dir,
        "report_files",
        [make_download("latest.txt", REPORT), make_download("latest.xls", file_id=1)],
    )
    untitled_sheet = make_sheet_cells([["Index"], ["Planted", 1, 1, 1, 1]], file_id=1)
    append_rows(
        data_dir,
        "report_cells",
        untitled_sheet + make_sheet_cells(make_cotton_grid(77), 2, file_id=1),
    )
    append_rows(
        data_dir,
        "manual_rows",
        [
            make_entry("2019-12"),
            make_entry("2020-03"),
            make_entry("2020-01", crop="soybean"),
        ],
    )
    assert select_sorted(
        crawl_to_panel(spark, data_dir),
        "report_month",
        "origin",
        "year_minus_2_planted_area",
    ) == [
        (month("2019-12"), "manual", 1),
        (month("2020-01"), "txt", 10),
        (month("2020-02"), None, None),
        (month("2020-03"), "xls", 77),
    ]


def test_stream_emits_section_once_per_valid_text_report(spark, data_dir):
    valid_file = make_download("a.txt", f"cut\nissue\nmonth\n{REPORT}", file_id=1)
    invalid_files = [
        make_download("b.txt", make_cotton_table()),
        make_download("c.txt", REPORT, http_status=500),
    ]
    append_rows(data_dir, "report_files", [valid_file, valid_file, *invalid_files])
    assert select_sorted(
        reports.stream_crop_sections(spark, data_dir), "file_id", "crop", "section"
    ) == [(1, "cotton", f"issue\nmonth\n{make_cotton_table()}")]


def test_link_first_seen_uses_fetch_time_not_arrival_order(spark, data_dir, out_dir):
    append_rows(
        data_dir,
        "listing_pages",
        [
            make_page("2020-02", "a.txt", fetch_id=n, fetched_at=utc_timestamp(n))
            for n in (5, 9)
        ],
    )
    fetches.stream_new_links(spark, data_dir, out_dir)
    late_pages = [
        make_page("2020-01", "a.txt", fetch_id=n, fetched_at=utc_timestamp(1))
        for n in (8, 7)
    ]
    append_rows(
        data_dir,
        "listing_pages",
        [
            *late_pages,
            make_page(
                "2020-03",
                "a.txt",
                "b.txt",
                http_status=500,
                fetched_at=utc_timestamp(99),
            ),
        ],
    )
    links_df = fetches.stream_new_links(spark, data_dir, out_dir)
    assert select_sorted(links_df, *links_df.columns) == [
        (
            1,
            f"{FILES_URL}/a.txt",
            7,
            month("2020-01"),
            utc_timestamp(1),
            utc_timestamp(9),
        )
    ]


def test_fetch_health_counts_each_failure_type_by_utc_hour(spark, data_dir):
    failures = [
        make_page("2020-01", http_status=None),
        make_page("2020-01", http_status=404, html=None),
        make_page("2020-01", html=""),
    ]
    append_rows(
        data_dir,
        "listing_pages",
        [
            *failures * 2,
            *(
                make_page("2020-01", fetched_at=utc_timestamp(n))
                for n in (3599.9, 3600)
            ),
        ],
    )
    health_df = fetches.stream_fetch_health(spark, data_dir)
    assert select_sorted(health_df, *health_df.columns) == [
        (1, utc_timestamp(0), 4, 1, 1, 1, 0.75),
        (1, utc_timestamp(3600), 1, 0, 0, 0, 0.0),
    ]
