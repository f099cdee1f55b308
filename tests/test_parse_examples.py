"""Tests for the parse jobs and their audits, using small examples with hand-calculated results."""

import pytest

from cropledger.domain import VINTAGES
from cropledger.plans.parse import audits, folders, measures
from cropledger.streaming.reports import stream_text_values
from tests.rows import (
    COTTON_TITLE,
    make_cotton_grid,
    make_cotton_table,
    make_entry,
    save,
    make_sheet_cells,
)
from tests.support import utc_timestamp, append_rows, month, select_sorted


def append_workbooks(data_dir: str, grids: dict[str, list[list]]) -> None:
    saved_files = [save(f"{name}.xls") for name in grids]
    append_rows(data_dir, "saved_files", saved_files)
    for saved_file, grid in zip(saved_files, grids.values(), strict=True):
        append_rows(
            data_dir,
            "saved_cells",
            make_sheet_cells(grid, save_id=saved_file["save_id"]),
        )


@pytest.fixture
def folder(data_dir) -> str:
    """Seed reports where both formats parse in January, only the workbook in February, and nothing in March."""
    january_text = make_cotton_table(
        planted="na 11 13", harvested="8 9.5 10 11", per_acre="1,012 1 1 1"
    )
    append_rows(
        data_dir,
        "saved_files",
        [
            save("cotton_2020_01.txt", january_text),
            save("cotton_2020_02.txt", "garbled"),
        ],
    )
    january_grid = [
        ["header"],
        ["Planted", "NA", 11, 12, None],
        *make_cotton_grid()[3:],
    ]
    grids = {
        "cotton_2020_01": january_grid,
        "cotton_2020_02": make_cotton_grid(),
        "cotton_2020_03": [],
        "corn_2020_01": make_cotton_grid(),
    }
    append_workbooks(data_dir, grids)
    return data_dir


def test_emits_one_row_per_origin_with_a_parsed_measure(spark, folder):
    append_rows(
        folder,
        "manual_rows",
        [make_entry("2020-01", yields=(1,)), make_entry("2020-03", None, None, None)],
    )
    parsed_df = measures.parsed_rows(spark, folder)
    actual = select_sorted(
        parsed_df,
        "report_month",
        "origin",
        "measures_ok",
        "year_minus_1_harvested_area",
        "year_minus_1_yield",
    )
    assert actual == [
        (month("2020-01"), "manual", 2, 2, None),
        (month("2020-01"), "txt", 2, 9.5, None),
        (month("2020-01"), "xls", 3, 9, 710),
        (month("2020-02"), "xls", 3, 9, 710),
    ]


def test_parse_counts_match_only_when_all_measures_parse_in_every_file(spark, folder):
    append_rows(
        folder,
        "saved_files",
        [save("cotton_2020_01.txt", make_cotton_table(), series_id=2)],
    )
    counts = measures.parse_counts(spark, folder)
    assert select_sorted(counts, *counts.columns) == [
        (1, "corn", "xls", 1, 0, 0, 0, False),
        (1, "cotton", "txt", 2, 1, 1, 0, False),
        (1, "cotton", "xls", 3, 2, 2, 2, False),
        (2, "cotton", "txt", 1, 1, 1, 1, True),
    ]


def test_reports_reason_for_each_excluded_workbook(spark, folder):
    assert select_sorted(
        measures.lost_workbook_rows(spark, folder), "crop", "report_month", "reason"
    ) == [
        ("corn", month("2020-01"), "no_rules"),
        ("cotton", month("2020-01"), "text_preferred"),
        ("cotton", month("2020-03"), "rejected"),
    ]


def test_text_and_workbook_are_compared_where_both_parsed(spark, folder):
    agreement = measures.text_workbook_agreement(spark, folder)
    actual = {
        row[:2]: row[2]
        for row in select_sorted(agreement, "measure_name", "vintage", "verdict")
    }
    assert len(actual) == 8
    assert [actual["planted_area", vintage] for vintage in VINTAGES] == [
        "both_missing",
        "equal",
        "sheet_only",
        "text_only",
    ]
    assert [actual["harvested_area", vintage] for vintage in VINTAGES] == [
        "equal",
        "different",
        "equal",
        "equal",
    ]


def test_lists_first_and_last_files_and_missing_text_months(spark, data_dir):
    months = [
        f"{year}_{month_no:02d}" for year in (2018, 2019) for month_no in range(1, 13)
    ]
    text_files = [
        save(f"corn_{year_month}.txt")
        for year_month in months
        if year_month not in ("2018_06", "2019_01")
    ]
    append_rows(
        data_dir,
        "saved_files",
        [*text_files, save("corn_2018_06.xls"), save("corn_2020_06.xls")],
    )
    assert select_sorted(
        folders.first_last_files(spark, data_dir), "kind", "file_no", "file_count"
    ) == [
        *(("txt", file_no, 22) for file_no in range(1, 23) if file_no not in (11, 12)),
        *(("xls", file_no, 2) for file_no in (1, 2)),
    ]
    assert select_sorted(
        folders.missing_text_months(spark, data_dir),
        "report_month",
        "has_workbook",
        "known_missing",
    ) == [
        (month("2018-06"), True, False),
        (month("2019-01"), False, True),
    ]


def test_compaction_drops_empty_rows_and_columns_and_layout_runs_track_width(
    spark, data_dir
):
    grid = [
        ["header"],
        [None, "a", "", None, " "],
        [],
        [None, None, "BULLETIN", "x"],
        [COTTON_TITLE],
        [None] * 4 + ["b"],
    ]
    append_workbooks(
        data_dir,
        {
            "cotton_2020_01": grid,
            "cotton_2020_03": grid,
            "cotton_2020_04": [],
            "cotton_2020_05": grid,
        },
    )
    cells = measures.compact_sheets(spark, data_dir).filter("month(report_month) = 1")
    assert select_sorted(cells, "row_rank", "col_rank", "cell_text", "width") == [
        (1, 1, "a", 2),
        (1, 2, " ", 2),
        (2, 2, "b", 2),
    ]
    runs = audits.sheet_layout_runs(spark, data_dir)
    assert select_sorted(
        runs, "first_month", "last_month", "width", "previous_width", "files"
    ) == [
        (month("2020-01"), month("2020-03"), 2, None, 2),
        (month("2020-04"), month("2020-04"), 0, 2, 1),
        (month("2020-05"), month("2020-05"), 2, 0, 1),
    ]


def test_rule_without_width_requires_at_least_five_columns(spark, data_dir):
    rule = {
        "rule_id": 99,
        "crop": "corn",
        "kind": "xls",
        "measure_name": "yield",
        "valid_from": month("2000-01"),
    }
    append_rows(
        data_dir,
        "label_rules",
        [rule | {"match_kind": "equals", "label_text": "yield", "strip_words": []}],
    )
    append_workbooks(
        data_dir,
        {
            f"corn_2020_0{width}": [[], ["Yield", *range(1, width)]]
            for width in (4, 5, 6)
        },
    )
    values_df = measures.sheet_measure_values(spark, data_dir)
    assert select_sorted(values_df, "status", "year_minus_2") == [
        ("bad_layout", None),
        ("ok", 1),
        ("ok", 2),
    ]


def test_detects_duplicate_sections_by_body_and_header(spark, data_dir):
    body = "\r\nbulletin - 596 - 17 January 2020\r\ntable"
    bodies = [body, f"{body} ", body, f"\n\n{body}", "", ""]
    append_rows(
        data_dir,
        "saved_files",
        [save(f"corn_2020_0{n}.txt", text) for n, text in enumerate(bodies, start=1)],
    )
    duplicates = audits.reused_sections(spark, data_dir)
    assert select_sorted(duplicates, "report_month", "first_month", "copies") == [
        (month("2020-03"), month("2020-01"), 2)
    ]
    checks = select_sorted(
        audits.section_header_check(spark, data_dir),
        "report_month",
        "issue_no",
        "verdict",
    )
    assert [row[1:] for row in checks] == [
        (596, "ok"),
        *[(596, "wrong_month")] * 2,
        *[(None, "no_header")] * 3,
    ]


def test_table_rows_require_three_or_four_trailing_values_and_populate_label_history(
    spark, data_dir
):
    body = "Closing\tStocks: 1 NA* -3e1\n\nTwo 1 2\nFive 1 2 3 4 5\n1 2 3 4\rclosing stocks 1 2 3 4"
    other_series_files = [
        save(f"corn_2020_0{n}.txt", "closing stocks 5 5 5", series_id=2) for n in (1, 7)
    ]
    append_rows(
        data_dir, "saved_files", [save("corn_2020_01.txt", body), *other_series_files]
    )
    table_df = audits.section_table_rows(spark, data_dir).filter("series_id = 1")
    assert select_sorted(table_df, "line_no", "row_label", *VINTAGES) == [
        (1, "closing stocks", 1, None, None, -30),
        (6, "closing stocks", 1, 2, 3, 4),
    ]
    history = audits.label_history(spark, data_dir)
    assert select_sorted(history, *history.columns) == [
        ("corn", "closing stocks", month("2020-01"), month("2020-07"), 3, 2, 2)
    ]


def test_newer_file_version_overwrites_streamed_values_even_if_parsing_fails(
    spark, data_dir, out_dir
):
    append_rows(
        data_dir,
        "saved_files",
        [save(f"cotton_2020_0{n}.txt", make_cotton_table(), save_id=n) for n in (1, 2)],
    )
    stream_text_values(spark, data_dir, out_dir)
    second_batch = [
        save("cotton_2020_01.txt", "x", save_id=3),
        save("cotton_2020_02.txt", "x", save_id=4, saved_at=utc_timestamp(-1)),
    ]
    append_rows(data_dir, "saved_files", second_batch)
    yields = stream_text_values(spark, data_dir, out_dir).filter(
        "measure_name = 'yield'"
    )
    assert select_sorted(yields, "save_id", "status", "year_minus_2") == [
        (2, "ok", 700),
        (3, "label_missing", None),
    ]
