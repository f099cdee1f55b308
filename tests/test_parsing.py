"""Parsing tests using synthetic sections and worksheets, many of them deliberately malformed."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from cropledger.domain import VINTAGES
from cropledger.jobs import JOBS
from cropledger.plans.parse import folders, measures
from cropledger.plans.parse.build import build_monthly_panel
from tests.rows import (
    COTTON_TITLE,
    make_cotton_grid,
    make_cotton_table,
    make_entry,
    save,
    make_sheet_cells,
)
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    append_rows,
    month,
    select_sorted,
    run_statement,
)

REJECTED = (None, None, None, None)


def parse_planted_by_series(values_df) -> list[tuple]:
    planted_df = values_df.filter("measure_name = 'planted_area'")
    return [
        (row[1], row[2:])
        for row in select_sorted(planted_df, "series_id", "status", *VINTAGES)
    ]


def test_file_index_requires_exact_report_names_and_keeps_latest_version(
    spark, data_dir, out_dir
):
    unrecognized_names = [
        "cotton_2020_13.txt",
        "Cotton_2020_01.txt",
        "cotton_2020_01.txt\n",
    ]
    unrecognized_names += ["my_cotton_2020_01.txt", "cotton_2100_01.xls"]
    saved_files = [
        save("cotton_2020_01.txt", save_id=9),
        save("corn/cotton_2020_01.txt", save_id=1, saved_at=utc_timestamp(1)),
    ]
    append_rows(
        data_dir,
        "saved_files",
        saved_files + [save(name) for name in unrecognized_names],
    )
    index = folders.saved_file_index(spark, data_dir, out_dir)
    assert select_sorted(index, "crop", "report_month", "save_id", "saves") == [
        ("cotton", month("2020-01"), 1, 2)
    ]
    assert spark.read.parquet(f"{out_dir}/stray_files").count() == len(
        unrecognized_names
    )


def test_parses_values_from_text_line(spark, data_dir):
    cases = {
        "1 2.5* .5 4.": ("ok", (1.0, 2.5, 0.5, 4.0)),
        "\t-1\u00a0+2e1 3": ("ok", (-1.0, 20.0, None, 3.0)),
        "NA nan na: 4": ("ok", (None, None, None, 4.0)),
        "1 2": ("bad_count", REJECTED),
        "2/ 1 2 3 4": ("bad_count", REJECTED),
        "1,012 2 3 4": ("bad_number", REJECTED),
        "1 12.5d 3": ("bad_number", REJECTED),
        "1 inf 3": ("bad_number", REJECTED),
    }
    saved_files = [
        save("cotton_2020_01.txt", make_cotton_table(line), series_id=n)
        for n, line in enumerate(cases)
    ]
    append_rows(data_dir, "saved_files", saved_files)
    assert parse_planted_by_series(
        measures.text_measure_values(spark, data_dir)
    ) == list(cases.values())


def test_rule_effective_for_month_selects_first_line_matching_label(spark, data_dir):
    body = "Million acres\r*\néacre acre_ acre2\r\n\u00a0* Yield per harv. ac*re: 1 2 3 \rYield per harv. acre 4 5 6"
    append_rows(
        data_dir,
        "saved_files",
        [save("cotton_1998_05.txt", body), save("cotton_1998_06.txt", body)],
    )
    append_rows(
        data_dir,
        "saved_files",
        [
            save("cotton_1998_07.txt", body),
            save("cotton_1998_07.txt", None, saved_at=utc_timestamp(1)),
        ],
    )
    append_rows(data_dir, "saved_files", [save("corn_1998_06.txt", body)])
    lines = measures.measure_lines(spark, data_dir).filter("measure_name = 'yield'")
    assert select_sorted(lines, "report_month", "rule_id", "line_no", "line_text") == [
        (month("1998-05"), 5, 4, "yield per harv. acre 1 2 3 "),
        (month("1998-06"), 6, 4, "yield per harv. acre 1 2 3 "),
        (month("1998-07"), 6, None, None),
    ]


def test_parses_values_from_worksheet(spark, data_dir):
    full_row = ["Output", 1, 1, 1, 1]
    cases = [
        (
            [[" PLANTED\u00a0", "1*", None, " NA ", "4 **"], full_row],
            ("ok", (1.0, None, None, 4.0)),
        ),
        (
            [[None, "Planted", 7, 7, 7], ["Planted", 1, " ", "*", 4], ["Planted", 5]],
            ("ok", (1.0, None, None, 4.0)),
        ),
        (
            [["Planted", 9, 9, 9, 9, None, "BULLETIN - 1"], ["Planted", 1, 2, 3, 4]],
            ("ok", (1.0, 2.0, 3.0, 4.0)),
        ),
        ([["Planted*", 1, 2, 3, 4]], ("label_missing", REJECTED)),
        ([["Planted", 1, 2, "#REF!", 4]], ("bad_number", REJECTED)),
        ([["Planted", 1, 2, 3, 4], [None] * 9 + [" "]], ("bad_layout", REJECTED)),
        ([[COTTON_TITLE, "x"], [""]], ("no_cells", REJECTED)),
    ]
    append_rows(
        data_dir,
        "saved_files",
        [
            save("cotton_2012_01.xls", save_id=n, series_id=n)
            for n in range(len(cases) + 1)
        ],
    )
    for n, (grid, _) in enumerate(cases):
        append_rows(
            data_dir,
            "saved_cells",
            make_sheet_cells([["header"] * 8, *grid], 2, save_id=n) * 2,
        )
        append_rows(
            data_dir, "saved_cells", make_sheet_cells(make_cotton_grid(), 3, save_id=n)
        )
    expected = [result for _, result in cases] + [("no_cells", REJECTED)]
    assert (
        parse_planted_by_series(measures.sheet_measure_values(spark, data_dir))
        == expected
    )


def test_sheet_jobs_match_reference_sql_on_long_random_sheets(spark, data_dir):
    rng = random.Random(5)
    cell_values = [
        "Planted",
        "area planted",
        "Harvested",
        "1",
        "2*",
        "na",
        "",
        "x",
        None,
        None,
        "BULLETIN",
        COTTON_TITLE,
    ]
    saved_files, cells = [], []
    for n in range(40):
        saved_files.append(
            save(
                f"{rng.choice(['corn', 'cotton', 'soybean'])}_{1990 + n}_01.xls",
                save_id=n,
            )
        )
        for sheet_pos in rng.sample(range(1, 5), rng.randrange(3)):
            grid = [
                rng.choices(cell_values, k=5) if rng.random() < 0.1 else []
                for _ in range(rng.choice([1, 20, 700]))
            ]
            cells += make_sheet_cells(grid, sheet_pos, save_id=n)
    append_rows(data_dir, "saved_files", saved_files)
    append_rows(data_dir, "saved_cells", cells + cells[::3])
    for job_name in ("compact_sheets", "sheet_measure_values", "sheet_layout_runs"):
        assert_same_rows(
            JOBS[job_name](spark, data_dir), run_statement(job_name, data_dir)
        )


def test_text_jobs_match_reference_sql_on_random_lines(spark, data_dir):
    rng = random.Random(6)
    tokens = [
        "1",
        "2.5",
        "-3",
        "NA",
        "nan",
        "4*",
        "1,0",
        "2/",
        "Planted",
        "area",
        "acre",
        "harvested",
        ":",
        "unit",
    ]
    tokens += [
        "BULLETIN - 12 - 3 March 1999",
        "bulletin\t-\u00a01234567 - 3 May 2001",
        "Bulletin - 7 - 3 JANUARY 20015",
    ]
    separators = [" "] * 6 + ["\t", "\u00a0", "", "\n", "\r", "\r\n"]
    bodies = (
        "".join(
            rng.choice(tokens) + rng.choice(separators)
            for _ in range(rng.randrange(60))
        )
        for _ in range(400)
    )
    file_names = [
        "cotton_1997_01.txt",
        "cotton_1999_03.txt",
        "soybean_1995_01.txt",
        "soybean_2001_01.txt",
    ]
    append_rows(
        data_dir,
        "saved_files",
        [
            save(rng.choice(file_names), body, series_id=n // 2)
            for n, body in enumerate(bodies)
        ],
    )
    for job_name in (
        "measure_lines",
        "text_measure_values",
        "section_table_rows",
        "section_header_check",
    ):
        assert_same_rows(
            JOBS[job_name](spark, data_dir), run_statement(job_name, data_dir)
        )


def test_manual_value_lists_are_not_padded(spark, data_dir):
    value_lists = [[1, None, float("nan"), float("-inf")], [1, 2, 3], None]
    entries = [
        make_entry("1991-05", planted, series_id=n, entered_at=utc_timestamp(1))
        for n, planted in enumerate(value_lists)
    ]
    append_rows(data_dir, "manual_rows", [*entries, make_entry("1991-05", series_id=1)])
    assert parse_planted_by_series(measures.manual_measure_values(spark, data_dir)) == [
        ("ok", (1.0, None, None, None)),
        ("bad_count", REJECTED),
        ("bad_count", REJECTED),
    ]


def test_parse_job_prefers_text_rows_reports_issues_and_overwrites_only_selected_partition(
    spark, data_dir, out_dir
):
    text_files = [
        save("cotton_2018_11.txt", make_cotton_table(planted="1")),
        save("cotton_2018_12.txt", "garbled"),
    ]
    workbooks = [
        save("cotton_2018_11.xls", save_id=1),
        save("cotton_2018_12.xls", save_id=2),
    ]
    append_rows(data_dir, "saved_files", [*text_files, *workbooks, save("notes.txt")])
    append_rows(
        data_dir,
        "saved_cells",
        make_sheet_cells(make_cotton_grid(21), save_id=1)
        + make_sheet_cells(make_cotton_grid(22), save_id=2),
    )
    append_rows(
        data_dir,
        "manual_rows",
        [
            make_entry("2018-11"),
            make_entry("2019-03"),
            make_entry("2000-05", crop="corn"),
        ],
    )
    cotton_df = build_monthly_panel(spark, data_dir, out_dir).filter("crop = 'cotton'")
    assert [
        row[1:]
        for row in select_sorted(
            cotton_df,
            "report_month",
            "origin",
            "candidates",
            "year_minus_2_planted_area",
        )
    ] == [
        ("txt", 3, None),
        ("xls", 1, 22.0),
        (None, 0, None),
        (None, 0, None),
        ("manual", 1, 1.0),
    ]
    assert select_sorted(
        spark.read.parquet(f"{out_dir}/panel_findings"), "report_month", "finding"
    ) == [
        (month("2018-11"), "several_origins"),
        (month("2019-02"), "empty_month"),
    ]
    assert [
        spark.read.parquet(f"{out_dir}/{name}").count()
        for name in ("parse_rejects", "stray_files")
    ] == [4, 1]

    cotton_files = sorted(Path(out_dir, "monthly_panel/crop=cotton").glob("*.parquet"))
    append_rows(data_dir, "manual_rows", [make_entry("2000-06", crop="corn")])
    assert build_monthly_panel(spark, data_dir, out_dir, crops=["corn"]).count() == 2
    written_months = [
        report_month
        for path in cotton_files
        for report_month in pq.read_table(path)["report_month"].to_pylist()
    ]
    assert len(written_months) == 5 and written_months == sorted(written_months)


def test_section_files_round_trip_byte_for_byte(spark, data_dir, out_dir):
    bodies = ["\ufeff穂 a\r\nb\rc \n\n", " ", "", None]
    append_rows(
        data_dir,
        "saved_files",
        [save("corn_2020_01.txt", body, series_id=-n) for n, body in enumerate(bodies)],
    )
    expected = [(-1, " ", 1), (0, bodies[0], len(bodies[0].encode()))]
    assert (
        select_sorted(
            folders.section_folder_scan(spark, data_dir, out_dir),
            "series_id",
            "body",
            "size_bytes",
        )
        == expected
    )
    Path(out_dir, "section_files/7/corn").mkdir(parents=True)
    Path(out_dir, "section_files/7/corn/corn_2020_01.xls").write_text("not a text")
    assert (
        select_sorted(
            folders.scan_section_files(spark, out_dir),
            "series_id",
            "body",
            "size_bytes",
        )
        == expected
    )
    assert (
        Path(out_dir, "section_files/0/corn/corn_2020_01.txt").read_bytes()
        == bodies[0].encode()
    )
