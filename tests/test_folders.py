"""Tests for jobs that read files from disk. The files are synthetic, and some are deliberately corrupted."""

import zipfile
from pathlib import Path

import pytest

from cropledger import cli
from cropledger.domain import VALUE_COLUMNS
from cropledger.operators.raw_files import decode_texts, identify_files, report_files
from cropledger.plans.compare.verification import compare_exported_panels
from cropledger.plans.panel.exports import panel_csv_round_trip, panel_workbook_export
from cropledger.plans.parse.build import parse_raw_folder
from cropledger.scope import RunScope
from cropledger.sources.files import ExecutorFolder, list_files, with_content
from tests.rows import make_cotton_table, make_entry, make_figure, make_may_report
from tests.support import append_rows, lay_out, month, select_sorted
from tests.workbooks import (
    number_cell_record,
    shared_strings_record,
    text_cell_record,
    build_xls,
    build_xlsx,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def table(spark, out_dir: str, name: str, *columns: str) -> list[tuple]:
    df = spark.read.parquet(f"{out_dir}/{name}").selectExpr(
        "*", "substring_index(path, '/', -1) AS name"
    )
    return select_sorted(df, "name", *columns)


def test_parses_raw_folder_from_file_paths_and_contents(
    spark, data_dir, out_dir, tmp_path
):
    planted_row = [
        text_cell_record(1, 0, 0),
        *(number_cell_record(1, col_no, col_no / 1e7) for col_no in range(1, 5)),
    ]
    workbook = build_xls(
        shared_strings_record(["Planted"]),
        {"First": planted_row, "Second": [text_cell_record(1, 9, 0)]},
    )
    files = {
        "7/cotton/cotton_2020_01.txt": make_cotton_table().encode(),
        "7/cotton/cotton_2020_01.xls": workbook,
        "7/cotton/cotton_2020_02.xls": workbook,
        "7/cotton/cotton_2020_03.txt": make_cotton_table().encode() + b"\xff",
        "7/cotton/cotton_2020_03.xls": workbook[:200],
        "7/cotton/cotton_2020_04.xls": b"",
        "7/cotton/cotton_2020_05.txt": b"",
        "7/cotton/cotton_2020_05.xls": b"PK cut off",
        "7/corn/corn_2020_01.txt": make_cotton_table().encode(),
        "7/corn/cotton_2020_09.txt": make_cotton_table().encode(),
        "7/notes.md": b"to do",
    }
    raw_dir = lay_out(tmp_path / "raw", files)
    label_xml = '<c r="B2" t="inlineStr"><is><t>Planted&#13;_x000B_</t></is></c>'
    values_xml = "".join(
        f'<c r="{col_letters}2"><v>{n}</v></c>'
        for n, col_letters in enumerate(["C", "Z", "AA", "AB"], start=5)
    )
    lay_out(
        Path(raw_dir),
        {
            "7/cotton/cotton_2020_04.xls": build_xlsx(
                f'<row r="2">{label_xml}{values_xml}</row>', [["notes"]]
            )
        },
    )
    append_rows(
        data_dir, "manual_rows", [make_entry("2020-01", series_id=7, crop="soybean")]
    )

    panel_df = parse_raw_folder(spark, data_dir, raw_dir, out_dir).filter(
        "crop = 'cotton'"
    )
    assert select_sorted(
        panel_df,
        "series_id",
        "report_month",
        "origin",
        "candidates",
        VALUE_COLUMNS[0],
        VALUE_COLUMNS[3],
    ) == [
        (7, month("2020-01"), "txt", 2, 10, 13),
        (7, month("2020-02"), "xls", 1, 1e-7, 4e-7),
        (7, month("2020-03"), None, 0, None, None),
        (7, month("2020-04"), "xls", 1, 5, 8),
    ]
    assert table(spark, out_dir, "stray_paths") == [
        ("cotton_2020_09.txt",),
        ("notes.md",),
    ]
    assert table(spark, out_dir, "unreadable_files", "problem") == [
        ("cotton_2020_03.txt", "not_utf8"),
        ("cotton_2020_03.xls", "cut_off"),
        ("cotton_2020_05.txt", "no_content"),
        ("cotton_2020_05.xls", "damaged"),
    ]

    single_series_dir = lay_out(
        tmp_path / "own/data/raw", {"cotton/cotton_2020_02.xls": workbook}
    )
    cli.main(
        [
            "parse",
            data_dir,
            out_dir,
            "--from-folder",
            single_series_dir,
            "--series-id",
            "7",
            "--crops",
            "cotton",
        ]
    )
    assert table(spark, out_dir, "stray_paths", "crop") == [
        ("cotton_2020_09.txt", "corn")
    ]
    assert select_sorted(
        spark.read.parquet(f"{out_dir}/monthly_panel"), "crop", "origin"
    ) == [("cotton", "xls"), ("soybean", "manual")]


def test_corrected_workbook_value_changes_verdict(spark, data_dir, out_dir):
    append_rows(data_dir, "monthly_rows", [make_may_report(2021, 10, 8, 8150)])
    append_rows(data_dir, "published_figures", [make_figure("2020/21", "yield", 815)])
    panel_workbook_export(spark, data_dir, out_dir)
    export_dir = f"{out_dir}/panel_workbooks"
    assert select_sorted(
        compare_exported_panels(spark, data_dir, export_dir, out_dir), "verdict"
    ) == [("mismatch",)]

    with zipfile.ZipFile(f"{export_dir}/1/cotton_2021_2021.xlsx") as archive:
        parts = {name: archive.read(name) for name in archive.namelist()}
    with zipfile.ZipFile(f"{export_dir}/1/cotton_2021_2021.xlsx", "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml.replace(b"8150.0", b"815"))
    cli.main(["compare", data_dir, out_dir, "--from-folder", export_dir])
    assert select_sorted(
        spark.read.parquet(f"{out_dir}/reconciliation"), "derived", "verdict"
    ) == [(815, "match")]


def test_invalid_exported_data_is_written_to_rejects(spark, data_dir, out_dir):
    append_rows(
        data_dir,
        "monthly_rows",
        [make_may_report(2021, 10, 8, 815), make_may_report(2022, 10, 8, 822)],
    )
    append_rows(
        data_dir,
        "published_figures",
        [
            make_figure(f"{year}/{year - 1999}", "yield", 815)
            for year in range(2020, 2024)
        ],
    )
    panel_csv_round_trip(spark, data_dir, out_dir)
    lines = [
        ",".join(["series_id", "crop", "time", *VALUE_COLUMNS]),
        "1,cotton,2022-05-01" + ",1" * 12,
        "1,cotton,2023-05-01" + ",1" * 11 + ",1,012",
        "1,cotton,2024-05-01" + ",n/a" * 12,
        "1,cotton,May 2025" + ",1" * 12,
        "1,rye,2025-05-01" + ",1" * 12,
    ]
    invalid_files = {
        "edited.csv": "\n".join(lines).encode(),
        "other.csv": b"a,b\n1,2",
        "1/cotton_x.xlsx": b"PK",
    }
    verdicts_df = compare_exported_panels(
        spark, data_dir, lay_out(Path(out_dir, "panel_csv"), invalid_files), out_dir
    )
    assert select_sorted(verdicts_df, "verdict") == [("match",), *[("unmatched",)] * 3]
    assert sorted(
        reason for _, reason in table(spark, out_dir, "panel_rejects", "reason")
    ) == [
        "bad_header",
        "bad_month",
        *["bad_number"] * 12,
        "bad_series_or_crop",
        *["conflicting_values"] * 24,
        "damaged",
        *["repeated_month"] * 2,
        "too_many_fields",
    ]


def test_scoped_listing_prunes_other_crop_directories_and_months(spark, tmp_path):
    names = [
        f"7/{crop}/{crop}_2020_0{month_no}.txt"
        for crop in ("corn", "cotton")
        for month_no in (1, 2, 3)
    ]
    root_dir = lay_out(
        tmp_path / "corn",
        dict.fromkeys([*names, "7/notes.md", "7/corn_1991_2026.xlsx"], b""),
    )
    scope = RunScope(["cotton"], month("2020-02"))
    visited_paths = []
    entries = ExecutorFolder(spark, root_dir).entries(
        None, True, lambda path: visited_paths.append(path) or scope.skips(path)
    )
    assert sorted(entry.relative_path for entry in entries) == [
        *names[4:],
        "7/notes.md",
    ]
    assert "7/corn/" in visited_paths and not set(visited_paths) & set(names[:3])
    assert select_sorted(
        list_files(spark, root_dir, "*.txt", scope), "relative_path"
    ) == [(name,) for name in names[4:]]


def test_deduplicates_report_files_and_tolerates_missing_files(spark, tmp_path):
    reason_by_path = {
        "7/cotton/cotton_2020_01.txt": None,
        "7/data/raw/cotton/cotton_2020_01.txt": "repeated_report",
        "8/data/raw/cotton/cotton_2020_01.txt": None,
        "08/cotton/cotton_2020_01.txt": "not_a_report_name",
        "corn/9/cotton/cotton_2020_01.txt": "not_a_report_name",
        "cotton/cotton_2020_01.txt": "not_a_report_name",
    }
    schema = "path string, relative_path string, length bigint, modified bigint"
    files_df = identify_files(
        spark.createDataFrame(
            [(f"{tmp_path}/{path}", path, 1, 0) for path in reason_by_path], schema
        )
    )
    assert dict(select_sorted(files_df, "path", "reason")) == {
        f"{tmp_path}/{path}": reason for path, reason in reason_by_path.items()
    }
    texts_df = decode_texts(with_content(report_files(files_df), str(tmp_path)))
    assert select_sorted(texts_df, "series_id", "problem") == [
        (7, "not_opened"),
        (8, "not_opened"),
    ]


def test_report_and_unrecognized_paths_are_parsed_only_once(spark, capsys):
    report_path = "7/cotton/cotton_2020_01.txt"
    unrecognized_path = "7/cotton/notes.txt"
    entries = [
        (path and f"/raw/{path}", path, 1, 0)
        for path in (report_path, report_path, unrecognized_path, "", None)
    ]
    schema = "path string, relative_path string, length bigint, modified bigint"
    files_df = identify_files(spark.createDataFrame(entries, schema))
    assert select_sorted(files_df, "path", "series_id", "crop", "reason") == [
        ("", None, None, "not_a_report_name"),
        (f"/raw/{report_path}", 7, "cotton", "repeated_report"),
        (f"/raw/{report_path}", 7, "cotton", None),
        (f"/raw/{unrecognized_path}", None, "cotton", "not_a_report_name"),
        (None, None, None, "not_a_report_name"),
    ]
    files_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "relative_path" not in plan and "/data/raw" not in plan
