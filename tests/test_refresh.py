"""Tests for incremental panel refresh from a raw folder. Files are synthetic, some deliberately corrupt."""

import os
from pathlib import Path

import pytest

from cropledger import cli
from cropledger.plans.parse.build import parse_raw_folder
from cropledger.plans.parse.refresh import RawFolderStore, refresh_raw_folder
from cropledger.scope import RunScope
from cropledger.sources.output import Output
from tests.rows import make_cotton_grid, make_cotton_table, make_figure
from tests.stops import SimulatedCrash, crash_before_commit
from tests.support import assert_same_rows, append_rows, lay_out, month, select_sorted
from tests.workbooks import build_xlsx

TEXT = make_cotton_table().encode()


def corrupt_preserving_metadata(path: Path) -> None:
    """Corrupt a file while preserving its size and mtime, so that any re-read shows up in the result."""
    original_stat = path.stat()
    path.write_bytes(b"\xff" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_refresh_after_crash_matches_full_rebuild(spark, data_dir, out_dir, tmp_path):
    folder = tmp_path / "raw/7/data/raw/cotton"
    initial_files = {
        "cotton_2020_01.txt": TEXT,
        "cotton_2020_02.txt": make_cotton_table(planted="1 2").encode(),
        "cotton_2020_03.txt": TEXT,
        "cotton_2020_03.xls": build_xlsx(make_cotton_grid(("5+6", 11)), [["notes"]]),
        "cotton_2020_04.xls": b"PK cut off",
        "cotton_2020_09.txt": make_cotton_table(per_acre="x").encode(),
        "to do.txt": b"",
    }
    lay_out(folder, initial_files)
    raw_dir = lay_out(
        tmp_path / "raw",
        {"8/cotton/cotton_2020_01.txt": TEXT, "9/cotton/cotton_2020_01.txt": TEXT},
    )
    refresh_raw_folder(spark, data_dir, raw_dir, out_dir)
    store = RawFolderStore(Output(spark, out_dir))
    assert select_sorted(store.rejected_measures(), "measure_name") == [
        ("planted_area",),
        ("yield",),
    ]
    assert select_sorted(store.unreadable_files(), "report_month", "problem") == [
        (month("2020-04"), "damaged")
    ]
    assert select_sorted(spark.read.parquet(f"{out_dir}/stray_paths"), "reason") == [
        ("not_a_report_name",)
    ]

    lay_out(
        folder,
        {
            "cotton_2020_02.txt": TEXT,
            "cotton_2020_04.xls": build_xlsx([]),
            "cotton_2020_05.txt": TEXT,
        },
    )
    for path in (
        folder / "cotton_2020_03.txt",
        folder / "cotton_2020_09.txt",
        *Path(raw_dir).glob("8/*/*"),
    ):
        path.unlink()
    with crash_before_commit("raw_panels/versions"), pytest.raises(SimulatedCrash):
        refresh_raw_folder(spark, data_dir, raw_dir, out_dir)
    store = RawFolderStore(Output(spark, out_dir))
    store.refresh(data_dir, raw_dir)

    assert_same_rows(store.panel(), parse_raw_folder(spark, data_dir, raw_dir))
    series_rows = select_sorted(
        store.panel().filter("series_id = 7"),
        "report_month",
        "origin",
        "year_minus_2_planted_area",
    )
    assert [row[1:] for row in series_rows] == [
        ("txt", 10),
        ("txt", 10),
        ("xls", 11),
        (None, None),
        ("txt", 10),
    ]
    assert (
        select_sorted(store.rejected_measures(), "report_month", "reason")
        == [(month("2020-04"), "no_cells")] * 3
    )
    assert store.unreadable_files().isEmpty()
    assert select_sorted(store.runs(), "run_no", "listed", "opened", "vanished") == [
        (1, 8, 8, 0),
        (2, 6, 3, 3),
        (3, 6, 0, 0),
    ]
    panels = Output(spark, out_dir).stored_table("raw_panels").read()
    assert select_sorted(panels, "series_id", "version") == [(7, 2), (8, 2), (9, 1)]


def test_refresh_reads_only_in_scope_files_with_changed_metadata_or_rules(
    spark, data_dir, out_dir, tmp_path, monkeypatch
):
    cotton_paths = [
        "cotton/cotton_2020_05.txt",
        "cotton/cotton_2020_06.txt",
        "cotton/cotton_2024_01.txt",
    ]
    raw_dir = lay_out(
        tmp_path / "raw", dict.fromkeys([*cotton_paths, "corn/corn_2020_05.txt"], TEXT)
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["refresh", data_dir, out_dir, raw_dir, "--series-id", "1"])

    corrupt_preserving_metadata(Path(raw_dir, cotton_paths[0]))
    lay_out(Path(raw_dir), {cotton_paths[1]: TEXT, "corn/corn_2020_05.txt": b"\xff"})
    rule = {
        "rule_id": 99,
        "crop": "cotton",
        "kind": "txt",
        "measure_name": "yield",
        "valid_from": month("2023-01"),
    }
    append_rows(
        data_dir,
        "label_rules",
        [rule | {"match_kind": "word", "label_text": "lint", "strip_words": ["lint"]}],
    )
    files = refresh_raw_folder(
        spark, data_dir, raw_dir, out_dir, RunScope(["cotton"]), series_id=1
    )
    assert select_sorted(
        files, "report_month", "change_kind", "measures_ok", "year_minus_1_yield"
    ) == [
        (month("2020-05"), "unchanged", 3, 710),
        (month("2020-06"), "rewritten", 3, 710),
        (month("2024-01"), "rules_changed", 2, None),
    ]

    parquet_files_before = set(Path(out_dir).glob("raw_*/**/*.parquet"))
    store = RawFolderStore(Output(spark, out_dir))
    assert store.refresh(
        data_dir, lay_out(tmp_path / "other", {"notes.md": b""}), series_id=2
    ).isEmpty()
    assert set(Path(out_dir).glob("raw_*/**/*.parquet")) == parquet_files_before
    assert select_sorted(store.files(), "crop", "problem") == [
        ("corn", None),
        *[("cotton", None)] * 3,
    ]

    append_rows(data_dir, "published_figures", [make_figure("2019/20", "yield", 710)])
    cli.main(["compare", data_dir, out_dir, "--from-refresh"])
    assert select_sorted(
        spark.read.parquet(f"{out_dir}/reconciliation"), "verdict"
    ) == [("match",)]
