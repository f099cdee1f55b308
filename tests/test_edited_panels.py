"""Tests for analyst-edited panels. The workbooks are synthetic, with deliberate typos and corruption."""

from datetime import date

from cropledger import cli
from cropledger.domain import VALUE_COLUMNS
from cropledger.plans.compare.verification import compare_exported_panels
from cropledger.plans.panel.exports import panel_csv_round_trip, panel_workbook_export
from tests.rows import make_figure, load
from tests.support import (
    assert_same_rows,
    append_rows,
    lay_out,
    month,
    select_sorted,
    run_statement,
)
from tests.workbooks import build_xlsx

FIRST, SECOND, THIRD, FOURTH = VALUE_COLUMNS[:4]


def test_accepts_reordered_columns_and_date_cells_and_rejects_only_malformed_data(
    spark, data_dir, out_dir, tmp_path
):
    published = [
        make_figure("2020/21", "yield", 815),
        make_figure("2020/21", "abandonment", 20),
    ]
    append_rows(
        data_dir,
        "published_figures",
        [*published, make_figure("2020/21", "yield", 1, series_id=2)],
    )
    prior_year_cells = {
        "year_minus_1_yield": ("8150/10", 815),
        "year_minus_1_planted_area": " 10 ",
    }
    cells = (
        dict.fromkeys(reversed(VALUE_COLUMNS), 8) | prior_year_cells | {FIRST: "12,5x"}
    )
    panel = [
        ["Cotton, as checked"],
        ["notes", *cells, " Time"],
        ["ok", *cells.values(), date(2021, 5, 1)],
        ["end"],
    ]
    files = {
        "cotton/cotton_2021_2021.xlsx": build_xlsx(panel, [["time", "to do"]]),
        "corn/corn_2021_2021.xlsx": b"PK",
    }
    folder = lay_out(
        tmp_path / "processed", files | {"budget.xlsx": build_xlsx([["time", "cost"]])}
    )
    verdicts_df = compare_exported_panels(spark, data_dir, folder, out_dir, series_id=1)
    assert select_sorted(verdicts_df, "verdict") == [("match",), ("match",)]
    assert select_sorted(
        spark.read.parquet(f"{out_dir}/panel_rejects"),
        "crop",
        "reason",
        "cell",
        "column_name",
    ) == [
        ("corn", "damaged", None, None),
        ("cotton", "bad_number", "M3", FIRST),
        (None, "not_a_panel_workbook", None, None),
    ]

    rerun_folder = lay_out(
        tmp_path / "again",
        {"cotton_new.xlsx": b"<html>", "corn_new.xlsx": b"", "corn_a.csv": b"x"},
    )
    compare_exported_panels(
        spark, data_dir, rerun_folder, out_dir, ["cotton"], series_id=1
    )
    rejects = select_sorted(
        spark.read.parquet(f"{out_dir}/panel_rejects"), "crop", "reason"
    )
    assert rejects == [("corn", "damaged"), ("cotton", "not_a_workbook")]


def test_audit_reports_every_edit_kind_with_cell_reference(
    spark, data_dir, out_dir, tmp_path, monkeypatch
):
    append_rows(
        data_dir,
        "monthly_rows",
        [load("2020-01", 0.1, **{SECOND: None}), load("2020-02", 2.0)],
    )
    panel = [
        ["time", FIRST, SECOND, THIRD, FOURTH, FIRST],
        ["2020-01-01", 0.1 + 2**-56, 5, None, "1e999", 77],
        ["2020-02", 2, "2.0", ("1+1", 2), 2.0],
        ["2020-03-01 00:00:00", " ", 3],
        [date(2020, 4, 2), 4],
    ]
    folder = lay_out(
        tmp_path / "edited",
        {"1/data/processed/cotton/cotton_2020_2020.xlsx": build_xlsx(panel)},
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["audit", data_dir, out_dir, folder])
    edits_df = spark.read.parquet(f"{out_dir}/panel_edits")
    assert select_sorted(
        edits_df,
        "report_month",
        "cell",
        "column_name",
        "stored_value",
        "edited_value",
        "edit_kind",
    ) == [
        (month("2020-01"), "B2", FIRST, 0.1, 0.1 + 2**-56, "changed"),
        (month("2020-01"), "C2", SECOND, None, 5, "filled"),
        (month("2020-01"), "D2", THIRD, 0.1, None, "cleared"),
        (month("2020-01"), "E2", FOURTH, 0.1, None, "unreadable"),
        (month("2020-03"), "C4", SECOND, None, 3, "filled"),
    ]
    assert select_sorted(
        spark.read.parquet(f"{out_dir}/panel_rejects"), "reason", "cell", "cell_text"
    ) == [
        ("bad_month", "A5", "2020-04-02"),
        ("bad_number", "E2", "1e999"),
        *[("missing_column", None, None)] * 8,
        ("repeated_column", "B1", None),
    ]


def test_exact_duplicates_across_workbooks_and_csv_are_reported_but_used(
    spark, samples, out_dir, tmp_path
):
    data_dir = str(samples / "sf0.001")
    folder = str(tmp_path / "corn" / "exports")
    panel_workbook_export(spark, data_dir, folder, date_cells=True)
    panel_csv_round_trip(spark, data_dir, folder)
    verdicts_df = compare_exported_panels(spark, data_dir, folder, out_dir)
    assert_same_rows(verdicts_df, run_statement("reconcile_published", data_dir))
    assert set(
        select_sorted(spark.read.parquet(f"{out_dir}/panel_rejects"), "reason")
    ) == {("repeated_month",)}
