"""Tests for manual corrections that persist after reparsing. All edits are synthetic."""

from itertools import product

import pytest

from cropledger import cli
from cropledger.domain import VALUE_COLUMNS
from cropledger.operators.corrections import EDIT_SCHEMA
from cropledger.plans.panel.checks import read_latest_rows
from cropledger.plans.panel.corrections import apply_corrections
from tests.rows import make_figure, load, make_may_report
from tests.support import utc_timestamp, append_rows, lay_out, month, select_sorted

FIRST, SECOND, THIRD = VALUE_COLUMNS[:3]


@pytest.mark.parametrize("edits_win", [False, True])
def test_three_way_merge_handles_all_value_combinations(
    spark, data_dir, out_dir, edits_win
):
    cases = dict(
        enumerate(
            case for case in product([None, 1.0, 2.0], repeat=3) if case[0] != case[1]
        )
    )
    append_rows(
        data_dir,
        "monthly_rows",
        [
            load("2020-01", 9.0, series_id=n, **{FIRST: case[2]})
            for n, case in cases.items()
        ],
    )
    edits = [
        (n, "cotton", month("2020-01"), FIRST, *case[:2], "changed")
        for n, case in cases.items()
    ]
    panel_df = read_latest_rows(spark, data_dir)
    edits = spark.createDataFrame(edits * 2, EDIT_SCHEMA)
    outcomes_df = apply_corrections(panel_df, edits, out_dir, edits_win=edits_win)

    expected = []
    for series_id, (base, edited, parsed) in cases.items():
        outcome = (
            "adopted"
            if parsed == edited
            else "applied" if parsed == base else "conflict"
        )
        expected.append(
            (
                series_id,
                outcome,
                parsed if outcome == "conflict" and not edits_win else edited,
            )
        )
    assert (
        select_sorted(outcomes_df, "series_id", "outcome", "merged_value") == expected
    )
    corrected = select_sorted(
        spark.read.parquet(f"{out_dir}/corrected_panel"), "series_id", FIRST, SECOND
    )
    assert corrected == [(series_id, value, 9.0) for series_id, _, value in expected]


def test_contested_and_unreadable_edits_are_only_reported_and_filled_months_extend_panel(
    spark, data_dir, out_dir
):
    append_rows(data_dir, "monthly_rows", [load("2020-01", 1.0)])
    edits = [
        ("2020-01", FIRST, 1.0, 2.0, "changed"),
        ("2020-01", FIRST, 1.0, None, "cleared"),
        ("2020-01", SECOND, 1.0, None, "unreadable"),
        ("2020-01", SECOND, 1.0, 3.0, "changed"),
        ("2020-03", THIRD, None, 4.0, "filled"),
        ("2020-09", FIRST, None, None, "unreadable"),
    ]
    edits = spark.createDataFrame(
        [(1, "cotton", month(report_month), *rest) for report_month, *rest in edits],
        EDIT_SCHEMA,
    )
    outcomes_df = apply_corrections(read_latest_rows(spark, data_dir), edits, out_dir)
    assert select_sorted(outcomes_df, "report_month", "outcome") == [
        (month("2020-01"), "applied"),
        (month("2020-01"), "contested"),
        (month("2020-03"), "applied"),
        (month("2020-09"), "unreadable"),
    ]
    assert select_sorted(
        spark.read.parquet(f"{out_dir}/corrected_panel"),
        "report_month",
        FIRST,
        SECOND,
        THIRD,
    ) == [
        (month("2020-01"), 1.0, 3.0, 1.0),
        (month("2020-02"), None, None, None),
        (month("2020-03"), None, None, 4.0),
    ]


def test_reconciliation_uses_correction_after_month_is_reparsed(
    spark, data_dir, out_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    append_rows(data_dir, "monthly_rows", [make_may_report(2021, 10, 8, 8150)])
    append_rows(
        data_dir,
        "published_figures",
        [
            make_figure("2020/21", "yield", 815),
            make_figure("2020/21", "planted_area", 12),
        ],
    )
    folder = lay_out(
        tmp_path / "processed",
        {"1/cotton_checked.csv": b"time,year_minus_1_yield\n2021-05,815"},
    )
    cli.main(["audit", data_dir, out_dir, folder])
    append_rows(
        data_dir,
        "monthly_rows",
        [make_may_report(2021, 12, 8, 8150, loaded_at=utc_timestamp(60))],
    )
    cli.main(["correct", data_dir, out_dir])
    cli.main(["compare", data_dir, out_dir, "--from-corrected"])
    assert select_sorted(
        spark.read.parquet(f"{out_dir}/reconciliation"), "derived", "verdict"
    ) == [
        (12, "match"),
        (815, "match"),
    ]
