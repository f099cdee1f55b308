"""Tests for the panel and comparison jobs, using small examples with hand-calculated results."""

from datetime import UTC, datetime

from pytest import approx

from cropledger.plans.compare import annual, verification
from cropledger.plans.forecast.yields import yield_trend_backtest
from cropledger.plans.panel import checks, estimates, history
from cropledger.streaming import reports
from tests.rows import make_figure, load, make_may_report
from tests.support import utc_timestamp, append_rows, month, select_sorted

BEFORE_CUTOFF = datetime(2019, 12, 31, 23, 59, tzinfo=UTC)


def make_projection(
    report_month: str, last_month: float | None, this_month: float | None, **columns
) -> dict:
    yields = {
        "current_year_last_month_yield": last_month,
        "current_year_current_month_yield": this_month,
    }
    return load(report_month, None, **yields, **columns)


def test_upsert_assigns_change_kinds_idempotently(spark, data_dir, out_dir):
    existing = [
        load(f"2019-0{month_no}", value, loaded_at=BEFORE_CUTOFF)
        for month_no, value in ((2, 1), (3, None), (4, 1))
    ]
    batch = [load("2019-01", 5), load("2019-03", float("nan")), load("2019-04", None)]
    append_rows(data_dir, "monthly_rows", existing + batch)
    for _ in range(2):
        panel = history.panel_upsert(spark, data_dir, out_dir)
        assert [
            row[1:]
            for row in select_sorted(
                panel, "report_month", "change_kind", "year_minus_1_yield"
            )
        ] == [
            ("inserted", 5),
            ("kept", 1),
            ("unchanged", None),
            ("updated", None),
        ]


def test_reloads_are_reported_as_duplicates_and_changes_create_versions(
    spark, data_dir
):
    yields = [None, float("inf"), 7, None]
    loads = [
        load(
            "2020-01",
            row_id=n,
            loaded_at=utc_timestamp(n // 2),
            year_minus_1_yield=value,
        )
        for n, value in enumerate(yields)
    ]
    loads[1]["origin"] = "manual"
    append_rows(data_dir, "monthly_rows", [*loads, load("2020-02")] * 2)
    duplicates = checks.duplicate_months(spark, data_dir)
    assert select_sorted(
        duplicates, "loads", "origins", "variants", "newest_row_id"
    ) == [(4, "manual,txt", 2, 3)]
    versions = history.panel_version_history(spark, data_dir).filter(
        "month(report_month) = 1"
    )
    assert select_sorted(
        versions,
        "version_no",
        "row_id",
        "valid_from",
        "valid_to",
        "loads",
        "changed_values",
    ) == [
        (1, 0, utc_timestamp(0), utc_timestamp(1), 2, None),
        (2, 2, utc_timestamp(1), utc_timestamp(1), 1, 1),
        (3, 3, utc_timestamp(1), None, 1, 1),
    ]


def test_known_missing_months_and_workbook_window_are_limited_to_calendar_range(
    spark, data_dir
):
    workbooks = [load("2018-12", origin="xls"), load("2025-11", origin="xls")]
    append_rows(
        data_dir,
        "monthly_rows",
        [load("2018-01"), *workbooks, make_projection("2019-01", 1, 2)],
    )
    assert select_sorted(
        checks.known_missing_rows(spark, data_dir),
        "report_month",
        "origin",
        "value_count",
    ) == [
        (month("2019-01"), "txt", 2),
        (month("2025-10"), None, 0),
    ]
    window_rows = select_sorted(
        checks.workbook_window_rows(spark, data_dir),
        "month_no",
        "report_month",
        "origin",
    )
    assert window_rows[:2] == [
        (1, month("2018-12"), "xls"),
        (2, month("2019-01"), "txt"),
    ]
    assert window_rows[-1] == (25, month("2020-12"), None)


def test_missing_projection_is_backfilled_from_next_report_or_forward_filled_within_season(
    spark, data_dir
):
    projections = [
        make_projection("2020-01", None, 10),
        make_projection("2020-04", 13, None),
        make_projection("2020-05", 99, None),
    ]
    append_rows(data_dir, "monthly_rows", projections)
    yields = checks.recover_missing_months(spark, data_dir).filter(
        "measure_name = 'yield'"
    )
    assert select_sorted(
        yields, "report_month", "recovered_value", "recovered_by", "source_month"
    ) == [
        (month("2020-02"), 10, "carried_forward", month("2020-01")),
        (month("2020-03"), 13, "next_report", month("2020-04")),
        (month("2020-04"), 10, "carried_forward", month("2020-01")),
        (month("2020-05"), None, "none", None),
    ]


def test_implausible_values_are_flagged_by_vintage(spark, data_dir):
    baseline_rows = [
        make_projection(f"2020-0{n}", None, value) for n, value in ((1, 80), (2, 100))
    ]
    edge_cases = [
        make_projection("2020-03", 270, None),
        make_projection("2020-04", 29, None),
        make_may_report(2020, 0, 1, -1),
    ]
    append_rows(data_dir, "monthly_rows", baseline_rows + edge_cases)
    assert select_sorted(
        checks.implausible_values(spark, data_dir), "report_month", "vintage", "problem"
    ) == [
        (month("2020-04"), "current_year_last_month", "yield_off_scale"),
        (month("2020-05"), "year_minus_1", "harvested_over_planted"),
        (month("2020-05"), "year_minus_1", "negative_value"),
        (month("2020-05"), "year_minus_1", "zero_planted"),
    ]


def test_last_month_mismatches_are_flagged_and_revisions_are_ranked(spark, data_dir):
    yields_by_month = {
        4: (100, 100),
        5: (50, 100),
        6: (100, 80),
        7: (50, 60),
        9: (0, 70),
    }
    append_rows(
        data_dir,
        "monthly_rows",
        [
            make_projection(f"2020-0{month_no}", *values)
            for month_no, values in yields_by_month.items()
        ],
    )
    mismatches = checks.last_month_consistency(spark, data_dir)
    assert select_sorted(
        mismatches, "report_month", "original_value", "repeated_value"
    ) == [(month("2020-07"), 80, 50)]
    assert select_sorted(
        estimates.largest_revisions(spark, data_dir),
        "rank_no",
        "report_month",
        "change_pct",
    ) == [
        (1, month("2020-05"), 100),
        (2, month("2020-06"), -20),
        (3, month("2020-07"), 20),
    ]


def test_estimates_are_tagged_with_target_season(spark, data_dir):
    restated = load(
        "2001-05", None, year_minus_2_yield=660, year_minus_2_planted_area=1
    )
    append_rows(
        data_dir,
        "monthly_rows",
        [
            make_projection("2000-04", 1, 2),
            make_may_report(2000, 0, None, 600),
            restated,
        ],
    )
    yields = estimates.season_estimates(spark, data_dir).filter(
        "measure_name = 'yield'"
    )
    assert select_sorted(yields, "season", "season_month", "estimate", "official") == [
        ("1999/00", 10, 1, False),
        ("1999/00", 11, 2, False),
        ("1999/00", 12, 600, True),
        ("1999/00", 24, 660, False),
    ]
    revisions = estimates.final_value_revisions(spark, data_dir)
    assert select_sorted(revisions, "season", "revision", "revision_pct") == [
        ("1999/00", 1, None),
        ("1999/00", 60, approx(10)),
    ]


def test_projections_are_evaluated_against_next_may_report(spark, data_dir):
    projections = [
        make_projection("2020-08", None, value, series_id=n)
        for n, value in enumerate([90, 100, 120, 170, 0])
    ]
    append_rows(
        data_dir,
        "monthly_rows",
        projections
        + [make_may_report(2021, None, None, 100, series_id=n) for n in range(5)],
    )
    reliability = estimates.projection_reliability(spark, data_dir)
    assert select_sorted(reliability, *reliability.columns[2:]) == [
        approx((8, 4, 1, 2, 25, 15, 1350**0.5))
    ]


def test_totals_use_area_weighted_yield_and_area_chart_starts_in_2016(spark, data_dir):
    other_reports = [
        make_may_report(2016, 30, 15, 200, series_id=2),
        make_may_report(2016, 5, None, 1, series_id=3),
        make_may_report(2015, 0, 1, 1),
    ]
    append_rows(
        data_dir, "monthly_rows", [make_may_report(2016, 10, 5, 100), *other_reports]
    )
    totals = annual.crop_season_totals(spark, data_dir)
    assert select_sorted(totals, *totals.columns) == [
        ("cotton", "2015/16", 2, 40, 20, 175, 50)
    ]
    assert select_sorted(
        annual.area_chart_data(spark, data_dir),
        "tick_label",
        "planted_label_y",
        "harvested_label_y",
    ) == [
        ("15/16", 5.5, None),
        ("15/16", 10.5, 4.5),
        ("15/16", 30.5, 14.5),
    ]


def test_scorecard_totals_are_consistent_and_cotton_production_is_in_bales(
    spark, data_dir
):
    append_rows(
        data_dir,
        "monthly_rows",
        [
            make_may_report(2021, 12, 10, 960),
            make_may_report(2022, 12, 10, 960),
            make_may_report(2021, 90, 80, 170, crop="corn"),
        ],
    )
    cotton_figures = [
        make_figure("2020/21", "yield", 960.5),
        make_figure("2021/22", "yield", 961),
        make_figure("2020/21", "production", 20.1),
    ]
    corn_figures = [
        make_figure("2020/21", "yield", 1, preliminary=True),
        make_figure("2020/21", "production", 13_000),
    ]
    append_rows(
        data_dir,
        "published_figures",
        cotton_figures + [row | {"crop": "corn"} for row in corn_figures],
    )
    scores = (
        verification.reconcile_scorecard(spark, data_dir)
        .filter("statistic = 'all'")
        .drop("statistic")
    )
    assert select_sorted(scores, *scores.columns) == [
        ("all", 5, 1, 1, 1, 2, 0.5, 1),
        ("corn", 2, 0, 0, 1, 1, None, 0),
        ("cotton", 3, 1, 1, 0, 1, 0.5, 1),
    ]
    assert select_sorted(
        verification.production_check(spark, data_dir), "crop", "derived", "verdict"
    ) == [
        ("corn", 13_600, "mismatch"),
        ("cotton", 20, "match"),
    ]


def test_trend_from_five_prior_seasons_is_extrapolated_across_gap(spark, data_dir):
    prior_reports = [
        make_may_report(2000 + offset, 1, 1, 100 + 10 * offset) for offset in range(5)
    ]
    append_rows(
        data_dir,
        "monthly_rows",
        [
            *prior_reports,
            make_may_report(2005, 1, 1, 0),
            make_may_report(2010, 1, 1, 100),
        ],
    )
    actual = select_sorted(
        yield_trend_backtest(spark, data_dir),
        "season",
        "prior_seasons",
        "trend_yield",
        "yield_to_trend",
    )
    assert actual == [("2009/10", 5, approx(200), approx(0.5))]


def test_streaming_propagates_correction_to_next_season_and_ignores_stale_load(
    spark, data_dir, out_dir
):
    late_batch = [
        make_may_report(2020, 1, 1, 790, loaded_at=utc_timestamp(1)),
        make_may_report(2021, 1, 1, 1, loaded_at=utc_timestamp(-1)),
        load("2022-06", 5),
    ]
    for batch in (
        [make_may_report(2020, 1, 1, 700), make_may_report(2021, 1, 1, 800)],
        late_batch,
    ):
        append_rows(data_dir, "monthly_rows", batch)
        panel = reports.stream_panel_upsert(spark, data_dir, out_dir)
        seasons = reports.stream_annual_final(spark, data_dir, out_dir)
    assert select_sorted(panel, "year_minus_1_yield") == [(5,), (790,), (800,)]
    assert select_sorted(seasons, "season", "yield", "yield_change") == [
        ("2019/20", 790, None),
        ("2020/21", 800, 10),
        ("2021/22", None, None),
    ]
