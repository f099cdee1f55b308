import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from cropledger.domain import MEASURES, VALUE_COLUMNS
from cropledger.jobs import JOBS
from cropledger.plans.panel import checks, exports, history
from tests.rows import make_figure, load
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    append_rows,
    month,
    select_sorted,
    run_statement,
)


def month_range(first: str, last: str) -> list[str]:
    all_months = (
        f"{year}-{month_no:02d}"
        for year in range(1990, 2030)
        for month_no in range(1, 13)
    )
    return [year_month for year_month in all_months if first <= year_month <= last]


@pytest.mark.parametrize(
    "name",
    [
        "annual_final",
        "calendar_panel",
        "duplicate_months",
        "estimates_at_publication",
        "final_value_revisions",
        "implausible_values",
        "largest_revisions",
        "last_month_consistency",
        "panel_upsert",
        "panel_version_history",
        "projection_reliability",
        "recover_missing_months",
        "workbook_window_rows",
    ],
)
def test_job_matches_reference_sql_on_sparse_dirty_data_with_ties(
    spark, data_dir, name
):
    rng = random.Random(7)
    values = [
        None,
        None,
        float("nan"),
        float("inf"),
        0.0,
        -0.0,
        -1.0,
        1.0,
        2.0,
        3.0,
        9.0,
    ]
    value_overrides = [
        {column: rng.choice(values) for column in VALUE_COLUMNS} for _ in range(12)
    ] + [{}]
    midnight = datetime(2020, 1, 1, tzinfo=UTC)
    loads = [
        load(
            rng.choice(month_range("2016-01", "2020-12")),
            None,
            **rng.choice(value_overrides),
        )
        | {
            "series_id": min(rng.randrange(30), rng.randrange(30)),
            "origin": rng.choice(["txt", "xls", "manual"]),
        }
        | {
            "row_id": row_id,
            "loaded_at": midnight + timedelta(hours=rng.choice([-25, -1, 0, 1, 24])),
        }
        for row_id in rng.sample(range(5000), 1500)
    ]
    append_rows(data_dir, "monthly_rows", loads + loads[::10])
    figures = [
        make_figure(
            rng.choice(["2015/16", "2017/18", "2019/20", "2017/19", "17/18", ""]),
            rng.choice(MEASURES),
            1.0,
        )
        | {
            "series_id": rng.randrange(32),
            "published_on": midnight.date() + timedelta(rng.randrange(-2, 3)),
        }
        for _ in range(500)
    ]
    append_rows(data_dir, "published_figures", figures)
    assert_same_rows(JOBS[name](spark, data_dir), run_statement(name, data_dir))


def test_latest_gaps_must_match_known_missing_months(spark, data_dir, out_dir):
    gaps_by_series = {
        1: {"2018-03", "2019-01"},
        2: {"2018-12", "2019-01", "2019-02", "2019-05"},
        3: set(),
    }
    for series_id, gaps in gaps_by_series.items():
        present_months = [
            year_month
            for year_month in month_range("2018-01", "2019-12")
            if year_month not in gaps
        ]
        append_rows(
            data_dir,
            "monthly_rows",
            [load(year_month, series_id=series_id) for year_month in present_months],
        )
    append_rows(
        data_dir,
        "monthly_rows",
        [load("1994-11", series_id=4), load("1995-02", None, series_id=4)],
    )
    assert select_sorted(
        checks.gap_assertion(spark, data_dir, out_dir),
        "series_id",
        "last_empty",
        "passes",
    ) == [
        (1, "2018-03-01,2019-01-01", True),
        (2, "2019-01-01,2019-02-01,2019-05-01", False),
        (3, "", False),
        (4, "1994-12-01,1995-01-01,1995-02-01", True),
    ]
    assert select_sorted(
        spark.read.parquet(f"{out_dir}/failing_pairs"), "series_id"
    ) == [(2,), (3,)]
    assert select_sorted(
        checks.unexpected_gap_runs(spark, data_dir),
        "series_id",
        "gap_start",
        "gap_months",
        "mays_lost",
    ) == [
        (1, month("2018-03"), 1, 0),
        (2, month("2018-12"), 1, 0),
        (2, month("2019-02"), 1, 0),
        (2, month("2019-05"), 1, 1),
        (4, month("1995-01"), 2, 0),
    ]


def test_correction_takes_effect_the_day_after_load(spark, data_dir):
    seconds_per_day = 86_400
    loads = [
        load("2024-08", 1.0, row_id=1, loaded_at=utc_timestamp(-1)),
        load("2025-05", 2.0, row_id=2, loaded_at=utc_timestamp(0)),
        load("2025-05", None, row_id=3, loaded_at=utc_timestamp(seconds_per_day)),
    ]
    append_rows(data_dir, "monthly_rows", loads)
    publication_dates = [date(2025, 12, 31) + timedelta(n) for n in range(4)]
    figures = [
        make_figure("2024/25", "yield", 5, figure_id=n, published_on=published_on)
        for n, published_on in enumerate(publication_dates)
    ]
    append_rows(data_dir, "published_figures", figures)
    assert select_sorted(
        history.estimates_at_publication(spark, data_dir),
        "figure_id",
        "row_id",
        "estimate",
    ) == [
        (0, None, None),
        (1, 1, 1.0),
        (2, 2, 2.0),
        (3, 1, 1.0),
    ]


def test_csv_export_preserves_precision_and_overwrites_previous_export(
    spark, data_dir, sample_dir, out_dir
):
    exports.panel_csv_round_trip(spark, sample_dir, out_dir)
    append_rows(
        data_dir,
        "monthly_rows",
        [
            load("2020-01", 0.1 + 0.2),
            load("2020-03", 5e-324),
            load("2020-04", float("inf")),
        ],
    )
    assert select_sorted(
        exports.panel_csv_round_trip(spark, data_dir, out_dir),
        "time",
        "year_minus_1_yield",
    ) == [
        ("2020-01-01", 0.1 + 0.2),
        ("2020-02-01", None),
        ("2020-03-01", 5e-324),
        ("2020-04-01", None),
    ]
    [csv_path] = Path(out_dir, "panel_csv").glob("*/*.csv")
    header, _, empty_month, *_ = csv_path.read_text().splitlines()
    assert header.split(",") == ["series_id", "crop", "time", *VALUE_COLUMNS]
    assert empty_month == "1,cotton,2020-02-01" + "," * 12
