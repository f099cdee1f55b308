import pytest

from cropledger.plans.compare import annual, verification
from tests.rows import make_figure, load, make_may_report
from tests.support import utc_timestamp, append_rows, month, select_sorted

# U.S. cotton figures from each May report: report year, planted area, harvested area and yield.
MAY_REPORTS = [
    (1991, 12.35, 11.73, 634),
    (1992, 14.05, 12.96, 652),
    (1993, 13.24, 11.14, 699),
    (1994, 13.44, 12.79, 606),
    (1995, 13.73, 13.33, 708),
]

# U.S. cotton figures from a published yearbook: season, planted area, harvested area and abandonment.
YEARBOOK = [
    ("2020/21", 12.1, 8.2, 32.1),
    ("2021/22", 11.2, 10.3, 8.4),
    ("2022/23", 13.7, 7.3, 47.0),
    ("2023/24", 10.2, 6.4, 37.1),
    ("2024/25", 11.2, 8.3, 26.0),
]


def test_annual_figures_match_known_seasons(spark, data_dir):
    append_rows(
        data_dir, "monthly_rows", [make_may_report(*report) for report in MAY_REPORTS]
    )
    assert select_sorted(
        annual.annual_final(spark, data_dir), "season", "yield_change", "abandonment"
    ) == [
        ("1990/91", None, pytest.approx(5.020242914979756)),
        ("1991/92", 18, pytest.approx(7.758007117437726)),
        ("1992/93", 47, pytest.approx(15.861027190332322)),
        ("1993/94", -93, pytest.approx(4.836309523809524)),
        ("1994/95", 102, pytest.approx(2.9133284777858703)),
    ]


def test_yearbook_figures_are_consistent_within_tolerance(spark, data_dir):
    statistics = ("planted_area", "harvested_area", "abandonment")
    for season, *amounts in YEARBOOK:
        append_rows(
            data_dir,
            "published_figures",
            [
                make_figure(season, *pair)
                for pair in zip(statistics, amounts, strict=True)
            ],
        )
    assert (
        select_sorted(verification.published_self_check(spark, data_dir), "consistent")
        == [(True,)] * 5
    )
    strict_df = verification.published_self_check(spark, data_dir, tolerance=0.3)
    assert select_sorted(strict_df.filter("NOT consistent"), "season") == [("2021/22",)]


def test_annual_final_covers_every_may_and_overwrites_only_selected_crop(
    spark, data_dir, out_dir
):
    append_rows(
        data_dir,
        "monthly_rows",
        [
            load("1998-06"),
            make_may_report(2000, 0, 1, 5),
            make_may_report(2002, 2, 1, 7),
            load("2003-05", None),
        ],
    )
    append_rows(
        data_dir,
        "monthly_rows",
        [load("2000-06", series_id=2), load("2001-04", series_id=2)],
    )
    append_rows(data_dir, "monthly_rows", [make_may_report(2000, 1, 1, 1, crop="corn")])
    annual.annual_final(spark, data_dir, out_dir)
    append_rows(
        data_dir,
        "monthly_rows",
        [
            make_may_report(2000, 1, 1, 2, crop="corn", loaded_at=utc_timestamp(1)),
            make_may_report(2010, 1, 1, 1),
        ],
    )
    assert select_sorted(
        annual.annual_final(spark, data_dir, out_dir, crops=["corn"]), "yield"
    ) == [(2.0,)]
    cotton_df = spark.read.parquet(f"{out_dir}/annual_final/crop=cotton")
    assert select_sorted(
        cotton_df, "season", "yield", "yield_change", "abandonment"
    ) == [
        ("1998/99", None, None, None),
        ("1999/00", 5.0, None, None),
        ("2000/01", None, None, None),
        ("2001/02", 7.0, None, 50.0),
        ("2002/03", None, None, None),
    ]


def test_reconciliation_assigns_verdicts_and_writes_mismatches(
    spark, data_dir, out_dir
):
    append_rows(data_dir, "monthly_rows", [make_may_report(2021, 1.1, 1.1, 800)])
    figures = [
        make_figure("2020/21", "planted_area", 0.6),
        make_figure("2020/21", "harvested_area", 1.7),
        make_figure("2020/21", "yield", 790, preliminary=True),
        make_figure("2020/21", "abandonment", None),
        make_figure("2020/21", "abandonment", 0, published_on=month("2022-02")),
        make_figure("2020/21", "production", 1),
        make_figure("20/21", "yield", 800),
    ]
    append_rows(data_dir, "published_figures", figures)
    assert select_sorted(
        verification.reconcile_published(spark, data_dir, out_dir),
        "season",
        "statistic",
        "verdict",
    ) == [
        ("20/21", "yield", "unmatched"),
        ("2020/21", "abandonment", "unmatched"),
        ("2020/21", "harvested_area", "mismatch"),
        ("2020/21", "planted_area", "match"),
        ("2020/21", "production", "unmatched"),
        ("2020/21", "yield", "preliminary"),
    ]
    assert select_sorted(spark.read.parquet(f"{out_dir}/mismatches"), "statistic") == [
        ("harvested_area",)
    ]


def test_chart_labels_handle_rounding_ties_zero_and_overflow(spark, data_dir):
    seasons = [
        (32, 31, -7.9),
        (32, 29, 2.0**63),
        (1e6, 1e6 + 1, 1e300),
        (1, 1001, None),
        (None, 1, 0.5),
    ]
    append_rows(
        data_dir,
        "monthly_rows",
        [make_may_report(2000 + n, *values) for n, values in enumerate(seasons)],
    )
    assert select_sorted(
        annual.abandonment_chart_data(spark, data_dir),
        "bar_x",
        "bar_label",
        "tick_label",
    ) == [
        (0, "3.12", "1999/00"),
        (1, "9.38", None),
        (2, "0.00", "2001/02"),
        (3, "-100000.00", None),
        (4, None, "2003/04"),
    ]
    labels = select_sorted(
        annual.yield_chart_data(spark, data_dir),
        "report_month",
        "yield_label",
        "label_y",
    )
    assert [row[1:] for row in labels] == [
        (-7, 3),
        (None, None),
        (None, None),
        (None, None),
        (0, 10),
    ]
