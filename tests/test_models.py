"""Check model fits against dense reference solutions and evaluate trained models on held-out seasons."""

import math
import random

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cropledger.models import trends
from cropledger.models.trends import HUBER_THRESHOLD, fit_huber_regressions
from cropledger.plans.forecast import yields
from tests.rows import load, make_may_report
from tests.support import append_rows, month, select_sorted, run_statement


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.one_of(st.floats(-30, 30), st.sampled_from([0.0, 0.1, 6.5, 8.8])),
        min_size=2,
        max_size=40,
    )
)
def test_huber_fit_has_zero_gradient(targets):
    scaled_time = np.linspace(0, 1, len(targets))
    design = np.stack([1 - scaled_time, scaled_time], axis=1)
    residual = (
        np.array(targets)
        - design @ fit_huber_regressions(design[None], np.array([targets]))[0]
    )
    assert design.T @ residual.clip(-HUBER_THRESHOLD, HUBER_THRESHOLD) == pytest.approx(
        [0, 0], abs=1e-9
    )


def test_robust_trends_minimize_huber_loss_for_every_sample_series(spark, sample_dir):
    annual_pdf = run_statement("annual_final", sample_dir).to_pandas(
        date_as_object=False
    )
    rows_by_series = {
        key: rows
        for key, rows in annual_pdf[annual_pdf["yield"] > 0].groupby(
            ["series_id", "crop"]
        )
        if len(rows) >= 10
    }
    fitted = yields.robust_yield_trend(spark, sample_dir).collect()
    assert {(row.series_id, row.crop) for row in fitted} == set(rows_by_series)
    for row in fitted:
        observed_pdf = rows_by_series[row.series_id, row.crop]
        year = observed_pdf["report_month"].dt.year
        assert (row.seasons, row.first_year, row.last_year) == (
            len(observed_pdf),
            year.min(),
            year.max(),
        )
        log_trend = np.interp(
            year,
            [row.first_year, row.last_year],
            np.log([row.first_trend, row.last_trend]),
        )
        clipped_residual = (np.log(observed_pdf["yield"]) - log_trend).clip(
            -HUBER_THRESHOLD, HUBER_THRESHOLD
        )
        assert [
            clipped_residual.sum(),
            (clipped_residual * (year - year.min())).sum(),
        ] == pytest.approx([0, 0], abs=1e-8)


def test_imputed_yields_match_dense_least_squares_where_estimable(spark, data_dir):
    rng = random.Random(8)
    years = range(2000, 2012)
    # Series IDs below 10 are observed only before 2005 and the rest only after it; 2005 has no observations.
    observed = {
        (series_id, year): rng.uniform(20, 900)
        for series_id in range(20)
        for year in (years[:5] if series_id < 10 else years[6:])
        if rng.random() < 0.6
    }
    cells = [(series_id, year) for series_id in range(21) for year in years]
    reports = [
        make_may_report(
            year, 1, 1, observed.get((n, year), rng.choice([None, 0, -1])), series_id=n
        )
        for n, year in cells
    ]
    append_rows(
        data_dir,
        "monthly_rows",
        [*reports, make_may_report(2000, 1, 1, None, crop="corn")],
    )

    def one_hot_encode(series_id: int, year: int) -> list[float]:
        return [float(series_id == n) for n in range(21)] + [
            float(year == other) for other in years
        ]

    design = np.array([one_hot_encode(*cell) for cell in observed])
    pseudoinverse = np.linalg.pinv(design)
    expected = []
    for cell in (cell for cell in cells if cell not in observed):
        features = np.array(one_hot_encode(*cell))
        is_estimable = np.allclose(features @ pseudoinverse @ design, features)
        fitted = math.exp(features @ pseudoinverse @ np.log(list(observed.values())))
        expected.append(pytest.approx(fitted, rel=1e-10) if is_estimable else None)
    imputed = select_sorted(
        yields.yield_gap_imputation(spark, data_dir),
        "crop",
        "series_id",
        "season",
        "imputed_yield",
    )
    assert 0 < sum(value is None for value in expected) < len(expected)
    assert [row[-1] for row in imputed] == [None, *expected]


def test_yield_model_outperforms_august_projection(spark, sample_dir, out_dir):
    holdout_pdf = yields.final_yield_model(spark, sample_dir, out_dir).toPandas()
    predictions_pdf = holdout_pdf[["august_yield", "predicted_yield"]]
    august_error, model_error = (
        predictions_pdf.div(holdout_pdf.final_yield, axis=0).sub(1).abs().median()
    )
    assert (
        len(holdout_pdf) >= 100
        and holdout_pdf.season_year.min() == 2016
        and model_error < 0.8 * august_error
    )
    assert select_sorted(
        spark.read.parquet(f"{out_dir}/yield_model_error"),
        "predictor",
        "median_relative_error",
    ) == [
        ("august_projection", pytest.approx(august_error)),
        ("model", pytest.approx(model_error)),
    ]


def test_abandonment_model_outperforms_constant_baseline(spark, sample_dir, out_dir):
    holdout_pdf = yields.high_abandonment_model(spark, sample_dir, out_dir).toPandas()
    errors = dict(
        select_sorted(
            spark.read.parquet(f"{out_dir}/abandonment_model_error"),
            "predictor",
            "mean_squared_error",
        )
    )
    assert holdout_pdf.probability.between(0, 1).all()
    assert errors["model"] == pytest.approx(
        ((holdout_pdf.probability - holdout_pdf.high_abandonment) ** 2).mean()
    )
    assert errors["model"] < 0.7 * errors["training_share"]


@pytest.mark.parametrize(
    "job", [yields.final_yield_model, yields.high_abandonment_model]
)
def test_forecasts_do_not_leak_data_published_after_august(
    spark, sample_dir, data_dir, job
):
    loads = pq.read_table(f"{sample_dir}/monthly_rows.parquet")
    is_after_cutoff = pc.greater(loads["report_month"], month("2016-08"))
    append_rows(data_dir, "monthly_rows", loads.filter(pc.invert(is_after_cutoff)))
    keys = loads.filter(is_after_cutoff).select(
        ["row_id", "series_id", "crop", "report_month"]
    )
    append_rows(
        data_dir,
        "monthly_rows",
        [load("2000-01", 7.0) | key for key in keys.to_pylist()],
    )
    original, altered = (
        {
            row[:2]: row[-1]
            for row in select_sorted(
                job(spark, input_dir).where("season_year = 2016"), "*"
            )
        }
        for input_dir in (sample_dir, data_dir)
    )
    assert original and {key: altered[key] for key in original} == pytest.approx(
        original, rel=1e-6
    )


def test_forecasts_with_insufficient_training_data(spark, data_dir):
    append_rows(
        data_dir,
        "monthly_rows",
        [load("2020-08", 5.0), make_may_report(2021, 10, 1, 6)],
    )
    assert select_sorted(
        yields.final_yield_model(spark, data_dir), "predicted_yield"
    ) == [(5.0,)]
    assert select_sorted(
        yields.high_abandonment_model(spark, data_dir),
        "high_abandonment",
        "probability",
    ) == [(True, 0.5)]
    append_rows(
        data_dir,
        "monthly_rows",
        [load("2000-08", 4.0), make_may_report(2001, 20, 17, 6)],
    )
    assert select_sorted(
        yields.final_yield_model(spark, data_dir), "predicted_yield"
    ) == [(pytest.approx(7.5),)]
    assert select_sorted(
        yields.high_abandonment_model(spark, data_dir), "probability"
    ) == [(0.0,)]


def test_clusters_are_compact_and_numbered_by_min_series_id(spark, samples, out_dir):
    large_dir = str(samples / "sf0.1")
    annual_pdf = run_statement("annual_final", large_dir).to_pandas(
        date_as_object=False
    )
    annual_pdf = annual_pdf[annual_pdf["yield"] > 0].assign(
        year=annual_pdf["report_month"].dt.year
    )
    yields_pdf = annual_pdf.pivot(
        index=["crop", "series_id"], columns="year", values="yield"
    )
    yields_pdf = yields_pdf.reindex(columns=range(2015, 2026))
    changes_pdf = (
        (yields_pdf / yields_pdf.shift(axis=1) - 1)
        .drop(columns=2015)
        .clip(-0.3, 0.3)
        .dropna(thresh=8)
    )

    clusters_pdf = (
        yields.series_clusters(spark, large_dir, out_dir)
        .toPandas()
        .set_index(["crop", "series_id"])
        .sort_index()
    )
    assert (
        clusters_pdf["known_changes"].to_dict() == changes_pdf.count(axis=1).to_dict()
    )
    features_pdf = changes_pdf.fillna(0)
    by_cluster = features_pdf.groupby(["crop", clusters_pdf["cluster_no"]])
    within_sum_squares = (
        ((features_pdf - by_cluster.transform("mean")) ** 2)
        .sum(axis=1)
        .groupby("crop")
        .sum()
    )
    total_sum_squares = (
        ((features_pdf - features_pdf.groupby("crop").transform("mean")) ** 2)
        .sum(axis=1)
        .groupby("crop")
        .sum()
    )
    assert (within_sum_squares < 0.6 * total_sum_squares).all()
    assert all(
        list(labels.unique()) == [1, 2, 3, 4]
        for _, labels in clusters_pdf.groupby("crop")["cluster_no"]
    )
    means = select_sorted(
        spark.read.parquet(f"{out_dir}/cluster_means"),
        "crop",
        "cluster_no",
        "report_year",
        "mean_change",
    )
    assert [row[-1] for row in means] == pytest.approx(
        list(by_cluster.mean().to_numpy().ravel())
    )


def test_crop_with_fewer_series_than_clusters(spark, data_dir):
    append_rows(
        data_dir,
        "monthly_rows",
        [
            make_may_report(year, 1, 1, 5, series_id=n)
            for year in range(2015, 2026)
            for n in (4, 3)
        ],
    )
    assert select_sorted(
        yields.series_clusters(spark, data_dir), "series_id", "cluster_no"
    ) == [(3, 1), (4, 1)]


def test_huber_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(trends, "_MAX_NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError):
        fit_huber_regressions(
            np.array([[[1.0, 0.0], [0.5, 0.5], [0.0, 1.0]]]),
            np.array([[1.0, 9.0, 2.0]]),
        )


def test_yield_model_learns_from_large_revisions(spark, data_dir):
    rows = []
    for series_id in range(6):
        for year in (2012, 2013, 2014, 2016):
            august_report = load(
                f"{year}-08",
                100,
                series_id=series_id,
                current_year_last_month_yield=98 + series_id,
            )
            rows += [
                august_report,
                make_may_report(
                    year + 1, 1, 1, 295 + series_id + year % 5, series_id=series_id
                ),
            ]
    append_rows(data_dir, "monthly_rows", rows)
    assert (
        select_sorted(yields.final_yield_model(spark, data_dir), "predicted_yield")
        == [(pytest.approx(300, abs=10),)] * 6
    )
