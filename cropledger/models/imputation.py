"""Imputation of missing yields with a two-way fixed effects model: log yield = series effect + season effect.

The number of series is unbounded, but there is only one season per year. A series' least-squares effect
is its mean residual, so the series effects can be eliminated exactly: each series contributes a term to a
small linear system in the season effects alone. Spark sums those terms, and one task per crop solves the system.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, year

from cropledger.domain import PAIR_KEY, SEASON_KEY

_TERMS_SCHEMA = "crop string, year int, other_year int, weight double, target double"
_EFFECTS_SCHEMA = "crop string, year int, effect double, component int"


def impute_yields(annual_df: DataFrame) -> DataFrame:
    """Return the fitted yield for each annual row whose yield is null or non-positive.

    The fitted yield is null unless the row's series and season are in the same connected component of observations.
    """
    pairs = (
        annual_df.withColumn("year", year("report_month"))
        .groupBy(PAIR_KEY)
        .agg(
            expr(
                "collect_list(struct(year, ln(yield) AS level)) FILTER (WHERE yield > 0) AS seen"
            ),
            expr(
                "collect_list(struct(year, season)) FILTER (WHERE yield IS NULL OR yield <= 0) AS gaps"
            ),
        )
    )
    season_effects = (
        pairs.where("size(seen) > 0")
        .selectExpr("crop", "seen.year AS years", "seen.level AS levels")
        .mapInPandas(_build_equation_terms, _TERMS_SCHEMA)
        .groupBy("crop", "year", "other_year")
        .agg(expr("sum(weight) AS weight"), expr("sum(target) AS target"))
        .groupBy("crop")
        .applyInPandas(_solve_season_effects, _EFFECTS_SCHEMA)
        .groupBy("crop")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(year, struct(effect, component)))) AS fit"
            )
        )
    )
    # Safe to broadcast: one row per crop, with one map entry per year.
    fitted_df = pairs.join(broadcast(season_effects), "crop", "left")
    residual_sum = "aggregate(seen, 0D, (total, point) -> total + point.level - fit[point.year].effect)"
    is_connected = "fit[year].component = fit[get(seen, 0).year].component"
    return (
        fitted_df.withColumn(
            "own_effect", expr(f"try_divide({residual_sum}, size(seen))")
        )
        .selectExpr("*", "inline(gaps)")
        .selectExpr(
            *SEASON_KEY,
            f"IF({is_connected}, exp(own_effect + fit[year].effect), NULL) AS imputed_yield",
        )
    )


def _build_equation_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's partial normal equations: a year-by-year matrix, with the right-hand side on diagonal rows."""
    for batch in batches:
        for crop, series in batch.groupby("crop"):
            counts = series["years"].map(len).to_numpy()
            series_idx = np.repeat(np.arange(len(series)), counts)
            years, year_idx = np.unique(
                np.concatenate(series["years"].to_list()), return_inverse=True
            )
            log_yields = np.concatenate(series["levels"].to_list())
            observed = np.zeros((len(series), len(years)))
            observed[series_idx, year_idx] = 1
            weights = np.diag(observed.sum(axis=0)) - observed.T @ (
                observed / counts[:, None]
            )
            targets = np.bincount(
                year_idx,
                log_yields - (np.bincount(series_idx, log_yields) / counts)[series_idx],
            )
            yield pd.DataFrame(
                {
                    "crop": crop,
                    "year": years.repeat(len(years)),
                    "other_year": np.tile(years, len(years)),
                    "weight": weights.ravel(),
                    "target": np.diag(targets).ravel(),
                }
            )


def _solve_season_effects(terms: pd.DataFrame) -> pd.DataFrame:
    """Solve for one crop's season effects. Seasons not connected through any series get different components."""
    matrix = terms.pivot(index="year", columns="other_year", values="weight").fillna(
        0.0
    )
    weights = matrix.to_numpy()
    identity = np.eye(len(weights), dtype=bool)
    component = np.linalg.matrix_power((weights != 0) | identity, len(weights)).argmax(
        axis=1
    )
    # Effects are identified only up to a constant per component, so fix each component's first effect at zero.
    constraints = np.diag(component == np.arange(len(weights)))
    effects = np.linalg.solve(
        weights + constraints, terms.groupby("year")["target"].sum().to_numpy()
    )
    crop = terms["crop"].iloc[0]
    return pd.DataFrame(
        {"crop": crop, "year": matrix.index, "effect": effects, "component": component}
    )
