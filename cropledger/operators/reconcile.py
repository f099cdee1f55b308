"""Reconcile derived annual figures against those published in independent yearbooks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from cropledger.domain import MEASURES, SEASON_KEY
from cropledger.functions.numbers import abandonment_rate, finite, settled
from cropledger.functions.reshape import select_by_label
from cropledger.operators.ranking import get_latest_per_key

# Yearbooks publish rounded figures, and a rate recomputed from rounded areas is off by up to half a point.
DEFAULT_TOLERANCE = 0.5

FIGURE_KEY = [*SEASON_KEY, "statistic"]
DERIVED_STATISTICS = (*MEASURES, "abandonment")
RECONCILIATION_SCHEMA = """
    series_id bigint, crop string, season string, statistic string, published double,
    preliminary boolean, derived double, difference double, verdict string"""

# Yield units per production unit. Cotton yield is in pounds and its production is in 480-pound bales.
YIELD_UNITS_PER_PRODUCTION_UNIT = {"corn": 1, "cotton": 480, "soybean": 1}

# Maps each count column to the verdict it counts.
_VERDICT_COUNTS = {
    "matches": "match",
    "mismatches": "mismatch",
    "excused": "preliminary",
}


def reconcile(
    annual_figures: DataFrame,
    published_figures: DataFrame,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Compare the latest edition of each published figure with its derived value and assign a ``verdict``.

    The verdict is ``unmatched`` if there is no derived value and ``match`` if the difference is within
    tolerance. Otherwise it is ``preliminary`` for figures flagged as preliminary and ``mismatch`` for the rest.
    """
    derived_value = select_by_label(
        "statistic", {name: name for name in DERIVED_STATISTICS}
    )
    return _compare_figures(
        annual_figures, published_figures, derived_value, lit(tolerance)
    )


def reconcile_production(
    annual_figures: DataFrame, published_figures: DataFrame, relative_tolerance: float
) -> DataFrame:
    """Reconcile published production against harvested area times yield, as in :func:`reconcile`."""
    derived_value = expr("harvested_area * yield") / select_by_label(
        "crop", YIELD_UNITS_PER_PRODUCTION_UNIT
    )
    published_production = published_figures.filter("statistic = 'production'")
    return _compare_figures(
        annual_figures,
        published_production,
        derived_value,
        F.abs("published") * relative_tolerance,
    )


def _compare_figures(
    annual_figures: DataFrame,
    published_figures: DataFrame,
    derived_value: Column,
    tolerance: Column,
) -> DataFrame:
    comparison = (
        get_latest_per_key(published_figures, FIGURE_KEY, "published_on", "figure_id")
        .withColumn("published", finite("amount"))
        .join(annual_figures, SEASON_KEY, "left")
        .select(*FIGURE_KEY, "published", "preliminary", derived_value.alias("derived"))
        .withColumn("difference", settled(expr("derived - published")))
    )
    verdict = (
        when(isnull("difference"), "unmatched")
        .when(F.abs("difference") <= tolerance, "match")
        .when(col("preliminary"), "preliminary")
        .otherwise("mismatch")
    )
    return comparison.withColumn("verdict", verdict)


def with_verdict_counts(
    annual_figures: DataFrame, reconciliation: DataFrame
) -> DataFrame:
    """Add the counts of ``match``, ``mismatch`` and ``preliminary`` verdicts to each annual row."""
    counts = reconciliation.groupBy(SEASON_KEY).agg(*_count_verdicts())
    return annual_figures.join(counts, SEASON_KEY, "left").selectExpr(
        *annual_figures.columns,
        *(f"int(coalesce({name}, 0)) AS {name}" for name in _VERDICT_COUNTS),
    )


def score(reconciliation: DataFrame) -> DataFrame:
    """Roll up verdict counts by crop and statistic, by crop, and overall; rolled-up dimensions are labeled ``all``."""
    rollup_counts = reconciliation.rollup("crop", "statistic").agg(
        expr("count(*) AS figures"),
        *_count_verdicts(),
        expr("count_if(verdict = 'unmatched') AS unmatched"),
        expr(
            "count(DISTINCT IF(verdict = 'mismatch', series_id, NULL)) AS failing_series"
        ),
    )
    return rollup_counts.selectExpr(
        "coalesce(crop, 'all') AS crop",
        "coalesce(statistic, 'all') AS statistic",
        "figures",
        *_VERDICT_COUNTS,
        "unmatched",
        "try_divide(matches, matches + mismatches) AS match_rate",
        "failing_series",
    )


def check_editions(
    published_figures: DataFrame, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Check, per edition and season, that the published abandonment rate is consistent with the published areas."""
    editions = (
        published_figures.withColumn("amount", finite("amount"))
        .groupBy(*SEASON_KEY, "published_on")
        .agg(
            *(
                expr(
                    f"max_by(amount, figure_id) FILTER (WHERE statistic = '{name}') AS {name}"
                )
                for name in ("planted_area", "harvested_area", "abandonment")
            )
        )
    )
    return editions.withColumn(
        "recomputed", abandonment_rate("planted_area", "harvested_area")
    ).withColumn(
        "consistent", F.abs(settled(expr("recomputed - abandonment"))) <= tolerance
    )


def _count_verdicts() -> list[Column]:
    return [
        expr(f"count_if(verdict = '{verdict}') AS {name}")
        for name, verdict in _VERDICT_COUNTS.items()
    ]
