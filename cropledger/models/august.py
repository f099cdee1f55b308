"""Forecasts of end-of-season yield and abandonment as of the August report.

Projections converge on the final figure too slowly, so revisions since May are predictive of later
revisions. Both models use them as features, and no feature uses data published after August.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    when,
    year,
)

from cropledger.domain import MEASURES, PAIR_KEY, SEASON_START_MONTH
from cropledger.functions.numbers import abandonment_rate, settled
from cropledger.operators.medians import aggregate_with_median
from cropledger.operators.panel import build_pair_month_window

AUGUST = 8
EXAMPLE_KEY = [*PAIR_KEY, "season_year"]

# A season is labelled high-abandonment if more than this percentage of the planted area is abandoned.
HIGH_ABANDONMENT_PERCENT = 15

# Outlier features (a yield that doubles or halves, or a rate outside this range) fall back to the next best value.
_MAX_LOG_CHANGE = 0.69
_VALID_ABANDONMENT_RANGE = (0, 85)


def build_yield_examples(current_df: DataFrame) -> DataFrame:
    """Return seasons with positive August and final yields, with the ``inputs`` for predicting the final yield."""
    since_july, since_may = (
        _null_outside_range(
            expr(f"ln(try_divide(august.yield, {month}.yield))"),
            -_MAX_LOG_CHANGE,
            _MAX_LOG_CHANGE,
        )
        for month in ("july", "may")
    )
    return (
        _build_season_measures(current_df)
        .filter("august.yield > 0 AND final.yield > 0")
        .select(
            *EXAMPLE_KEY,
            expr("august.yield AS august_yield"),
            expr("final.yield AS final_yield"),
            array(
                _coalesce_or_zero(since_july, since_may),
                _coalesce_or_zero(since_may, since_july),
            ).alias("inputs"),
        )
    )


def predict_final_yields(
    training_df: DataFrame, examples: DataFrame, model_path: str
) -> DataFrame:
    """Train and save a model, then use the saved model to add ``predicted_yield`` to ``examples``.

    All training examples are used; the Huber loss makes the fit robust to outliers such as a dropped
    decimal point. If the training set is empty, the prediction falls back to the August projection.
    """
    labelled_df = training_df.select(
        _build_feature_vector(), expr("ln(final_yield) - ln(august_yield) AS label")
    )
    if labelled_df.isEmpty():
        return examples.withColumn("predicted_yield", col("august_yield")).drop(
            "inputs"
        )
    LinearRegression(loss="huber", regParam=1e-4, tol=1e-4).fit(labelled_df).save(
        model_path
    )
    scored_df = LinearRegressionModel.load(model_path).transform(
        examples.select("*", _build_feature_vector())
    )
    return scored_df.selectExpr(
        *examples.drop("inputs").columns,
        "august_yield * exp(prediction) AS predicted_yield",
    )


def evaluate_yield_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the median relative error of the model and of the August projection baseline."""
    errors = predictions.selectExpr(
        "final_yield",
        "stack(2, 'model', predicted_yield, 'august_projection', august_yield) AS (predictor, guess)",
    ).withColumn("error", expr("abs(guess / final_yield - 1)"))
    summary = aggregate_with_median(
        errors, ["predictor"], "error", expr("count(*) AS examples")
    )
    return summary.withColumnRenamed("median", "median_relative_error")


def build_abandonment_examples(current_df: DataFrame) -> DataFrame:
    """Return seasons with positive August areas and a final rate, with ``inputs`` for predicting high abandonment."""
    august_rate, july_rate, may_rate = (
        _null_outside_range(
            abandonment_rate(f"{month}.planted_area", f"{month}.harvested_area"),
            *_VALID_ABANDONMENT_RANGE,
        )
        for month in ("august", "july", "may")
    )
    features = (
        _coalesce_or_zero(august_rate, july_rate, may_rate),
        _coalesce_or_zero(august_rate - july_rate, august_rate - may_rate),
        _coalesce_or_zero(august_rate - may_rate, august_rate - july_rate),
    )
    is_high = (
        settled(abandonment_rate("final.planted_area", "final.harvested_area"))
        > HIGH_ABANDONMENT_PERCENT
    )
    return (
        _build_season_measures(current_df)
        .filter("august.planted_area > 0 AND august.harvested_area > 0")
        .select(
            *EXAMPLE_KEY,
            is_high.alias("high_abandonment"),
            array(*features).alias("inputs"),
        )
        .filter("high_abandonment IS NOT NULL")
    )


def predict_high_abandonment(
    training_df: DataFrame, examples: DataFrame, model_path: str
) -> DataFrame:
    """Train and save a model, then add the saved model's ``probability`` and the ``training_share`` base rate.

    Unless both classes occur in ``training_df``, the probability falls back to the base rate.
    """
    labelled_df = training_df.select(
        _build_feature_vector(), expr("double(high_abandonment) AS label")
    )
    base_rate = labelled_df.selectExpr("coalesce(avg(label), 0.5D)").first()[0]
    examples = examples.withColumn("training_share", lit(base_rate))
    if base_rate in (0, 1) or labelled_df.isEmpty():
        return examples.withColumn("probability", lit(base_rate)).drop("inputs")
    LogisticRegression(regParam=1e-3, tol=1e-4).fit(labelled_df).save(model_path)
    scored_df = LogisticRegressionModel.load(model_path).transform(
        examples.select("*", _build_feature_vector())
    )
    probability = vector_to_array(scored_df["probability"])[1]
    return scored_df.select(
        *examples.drop("inputs").columns, probability.alias("probability")
    )


def evaluate_abandonment_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the mean squared error of the model and of a baseline that always predicts the training base rate."""
    unpivoted_df = predictions.selectExpr(
        "high_abandonment",
        "stack(2, 'model', probability, 'training_share', training_share) AS (predictor, guess)",
    )
    return unpivoted_df.groupBy("predictor").agg(
        expr("count(*) AS examples"),
        expr("avg(pow(guess - int(high_abandonment), 2)) AS mean_squared_error"),
    )


def _build_season_measures(current_df: DataFrame) -> DataFrame:
    """Return each August report with its ``may``, ``july`` and ``august`` projections and ``final`` measures."""

    def measures_struct(vintage: str) -> Column:
        return expr(
            f"struct({', '.join(f'{vintage}_{name} AS {name}' for name in MEASURES)})"
        )

    def get_may_measures(offset_fn, month_offset: int, vintage: str) -> Column:
        is_expected_month = offset_fn("report_month").over(window) == add_months(
            "report_month", month_offset
        )
        return when(is_expected_month, offset_fn(measures_struct(vintage)).over(window))

    window = build_pair_month_window()
    reports = current_df.filter(
        F.month("report_month").isin(SEASON_START_MONTH, AUGUST)
    ).select(
        *PAIR_KEY,
        "report_month",
        year("report_month").alias("season_year"),
        get_may_measures(
            lag, SEASON_START_MONTH - AUGUST, "current_year_current_month"
        ).alias("may"),
        measures_struct("current_year_last_month").alias("july"),
        measures_struct("current_year_current_month").alias("august"),
        get_may_measures(lead, SEASON_START_MONTH + 12 - AUGUST, "year_minus_1").alias(
            "final"
        ),
    )
    return reports.filter(F.month("report_month") == AUGUST)


def _null_outside_range(
    column: Column, lower_bound: float, upper_bound: float
) -> Column:
    return when(column.between(lower_bound, upper_bound), column)


def _coalesce_or_zero(*columns: Column) -> Column:
    return coalesce(*columns, lit(0.0))


def _build_feature_vector() -> Column:
    return array_to_vector(col("inputs")).alias("features")
