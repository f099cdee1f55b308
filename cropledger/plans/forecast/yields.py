"""Models of the official yields and abandonment rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cropledger.models import august, clusters, imputation, trends
from cropledger.plans.compare.annual import derive_annual
from cropledger.plans.panel.checks import read_latest_rows
from cropledger.session import materialize
from cropledger.sources.output import Output

# Forecast models are trained on the seasons before this year and evaluated on the rest.
FIRST_HOLDOUT_YEAR = 2016

CLUSTER_YEARS = range(2016, 2026)


def yield_trend_backtest(
    spark: SparkSession, data_dir: str, least_prior_seasons: int = 5
) -> DataFrame:
    """Compare each season's yield with the forecast from a linear trend fitted to the prior seasons."""
    return trends.backtest_linear_trend(
        derive_annual(spark, data_dir), least_prior_seasons
    )


def robust_yield_trend(
    spark: SparkSession, data_dir: str, least_seasons: int = 10
) -> DataFrame:
    """Fit a long-term yield trend per series/crop pair that is robust to droughts and mis-scaled values.

    The trend is linear in log yield and is reported as the fitted yields for the first and last
    year.
    """
    return trends.fit_robust_trend(derive_annual(spark, data_dir), least_seasons)


def yield_gap_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing official yield from its series' level and the other series' yields that season.

    No estimate is produced unless a chain of observed yields connects the series to the season.
    """
    return imputation.impute_yields(derive_annual(spark, data_dir))


def final_yield_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_held_out_year: int = FIRST_HOLDOUT_YEAR,
) -> DataFrame:
    """Predict each holdout season's official yield as of August.

    Saves the model under ``yield_models``, and writes its error and the August baseline's to ``yield_model_error``.
    """
    output = Output(spark, out_dir)
    train, test = _split_train_test(
        august.build_yield_examples(read_latest_rows(spark, data_dir)),
        first_held_out_year,
    )
    predictions = august.predict_final_yields(
        train, test, output.path(f"yield_models/{output.run_id}")
    )
    output.write("yield_model_error", august.evaluate_yield_predictions(predictions))
    return predictions


def high_abandonment_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_held_out_year: int = FIRST_HOLDOUT_YEAR,
) -> DataFrame:
    """Predict each holdout season's probability of high abandonment as of August.

    Saves the model under ``abandonment_models``, and writes its error and a constant baseline's to
    ``abandonment_model_error``.
    """
    output = Output(spark, out_dir)
    train, test = _split_train_test(
        august.build_abandonment_examples(read_latest_rows(spark, data_dir)),
        first_held_out_year,
    )
    model_path = output.path(f"abandonment_models/{output.run_id}")
    predictions = august.predict_high_abandonment(train, test, model_path)
    output.write(
        "abandonment_model_error", august.evaluate_abandonment_predictions(predictions)
    )
    return predictions.drop("training_share")


def series_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cluster_count: int = 4,
    least_known_changes: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Cluster each crop's series by their recent yield changes. Writes ``cluster_means``."""
    changes = clusters.compute_yield_changes(
        derive_annual(spark, data_dir), CLUSTER_YEARS, least_known_changes
    )
    clustered = clusters.cluster_series(materialize(changes), cluster_count, seed)
    Output(spark, out_dir).write(
        "cluster_means", clusters.compute_cluster_means(clustered, CLUSTER_YEARS)
    )
    return clustered.drop("changes")


def _split_train_test(
    examples: DataFrame, first_held_out_year: int
) -> tuple[DataFrame, DataFrame]:
    examples = materialize(examples)
    is_holdout = col("season_year") >= first_held_out_year
    return examples.filter(~is_holdout), examples.filter(is_holdout)
