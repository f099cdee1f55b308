"""Jobs for the annual table, its totals and its chart data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cropledger.domain import CROPS
from cropledger.operators import annual, charts
from cropledger.operators.panel import PANEL_SCHEMA
from cropledger.sources.output import Output
from cropledger.sources.tables import read_table


def derive_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual table as a lazy DataFrame for downstream jobs."""
    return annual.compute_annual_figures(
        annual.build_annual_basis(read_table(spark, data_dir, "monthly_rows"))
    )


def annual_final(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crops: Sequence[str] = CROPS,
) -> DataFrame:
    """Write ``annual_final``: each season's official areas and yield, with abandonment and yield change."""
    return Output(spark, out_dir).write_crops(
        "annual_final", derive_annual(spark, data_dir), crops
    )


def write_annual_from_stored_panel(
    output: Output, crops: Sequence[str] = CROPS
) -> DataFrame:
    """Write ``annual_final`` from the ``monthly_panel`` in ``output``, using its bucketing to avoid a shuffle."""
    figures = annual.compute_annual_figures(
        output.read_bucketed("monthly_panel", PANEL_SCHEMA, crops)
    )
    layouts = output.layouts("monthly_panel", crops)
    if layouts:
        return output.write_bucketed(
            "annual_final", figures, max(layouts.values()), crops
        )
    return output.write_crops("annual_final", figures, crops)


def crop_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the official figures of all series per crop and season.

    Only series with all three figures positive are included. Yield is weighted by harvested area.
    """
    return annual.compute_season_totals(derive_annual(spark, data_dir))


def area_chart_data(
    spark: SparkSession, data_dir: str, first_year: int = 2016
) -> DataFrame:
    """Return labelled line chart data for planted and harvested areas from ``first_year`` onward."""
    return charts.build_area_points(derive_annual(spark, data_dir), first_year)


def yield_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled line chart data for the yields of all seasons."""
    return charts.build_yield_points(derive_annual(spark, data_dir))


def abandonment_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled bar chart data for the abandonment rates of all seasons."""
    return charts.build_abandonment_bars(derive_annual(spark, data_dir))
