"""Export the panel to CSV files and workbooks."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from cropledger.domain import PAIR_KEY, VALUE_COLUMNS, VALUES_SCHEMA
from cropledger.operators.workbook_files import panel_workbooks
from cropledger.plans.panel.checks import calendar_panel
from cropledger.sources.files import write_files
from cropledger.sources.output import Output

_CSV_SCHEMA = f"series_id bigint, crop string, time string, {VALUES_SCHEMA}"


def panel_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the gap-free panel to ``panel_csv``, check that every row can be read back, and return those rows."""
    output = Output(spark, out_dir)
    with output.replacing("panel_csv") as csv_dir:
        rows_written = _write_panel_csv(calendar_panel(spark, data_dir), csv_dir)
        rows_read = read_panel_csv(spark, csv_dir).count()
        if rows_read != rows_written:
            raise OSError(
                f"{rows_written} rows were written to {csv_dir}, but {rows_read} can be read back"
            )
    return read_panel_csv(spark, output.path("panel_csv"))


def read_panel_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read an exported panel with an explicit schema. Fails on a header mismatch or a malformed record."""
    reader = spark.read.schema(_CSV_SCHEMA).options(
        header=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.option("recursiveFileLookup", True).csv(csv_dir)


def panel_workbook_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_cells: bool = False,
) -> DataFrame:
    """Write each series/crop pair's panel to ``panel_workbooks/SERIES_ID/CROP_FIRSTYEAR_LASTYEAR.xlsx``.

    Returns the file index, which is also written to ``panel_workbook_index``. Each export replaces the
    whole directory, so no stale workbook remains when a pair's year range, and thus its file name, changes.
    If ``date_cells`` is set, months are written as dates instead of text.
    """
    return export_panel_workbooks(
        calendar_panel(spark, data_dir), Output(spark, out_dir), date_cells
    )


def export_panel_workbooks(
    panel: DataFrame, output: Output, date_cells: bool = False
) -> DataFrame:
    """Write any gap-free panel to workbooks, as described in :func:`panel_workbook_export`."""
    with output.replacing("panel_workbooks") as workbook_dir:
        workbook_index = write_files(panel_workbooks(panel, date_cells), workbook_dir)
        return output.write("panel_workbook_index", workbook_index).drop("path")


def _write_panel_csv(panel: DataFrame, csv_dir: str) -> int:
    # Partition by a copy of the crop column so that the original is still written to each file.
    rows = panel.selectExpr(
        *PAIR_KEY, "string(report_month) AS time", *VALUE_COLUMNS, "crop AS for_crop"
    )
    observation = Observation()
    sorted_rows = rows.sortWithinPartitions("for_crop", "series_id", "time")
    observed_rows = sorted_rows.observe(observation, expr("count(*) AS row_count"))
    observed_rows.write.partitionBy("for_crop").csv(csv_dir, header=True)
    return observation.get.get("row_count", 0)
