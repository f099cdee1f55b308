"""End-to-end pipeline from landed pages to reconciled annual figures.

Each stage reads the previous stage's tables and records its counts after writing its own.
Pass the ``run_id`` of an interrupted run to resume from the first incomplete stage.

A run's panel contains only the data saved by that run. A run scoped to a period therefore writes
its panel and verdicts to ``periods/FIRST_LAST``, leaving the full-history tables unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cropledger.domain import PAIR_KEY
from cropledger.operators import reconcile
from cropledger.operators.annual import ANNUAL_SCHEMA
from cropledger.operators.joins import join_aggregate
from cropledger.operators.measures import parse_saved_measures
from cropledger.operators.panel import PANEL_SCHEMA
from cropledger.plans.compare.annual import write_annual_from_stored_panel
from cropledger.plans.compare.verification import verify_annual
from cropledger.plans.download.harvest import (
    OUTCOMES,
    SECTIONS,
    WORKSHEETS,
    DownloadRun,
    DownloadPlanner,
)
from cropledger.plans.parse.build import publish_panel
from cropledger.scope import RunScope
from cropledger.sources.output import Counts, Output
from cropledger.sources.rules import read_label_rules
from cropledger.sources.tables import read_table

STAGES = ("requests", "saves", "panel", "annual", "verification")


class CrawlPipeline:
    """A single pipeline run. Each stage counts its ``rows`` and ``rejects`` (flagged rows or separate records)."""

    def __init__(self, data_dir: str, output: Output, scope: RunScope | None = None):
        self._spark = output.spark
        self._data_dir = data_dir
        self._output = output
        self._harvest = DownloadPlanner(output.spark, data_dir, scope)
        self._crops, period = self._harvest.scope.crops, self._harvest.scope.period
        self._results = (
            Output(output.spark, output.path(f"periods/{period}")) if period else output
        )
        self._download = DownloadRun(self._harvest, output)

    def run(self, last_stage: str = STAGES[-1]) -> None:
        """Run the incomplete stages up to and including ``last_stage``."""
        stage_fns = (
            self._check_requests,
            self._save_reports,
            self._build_panel,
            self._derive_annual,
            self._verify,
        )
        for index in range(STAGES.index(last_stage) + 1):
            self._output.stage(STAGES[index], stage_fns[index])

    def panel(self) -> DataFrame:
        """Read the stored monthly panel for the run's crops."""
        return self._written("monthly_panel", PANEL_SCHEMA)

    def annual(self) -> DataFrame:
        """Read the stored annual table for the run's crops."""
        return self._results.read_bucketed("annual_final", ANNUAL_SCHEMA, self._crops)

    def reconciliation(self) -> DataFrame:
        """Read the stored reconciliation verdicts for the run's crops."""
        return self._written("reconciliation", reconcile.RECONCILIATION_SCHEMA)

    def _written(self, table_name: str, schema: str) -> DataFrame:
        return self._results.read(table_name, schema).filter(
            col("crop").isin(*self._crops)
        )

    def _check_requests(self) -> Counts:
        self._download.check_requests()
        return (
            self._harvest.requests()
            .selectExpr("count(*) AS rows", "count(problem) AS rejects")
            .first()
            .asDict()
        )

    def _save_reports(self) -> Counts:
        self._download.finish()
        return self._output.stage_counts(OUTCOMES)

    def _build_panel(self) -> Counts:
        with self._results.counting(
            "monthly_panel"
        ) as panel_counts, self._results.counting("parse_rejects") as reject_counts:
            publish_panel(self._parse_saves(), self._results, self._crops)
        return {"rows": panel_counts["rows"], "rejects": reject_counts["rows"]}

    def _derive_annual(self) -> Counts:
        is_empty = expr("coalesce(planted_area, harvested_area, yield) IS NULL")
        with self._results.counting("annual_final", rejects=is_empty) as counts:
            write_annual_from_stored_panel(self._results, self._crops)
        return counts

    def _verify(self) -> Counts:
        with self._results.counting(
            "reconciliation", rejects=col("verdict") == "mismatch"
        ) as counts:
            verify_annual(self.annual(), self._data_dir, self._results, self._crops)
        return counts

    def _parse_saves(self) -> DataFrame:
        """Parse measures from this run's saved extracts and include manual rows for its series/crop pairs."""
        manual_rows = read_table(self._spark, self._data_dir, "manual_rows")
        return parse_saved_measures(
            self._download.own_saves(SECTIONS),
            self._download.own_saves(WORKSHEETS),
            join_aggregate(
                manual_rows,
                self._download.located().select(PAIR_KEY).distinct(),
                PAIR_KEY,
            ),
            self._harvest.markers,
            read_label_rules(self._spark, self._data_dir),
        )


def crawl_to_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: RunScope | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Download and parse in one run, and return the gap-free monthly panel built from this run's saved extracts.

    Writes the output tables of the download and parse jobs.
    """
    pipeline = CrawlPipeline(data_dir, Output(spark, out_dir, run_id), scope)
    pipeline.run(last_stage="panel")
    return pipeline.panel().drop("candidates")


def crawl_to_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: RunScope | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Download, parse and verify in one run, and return the annual figures with their verdict counts.

    Writes the output tables of all three jobs, and each stage's counts to ``runs/RUN_ID``.
    """
    pipeline = CrawlPipeline(data_dir, Output(spark, out_dir, run_id), scope)
    pipeline.run()
    return reconcile.with_verdict_counts(pipeline.annual(), pipeline.reconciliation())
