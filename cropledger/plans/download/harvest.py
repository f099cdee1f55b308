"""Download job: process the pages and files landed by a fetcher."""

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, expr, lit

from cropledger.domain import CROPS
from cropledger.operators import links, outcomes
from cropledger.operators.requests import get_rejected_requests, validate_requests
from cropledger.plans.download.requests import harvest_tasks
from cropledger.scope import RunScope
from cropledger.session import generate_temp_path, materialize, run_concurrently
from cropledger.sources.output import Counts, Output
from cropledger.sources.rules import read_crop_markers
from cropledger.sources.stored_table import partition_by_report_months
from cropledger.sources.tables import read_table

DOWNLOADS = "task_downloads"
OUTCOMES = "task_outcomes"

# Saved extracts are stored in two tables, both keyed by series and saved path.
SECTIONS = "saved_sections"
WORKSHEETS = "saved_worksheets"

# Enough extracts for a reasonably sized Parquet file. A run rewrites every partition it writes to.
SAVES_PER_PARTITION = 100_000

# By default, a refresh reports the changes caused by fetches at or after this timestamp.
REFRESH_CUTOFF = datetime(2026, 2, 15, tzinfo=UTC)


class DownloadPlanner:
    """Builds the download job's DataFrames for a given scope."""

    def __init__(
        self, spark: SparkSession, data_dir: str, scope: RunScope | None = None
    ):
        self._spark, self._data_dir = spark, data_dir
        self.scope = scope or RunScope()
        self.markers = read_crop_markers(spark, data_dir, self.scope.crops)
        self.report_files = self.scope.of_fetches(
            read_table(spark, data_dir, "report_files")
        )
        self.report_cells = read_table(spark, data_dir, "report_cells")

    def requests(self) -> DataFrame:
        """Return all requests with their validation results."""
        return validate_requests(
            read_table(self._spark, self._data_dir, "harvest_requests")
        )

    @cached_property
    def chosen(self) -> DataFrame:
        """Tasks with their selected downloads, materialized for use in filtering the texts and cells."""
        tasks = harvest_tasks(self._spark, self._data_dir).filter(
            self.scope.covers_task()
        )
        pages = self.scope.of_fetches(
            read_table(self._spark, self._data_dir, "listing_pages")
        )
        sources = links.choose_sources(links.get_latest_pages(pages))
        return materialize(outcomes.choose_downloads(tasks, sources, self.report_files))

    def located(self) -> DataFrame:
        """Return each task with its download and, for workbooks, the sheets that match its crop."""
        return outcomes.locate_sheets(self.chosen, self.report_cells, self.markers)

    def sections(self, tasks: DataFrame) -> DataFrame:
        """Extract sections from the texts selected for ``tasks``."""
        return outcomes.extract_sections(tasks, self.report_files, self.markers)


class DownloadRun:
    """A single run of the download job. A resumed run skips its completed stages.

    Extracts are upserted by series and path, and outcomes are overwritten within the run's scope.
    The run that creates the store sizes its partitions by series count; see :func:`get_months_per_partition`.
    """

    def __init__(self, planner: DownloadPlanner, output: Output):
        self._harvest, self._output = planner, output
        self._own_tables = Output(output.spark, output.path(f"runs/{output.run_id}"))

    def finish(self) -> DataFrame:
        """Run all remaining stages and return every task's outcome."""
        run_concurrently(self._output.spark, self.check_requests, self.locate_downloads)
        run_concurrently(self._output.spark, self.save_sections, self.save_worksheets)
        self._output.stage(OUTCOMES, self._record_outcomes)
        return self._output.read(OUTCOMES, outcomes.OUTCOME_SCHEMA).filter(
            self._harvest.scope.covers_task()
        )

    def check_requests(self) -> None:
        """Write rejected requests to ``refused_requests``."""
        self._output.write_stage(
            "refused_requests", lambda: get_rejected_requests(self._harvest.requests())
        )

    def locate_downloads(self) -> None:
        """Persist each task's selected download so that a resumed run uses the same ones."""

        def write_downloads() -> Counts:
            observation = Observation()
            series_count = approx_count_distinct("series_id").alias("approx_series")
            self._own_tables.write(
                DOWNLOADS, self._harvest.located().observe(observation, series_count)
            )
            return observation.get

        self._output.stage(DOWNLOADS, write_downloads)

    def save_sections(self) -> None:
        """Merge the tasks' sections into the store."""
        self._save(
            SECTIONS,
            lambda: outcomes.get_saved_sections(
                self.located(), self._harvest.sections(self.located())
            ),
        )

    def save_worksheets(self) -> None:
        """Merge the tasks' worksheets into the store."""
        self._save(
            WORKSHEETS,
            lambda: outcomes.get_saved_worksheets(
                self.located(), self._harvest.report_cells
            ),
        )

    def located(self) -> DataFrame:
        """Read the tasks and selected downloads persisted by this run."""
        return self._own_tables.read(DOWNLOADS, outcomes.LOCATED_SCHEMA)

    def own_saves(self, table_name: str) -> DataFrame:
        """Read the rows that this run wrote to the given stored table."""
        return (
            self._output.stored_table(table_name)
            .read()
            .filter(col("run_id") == self._output.run_id)
        )

    def _record_outcomes(self) -> Counts:
        scope = self._harvest.scope
        task_outcomes = outcomes.resolve_task_statuses(
            self.located(), self.own_saves(SECTIONS)
        )
        if scope.period and self._output.has(OUTCOMES):
            existing_outcomes = self._output.read(OUTCOMES, outcomes.OUTCOME_SCHEMA)
            task_outcomes = task_outcomes.unionByName(
                existing_outcomes.filter(~scope.covers_task())
            )
        has_failed = expr("saved_path IS NULL AND status <> 'known_missing'")
        with self._output.counting(
            OUTCOMES, rows=scope.covers_task(), rejects=scope.covers_task() & has_failed
        ) as counts:
            self._output.write_crops(OUTCOMES, task_outcomes, scope.crops)
        return counts

    def _save(self, table_name: str, build_batch: Callable[[], DataFrame]) -> None:
        def merge_batch() -> None:
            batch = build_batch().withColumn("run_id", lit(self._output.run_id))
            months = get_months_per_partition(
                self._output.stage_counts(DOWNLOADS).get("approx_series", 0)
            )
            self._output.stored_table(
                table_name, partition_by_report_months(months)
            ).merge(batch, outcomes.replace_saves)

        self._output.stage(table_name, merge_batch)


def get_months_per_partition(series_count: int) -> int:
    """Return the number of report months per partition for a store with ``series_count`` series.

    Large stores are partitioned by month, so a monthly run never reads or rewrites other
    months. Small stores hold up to a year per partition to avoid hundreds of small files.
    """
    return next(
        (
            months
            for months in (12, 6, 3)
            if months * series_count * len(CROPS) <= SAVES_PER_PARTITION
        ),
        1,
    )


def harvest_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crops: Sequence[str] = CROPS,
    start: date | None = None,
    end: date | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Save each requested crop's section or worksheets for each month, and return every task's outcome.

    ``crops``, ``start`` and ``end`` filter the requested tasks. A failed task gets a status identifying the
    failing step and does not affect other tasks. Pass an interrupted run's ``run_id`` to resume it.

    Writes ``refused_requests`` and the in-scope rows of ``task_outcomes``, and merges the extracts into the
    stored tables ``saved_sections`` and ``saved_worksheets``. Only the selected downloads are searched.
    """
    planner = DownloadPlanner(spark, data_dir, RunScope(crops, start, end))
    return DownloadRun(planner, Output(spark, out_dir, run_id)).finish()


def harvest_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = REFRESH_CUTOFF,
) -> DataFrame:
    """Classify each saved extract as added, kept, unchanged or replaced by the fetches since ``cutoff``.

    An initial run populates the store from the earlier fetches, and a second run refreshes it from all fetches.
    The second run stops after saving its text sections and is then resumed, simulating an interruption.
    """
    out_dir = out_dir or generate_temp_path(spark)
    initial_output = Output(spark, out_dir)
    refresh_output = Output(spark, out_dir)
    DownloadRun(
        DownloadPlanner(spark, data_dir, RunScope(fetched_before=cutoff)),
        initial_output,
    ).finish()
    initial_saves = read_stored_saves(initial_output).filter(
        col("run_id") == initial_output.run_id
    )

    refresh_planner = DownloadPlanner(spark, data_dir)
    interrupted_run = DownloadRun(refresh_planner, refresh_output)
    interrupted_run.locate_downloads()
    interrupted_run.save_sections()
    DownloadRun(refresh_planner, Output(spark, out_dir, refresh_output.run_id)).finish()
    return outcomes.compare_saves(
        read_stored_saves(refresh_output), initial_saves, refresh_output.run_id
    )


def read_stored_saves(output: Output) -> DataFrame:
    """Return one row per extract currently in the store, with the ``run_id`` that wrote it."""
    columns = [*outcomes.SAVE_COLUMNS, "run_id"]
    sections, worksheets = (
        output.stored_table(name).read().select(columns)
        for name in (SECTIONS, WORKSHEETS)
    )
    return sections.unionByName(worksheets.distinct())


def harvest_status_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the download job's outcomes by crop, report year and status without saving anything."""
    planner = DownloadPlanner(spark, data_dir)
    return outcomes.count_task_statuses(
        outcomes.resolve_task_statuses(
            planner.located(), planner.sections(planner.chosen)
        )
    )


def fetch_backlog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the pages and files to refetch, so that only failed work is retried. Writes ``fetch_backlog``."""
    planner = DownloadPlanner(spark, data_dir)
    pages = read_table(spark, data_dir, "listing_pages")
    backlog = outcomes.list_backlog(planner.located(), pages, planner.report_files)
    return Output(spark, out_dir).write("fetch_backlog", backlog)
