"""Incrementally refresh a panel as files in a raw folder are added, modified and deleted.

A run lists the folder, compares it with the stored state, and reads only the changed files. It then
performs two atomic upserts: one for the changed files' records and one for the panels of the affected
series/crop pairs. Both are versioned, so any later run detects and completes the work left by an
interrupted run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from cropledger.domain import MONTH_KEY, PAIR_KEY
from cropledger.operators import file_changes, raw_files
from cropledger.operators.saved_files import FILE_KEY
from cropledger.plans.parse.disk import list_raw_folder, parse_files
from cropledger.scope import RunScope
from cropledger.session import materialize, run_concurrently
from cropledger.sources.output import Counts, Output
from cropledger.sources.rules import read_crop_markers, read_label_rules
from cropledger.sources.stored_table import (
    SERIES_BUCKETS,
    DeduplicationRule,
    partition_by_series_bucket,
)

_COUNT_CONDITIONS = {
    "listed": "change_kind <> 'vanished'",
    "opened": file_changes.NEEDS_PARSING_SQL,
} | {kind: f"change_kind = '{kind}'" for kind in file_changes.CHANGE_KINDS}
_RUN_SCHEMA = ", ".join(
    [
        "run_no bigint",
        "crops array<string>",
        *(f"{name} bigint" for name in _COUNT_CONDITIONS),
    ]
)


class RawFolderStore:
    """Incremental refresh state stored in ``output``. ``buckets`` applies only when the store is first created."""

    def __init__(self, output: Output, buckets: int = SERIES_BUCKETS):
        self._output = output
        self._runs = output.journal("refresh_runs")
        self._files = output.stored_table(
            "raw_files",
            partition_by_series_bucket(buckets),
            DeduplicationRule(FILE_KEY, "version DESC"),
        )
        self._panels = output.stored_table(
            "raw_panels",
            self._files.partitioning,
            DeduplicationRule(PAIR_KEY, "version DESC"),
        )

    def refresh(
        self,
        data_dir: str,
        raw_dir: str,
        scope: RunScope = RunScope(),
        series_id: int | None = None,
    ) -> DataFrame:
        """Ingest the folder's changes and return the ``change_kind`` of each current or deleted file.

        Stored files for other crops, other months or (if ``series_id`` is given) other series are left unchanged.
        """
        spark = self._output.spark
        markers = read_crop_markers(spark, data_dir)
        rules = read_label_rules(spark, data_dir)
        listed_files = list_raw_folder(spark, raw_dir, scope, series_id)
        current_files = raw_files.report_files(listed_files).withColumn(
            "rules_version", file_changes.compute_rules_hash(markers, rules)
        )
        stored_files = (
            self.files()
            if self._files.exists
            else current_files.limit(0).withColumn("problem", lit(None))
        )
        series_filter = (
            lit(True) if series_id is None else col("series_id") == series_id
        )
        changes, _ = run_concurrently(
            spark,
            lambda: materialize(
                file_changes.detect_changes(
                    current_files,
                    stored_files.filter(scope.covers_task() & series_filter),
                )
            ),
            lambda: self._output.write_quarantine(
                "stray_paths", raw_files.stray_paths(listed_files), scope.crops
            ),
        )
        counts = _count_changes(changes)
        if counts["opened"] or counts["vanished"] or not self._files.exists:
            parsed = parse_files(
                changes.filter(file_changes.NEEDS_PARSING_SQL), raw_dir, markers, rules
            )
            records = file_changes.build_file_records(
                changes.filter("change_kind <> 'unchanged'"), *parsed
            )
            self._files.upsert(
                records.drop("change_kind").withColumn(
                    "version", lit(self._files.version + 1)
                )
            )
        run_no = len(self._runs) + 1
        self._runs.add(run_no, {"run_no": run_no, "crops": list(scope.crops), **counts})
        self._update_panels()
        return changes.select(*FILE_KEY, "change_kind")

    def files(self) -> DataFrame:
        """Return the record of each file that existed when its folder was last listed."""
        return self._files.read().filter("path IS NOT NULL")

    def values(self) -> DataFrame:
        """Return each current file with ``measures_ok`` and its twelve values."""
        return file_changes.extract_file_values(self.files())

    def panel(self) -> DataFrame:
        """Return the gap-free monthly panel of the current files. Text files take precedence over workbooks."""
        return self._panels.read().select(*PAIR_KEY, inline("months"))

    def unreadable_files(self) -> DataFrame:
        """Return the unreadable files with their ``problem``."""
        return (
            self.files()
            .filter("problem IS NOT NULL")
            .select(*FILE_KEY, "path", "problem")
        )

    def rejected_measures(self) -> DataFrame:
        """Return the measures that failed to parse, with their file, ``reason`` and ``evidence``."""
        measures = (
            self.files()
            .select(*FILE_KEY, "path", inline("measures"))
            .filter("status <> 'ok'")
        )
        return measures.selectExpr(
            *MONTH_KEY, "kind", "path", "measure_name", "status AS reason", "evidence"
        )

    def runs(self) -> DataFrame:
        """Return each run's counts of report files listed and opened, and its file counts by change kind."""
        return self._runs.read(_RUN_SCHEMA)

    def _update_panels(self) -> None:
        """Rebuild the panel of each series/crop pair with a file record newer than the latest panel version."""
        panel_version = (
            self._panels.read().agg(F.max("version")).first()[0]
            if self._panels.exists
            else None
        )
        if panel_version == self._files.version:
            return
        changed_pairs = materialize(
            self._files.read()
            .filter(col("version") > (panel_version or 0))
            .select(PAIR_KEY)
            .distinct()
        )
        affected_partitions = self._files.partitions_of(changed_pairs)
        if affected_partitions or not self._panels.exists:
            panels = file_changes.build_pair_panels(
                self._files.read(affected_partitions), changed_pairs
            )
            self._panels.upsert(panels.withColumn("version", lit(self._files.version)))


def refresh_raw_folder(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str,
    out_dir: str,
    scope: RunScope = RunScope(),
    series_id: int | None = None,
) -> DataFrame:
    """Sync the store in ``out_dir`` with ``raw_dir``, reading only the files that have changed.

    Files are located at ``SERIES_ID/data/raw/CROP/CROP_YYYY_MM.txt`` or ``.xls``; ``data/raw`` is optional,
    as is the series level if ``series_id`` is given. ``data_dir`` provides the rule sets.

    Returns a row for each file in ``scope`` that exists now or existed at the last run, with its stored values and
    whether it was added, rewritten, unchanged, reparsed after a rule change, or deleted.
    :class:`RawFolderStore` exposes the panel, the quarantined records and each run's counts.
    """
    store = RawFolderStore(Output(spark, out_dir))
    changes = store.refresh(data_dir, raw_dir, scope, series_id)
    return changes.join(store.values(), FILE_KEY, "left").fillna({"measures_ok": 0})


def _count_changes(changes: DataFrame) -> Counts:
    return (
        changes.selectExpr(
            *(
                f"count_if({condition}) AS {name}"
                for name, condition in _COUNT_CONDITIONS.items()
            )
        )
        .first()
        .asDict()
    )
