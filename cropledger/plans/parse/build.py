"""The parse job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cropledger.domain import CROPS
from cropledger.operators import raw_files
from cropledger.operators.gaps import find_panel_issues, find_duplicate_months
from cropledger.operators.measures import (
    parse_manual_measures,
    parse_saved_measures,
    rejected_measures,
)
from cropledger.operators.panel import assemble_panel, pivot_measures
from cropledger.operators.saved_files import stray_files
from cropledger.plans.download.harvest import SECTIONS, WORKSHEETS
from cropledger.plans.parse.disk import list_raw_folder, parse_files
from cropledger.plans.parse.measures import RawFolders
from cropledger.scope import RunScope
from cropledger.session import run_concurrently
from cropledger.sources.buckets import BucketSpec, choose_bucket_spec
from cropledger.sources.output import Output
from cropledger.sources.rules import read_crop_markers, read_label_rules
from cropledger.sources.tables import read_table

# This many measures yield a few million panel rows, a suitable size for one downstream task.
MEASURES_PER_BUCKET = 10_000_000


def build_monthly_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crops: Sequence[str] = CROPS,
) -> DataFrame:
    """Parse the saved files and manually entered rows of ``crops`` into one gap-free monthly panel.

    Source precedence is text file, then workbook, then manual row. A bad file never fails the
    job. Writes ``monthly_panel`` and ``parsed_measures``, and reports data quality issues in ``stray_files``,
    ``parse_rejects`` and ``panel_findings``.
    """
    output = Output(spark, out_dir)
    raw = RawFolders(spark, data_dir)
    panel, _ = run_concurrently(
        spark,
        lambda: publish_panel(raw.all_measures(), output, crops),
        lambda: output.write("stray_files", stray_files(raw.saves)),
    )
    return panel


def parse_store(
    spark: SparkSession, data_dir: str, out_dir: str, crops: Sequence[str] = CROPS
) -> DataFrame:
    """Like :func:`build_monthly_panel`, but read everything that download runs have saved in ``out_dir``."""
    output = Output(spark, out_dir)
    sections, worksheets = (
        output.stored_table(name).read() for name in (SECTIONS, WORKSHEETS)
    )
    measures = parse_saved_measures(
        sections,
        worksheets,
        read_table(spark, data_dir, "manual_rows"),
        read_crop_markers(spark, data_dir),
        read_label_rules(spark, data_dir),
    )
    return publish_panel(measures, output, crops)


def parse_raw_folder(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str,
    out_dir: str | None = None,
    crops: Sequence[str] = CROPS,
    series_id: int | None = None,
) -> DataFrame:
    """Like :func:`build_monthly_panel`, but read ``SERIES_ID/CROP/CROP_YYYY_MM.txt`` and ``.xls`` files in ``raw_dir``.

    If ``series_id`` is given, the folder (e.g. ``data/raw``) holds only that series and has no ``SERIES_ID`` level.
    Only file paths and contents are used; ``data_dir`` provides the rule sets and manual rows. Other crops'
    folders are skipped. Unrecognized names are written to ``stray_paths`` and unreadable files to
    ``unreadable_files``, each with a reason. ``raw_file_index`` maps each ``source_id`` to its path.
    """
    output = Output(spark, out_dir)
    listed_files = list_raw_folder(spark, raw_dir, RunScope(crops), series_id)
    index, _ = run_concurrently(
        spark,
        lambda: output.write_crops(
            "raw_file_index", raw_files.report_files(listed_files), crops
        ),
        lambda: output.write_quarantine(
            "stray_paths", raw_files.stray_paths(listed_files), crops
        ),
    )
    parsed = parse_files(
        index,
        raw_dir,
        read_crop_markers(spark, data_dir),
        read_label_rules(spark, data_dir),
    )
    output.write_crops(
        "unreadable_files", index.join(parsed.problems, "file_id"), crops
    )
    manual_rows = read_table(spark, data_dir, "manual_rows")
    if series_id is not None:
        manual_rows = manual_rows.filter(manual_rows["series_id"] == series_id)
    return publish_panel(
        parsed.measures.unionByName(parse_manual_measures(manual_rows)), output, crops
    )


def publish_panel(
    measures: DataFrame, output: Output, crops: Sequence[str] = CROPS
) -> DataFrame:
    """Assemble the panel from parsed measures, write it, then validate and return the written table.

    ``monthly_panel`` keeps the bucketing by series used during assembly, with each series sorted by
    month, so downstream steps avoid a shuffle. ``parsed_measures`` traces every value
    to its source, ``parse_rejects`` lists rejected measures, and ``panel_findings`` lists months
    that had multiple sources or are empty with no known cause. All four are overwritten for ``crops``,
    even if a crop now has no rows, and left unchanged for other crops.
    """
    with output.counting("parsed_measures") as counts:
        measures = output.write_crops("parsed_measures", measures, crops)
    buckets = _choose_panel_buckets(counts["rows"], output, crops)
    panel, _ = run_concurrently(
        output.spark,
        lambda: output.write_bucketed(
            "monthly_panel",
            assemble_panel(pivot_measures(measures, buckets)),
            buckets,
            crops,
        ),
        lambda: output.write_crops("parse_rejects", rejected_measures(measures), crops),
    )
    duplicate_month, _ = run_concurrently(
        output.spark,
        find_duplicate_months(panel).first,
        lambda: output.write_crops("panel_findings", find_panel_issues(panel), crops),
    )
    if duplicate_month:
        raise ValueError(f"the panel has a month more than once: {duplicate_month}")
    return panel


def _choose_panel_buckets(
    measure_count: int, output: Output, crops: Sequence[str]
) -> BucketSpec:
    """Reuse the other crops' bucket spec to keep the layout consistent, or size a new one if there is none."""
    existing_specs = output.layouts(
        "monthly_panel", [crop for crop in CROPS if crop not in crops]
    )
    if existing_specs:
        return max(existing_specs.values())
    return choose_bucket_spec(
        output.spark, "series_id", measure_count, MEASURES_PER_BUCKET
    )
