"""Tests for the physical plan properties that the jobs rely on at scale."""

import inspect
import re

import pytest
from pyspark.sql import DataFrame

from cropledger.jobs import JOBS
from cropledger.operators.titles import filter_titled_sheet_cells
from cropledger.plans.download.harvest import DownloadPlanner
from cropledger.scope import RunScope
from tests.rows import make_download, make_page, make_request
from tests.support import append_rows, month, session_settings

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "out_dir" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_at_scale(spark, sample_dir, capsys):
    """Yield a function that returns a job's physical plan, with auto-broadcast disabled to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }

    def get_plan(job: str | DataFrame) -> str:
        (JOBS[job](spark, sample_dir) if isinstance(job, str) else job).explain(
            "formatted"
        )
        return capsys.readouterr().out

    with session_settings(spark, settings):
        yield get_plan


def shuffled_columns(plan: str) -> set[str]:
    return {
        name
        for columns in re.findall(r"\) Exchange\nInput.*", plan)
        for name in re.findall(r"(\w+)#", columns)
    }


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_avoid_cartesian_joins_and_row_at_a_time_python_udfs(plan_at_scale, name):
    plan = plan_at_scale(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert "html" not in shuffled_columns(plan)


@pytest.mark.parametrize(
    "name",
    [
        "text_measure_values",
        "reused_sections",
        "section_header_check",
        "report_versions",
        "harvest_status_tally",
    ],
)
def test_large_text_columns_are_not_shuffled(plan_at_scale, name):
    assert not shuffled_columns(plan_at_scale(name)) & {"body", "plain_text", "section"}


@pytest.mark.parametrize(
    "name",
    [
        "calendar_panel",
        "harvest_tasks",
        "release_links",
        "measure_lines",
        "largest_revisions",
    ],
)
def test_partial_window_group_limit_is_applied_before_shuffle(plan_at_scale, name):
    modes = re.findall(
        r"\) WindowGroupLimit\n.*\n.*, (Partial|Final)", plan_at_scale(name)
    )
    assert modes.count("Partial") == modes.count("Final") > 0


def test_scans_use_column_pruning_and_predicate_pushdown(plan_at_scale):
    assert "body" not in plan_at_scale("first_last_files")
    assert "current_year" not in plan_at_scale("yield_chart_data")
    plan = plan_at_scale("source_choice")
    assert re.search(r"PushedFilters: .*EqualTo\(http_status,200\)", plan)
    assert (
        len(re.findall(r"\) ArrowEvalPython", plan))
        == len(re.findall(r"\) Exchange", plan))
        == 1
    )


def test_single_month_download_filters_texts_and_cells_before_title_matching(
    spark, data_dir, plan_at_scale
):
    for series_id, name in enumerate(["latest.txt", "latest.xls"]):
        append_rows(
            data_dir,
            "harvest_requests",
            [make_request("2020-01", "2020-12", series_id=series_id)],
        )
        append_rows(
            data_dir, "listing_pages", [make_page("2020-05", name, series_id=series_id)]
        )
        append_rows(
            data_dir, "report_files", [make_download(name, series_id=series_id)]
        )
    planner = DownloadPlanner(
        spark, data_dir, RunScope(["cotton"], month("2020-05"), month("2020-05"))
    )
    plan = plan_at_scale(planner.sections(planner.chosen))
    assert re.search(
        r"PushedFilters: .*(In|EqualTo)\(report_month.*LessThanOrEqual\(file_id", plan
    )
    assert plan.index(") BroadcastHashJoin") < plan.index(") ArrowEvalPython")
    assert "body" not in shuffled_columns(plan[: plan.index(") ArrowEvalPython")])

    plan = plan_at_scale(planner.located())
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(file_id", plan)
    assert plan.index(") BroadcastHashJoin") < plan.index(
        "RLIKE"
    ) and "cell_text" not in shuffled_columns(plan)


@pytest.mark.parametrize(
    ("name", "table"),
    [("yield_chart_data", "monthly_rows"), ("sheet_measure_values", "saved_cells")],
)
def test_large_table_is_scanned_once(plan_at_scale, name, table):
    assert plan_at_scale(name).count(f"{table}.parquet") == 1


@pytest.mark.parametrize(
    ("name", "table"),
    [("projection_reliability", "monthly_rows"), ("compact_sheets", "saved_cells")],
)
def test_reused_data_is_read_from_materialized_intermediate(plan_at_scale, name, table):
    assert f"{table}.parquet" not in plan_at_scale(name)


def test_cells_are_shuffled_once(spark, sample_dir, plan_at_scale):
    planner = DownloadPlanner(spark, sample_dir)
    for job in (
        "sheet_layout_runs",
        filter_titled_sheet_cells(planner.report_cells, planner.markers, "file_id"),
    ):
        assert (
            len(
                re.findall(
                    r"\) Exchange\nInput.*(row_no#|buf#.*buf#)", plan_at_scale(job)
                )
            )
            == 1
        )
