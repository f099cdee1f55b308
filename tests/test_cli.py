import re
from pathlib import Path

import pytest

from cropledger import cli
from cropledger.jobs import JOBS
from tests.rows import (
    COTTON_END_MARKER,
    make_cotton_grid,
    make_cotton_table,
    make_download,
    make_entry,
    make_figure,
    make_may_report,
    make_page,
    make_request,
    make_sheet_cells,
)
from tests.support import append_rows, month, select_sorted


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_download_filters_by_crop_and_period(spark, data_dir, out_dir, capsys):
    append_rows(
        data_dir,
        "harvest_requests",
        [make_request("2015-01", "2016-12", crops=["corn", "cotton"])],
    )
    cli.main(
        [
            "download",
            data_dir,
            out_dir,
            "--crops",
            "corn",
            "--start",
            "2015-12",
            "--end",
            "2016-01",
        ]
    )
    outcomes_df = spark.read.parquet(f"{out_dir}/task_outcomes")
    assert select_sorted(outcomes_df, "crop", "report_month") == [
        ("corn", month("2015-12")),
        ("corn", month("2016-01")),
    ]
    assert "page_error" in capsys.readouterr().out


def test_compare_writes_annual_and_reconciliation_tables(spark, data_dir, out_dir):
    append_rows(
        data_dir,
        "monthly_rows",
        [
            make_may_report(2021, 1, 1, 800),
            make_may_report(2021, 1, 1, 170, crop="corn"),
        ],
    )
    append_rows(
        data_dir,
        "published_figures",
        [
            make_figure("2020/21", "yield", 800),
            make_figure("2020/21", "yield", 1, crop="corn"),
        ],
    )
    cli.main(["compare", data_dir, out_dir, "--crops", "cotton"])
    assert select_sorted(spark.read.parquet(f"{out_dir}/annual_final"), "crop") == [
        ("cotton",)
    ]
    assert select_sorted(
        spark.read.parquet(f"{out_dir}/reconciliation"), "verdict"
    ) == [("match",)]


def test_each_step_can_read_previous_step_output(spark, data_dir, out_dir):
    append_rows(data_dir, "harvest_requests", [make_request("2020-05", "2021-05")])
    append_rows(
        data_dir,
        "listing_pages",
        [make_page("2020-05", "latest.txt"), make_page("2021-05", "latest.xls")],
    )
    files = [
        make_download("latest.txt", make_cotton_table() + COTTON_END_MARKER),
        make_download("latest.xls", file_id=1),
    ]
    append_rows(data_dir, "report_files", files)
    append_rows(
        data_dir, "report_cells", make_sheet_cells(make_cotton_grid(), file_id=1)
    )
    append_rows(
        data_dir,
        "published_figures",
        [make_figure("2019/20", "yield", 710), make_figure("2020/21", "yield", 710)],
    )
    cli.main(["download", data_dir, out_dir, "--end", "2020-12"])
    cli.main(["download", data_dir, out_dir, "--start", "2021-01"])
    cli.main(["parse", data_dir, out_dir, "--from-output"])
    cli.main(["compare", data_dir, out_dir, "--from-output"])
    assert select_sorted(
        spark.read.parquet(f"{out_dir}/reconciliation"), "verdict"
    ) == [("match",), ("match",)]


def test_run_executes_job_by_name(spark, data_dir, out_dir):
    append_rows(data_dir, "manual_rows", [make_entry("1991-05")])
    cli.main(["run", "manual_measure_values", data_dir, out_dir])
    assert spark.read.parquet(f"{out_dir}/results/manual_measure_values").count() == 3


def test_list_prints_every_job(capsys):
    cli.main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"(?m)^### (\w+)$", job_docs)) == sorted(JOBS)


@pytest.mark.parametrize(
    "options",
    [
        ["--crops", "rye"],
        ["--start", "2020-13"],
        ["--start", "2020-02", "--end", "2020-01"],
    ],
)
def test_rejects_invalid_arguments_before_running(options):
    with pytest.raises(SystemExit):
        cli.main(["crawl", "unused", "unused", *options])
