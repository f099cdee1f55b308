"""Reruns into an existing output directory match a fresh run and preserve data outside their scope."""

from pathlib import Path

from cropledger.plans.compare.annual import annual_final
from cropledger.plans.compare.verification import compare_with_published
from cropledger.plans.crawl.chain import crawl_to_panel, crawl_to_reconciliation
from cropledger.plans.download.extracts import crop_sections
from cropledger.plans.download.harvest import harvest_reports
from cropledger.plans.panel.exports import panel_workbook_export
from cropledger.plans.panel.imports import read_panel_workbooks
from cropledger.plans.parse.build import build_monthly_panel
from cropledger.plans.parse.folders import section_folder_scan
from cropledger.scope import RunScope
from cropledger.sources.output import Output
from cropledger.sources.tables import SCHEMAS
from tests.rows import (
    COTTON_END_MARKER,
    make_cotton_table,
    make_download,
    make_entry,
    make_figure,
    load,
    make_may_report,
    make_page,
    make_request,
    save,
)
from tests.support import utc_timestamp, append_rows, month, select_sorted

REPORT = make_cotton_table() + COTTON_END_MARKER


def test_rerun_drops_crop_from_panel_when_its_only_text_is_unparseable(
    spark, data_dir, out_dir
):
    append_rows(
        data_dir, "saved_files", [save("cotton_2020_01.txt", make_cotton_table())]
    )
    assert build_monthly_panel(spark, data_dir, out_dir).count() == 1
    append_rows(
        data_dir,
        "saved_files",
        [save("cotton_2020_01.txt", "garbled", saved_at=utc_timestamp(1))],
    )
    assert build_monthly_panel(spark, data_dir, out_dir).isEmpty()

    append_rows(data_dir, "manual_rows", [make_entry("1991-05", crop="soybean")])
    build_monthly_panel(spark, data_dir, out_dir, crops=["soybean"])
    assert (
        select_sorted(spark.read.parquet(f"{out_dir}/parse_rejects"), "crop")
        == [("cotton",)] * 3
    )
    assert (
        select_sorted(spark.read.parquet(f"{out_dir}/parsed_measures"), "crop")
        == [("cotton",)] * 3 + [("soybean",)] * 3
    )


def test_crawl_ignores_previous_saves_and_isolates_period_scoped_output(
    spark, data_dir, out_dir
):
    append_rows(data_dir, "harvest_requests", [make_request("2020-05", "2021-05")])
    append_rows(
        data_dir,
        "listing_pages",
        [make_page("2020-05", "latest.txt"), make_page("2021-05", "latest.txt")],
    )
    append_rows(data_dir, "report_files", [make_download("latest.txt", REPORT)])
    assert crawl_to_reconciliation(spark, data_dir, out_dir).count() == 2

    assert (
        crawl_to_panel(
            spark, data_dir, out_dir, RunScope(start=month("2021-05"))
        ).count()
        == 1
    )
    tables = ("periods/2021-05_last/monthly_panel", "monthly_panel", "task_outcomes")
    assert [spark.read.parquet(f"{out_dir}/{name}").count() for name in tables] == [
        1,
        13,
        13,
    ]

    append_rows(
        data_dir,
        "report_files",
        [make_download("latest.txt", "garbled", fetched_at=utc_timestamp(1))],
    )
    assert crawl_to_reconciliation(spark, data_dir, out_dir, run_id="third").isEmpty()
    assert Output(spark, out_dir, "third").stage_counts("panel") == {
        "rows": 0,
        "rejects": 0,
    }


def test_single_crop_harvest_preserves_outcomes_of_other_crops(
    spark, data_dir, out_dir
):
    append_rows(data_dir, "harvest_requests", [make_request(crops=["corn", "cotton"])])
    for crop in ("corn", "cotton"):
        assert select_sorted(
            harvest_reports(spark, data_dir, out_dir, crops=[crop]), "crop"
        ) == [(crop,)]
    assert select_sorted(spark.read.parquet(f"{out_dir}/task_outcomes"), "crop") == [
        ("corn",),
        ("cotton",),
    ]


def test_single_crop_comparison_preserves_verdicts_of_other_crops(
    spark, data_dir, out_dir, tmp_path
):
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
            make_figure("2020/21", "yield", 1),
            make_figure("2020/21", "yield", 1, crop="corn"),
        ],
    )
    compare_with_published(spark, data_dir, out_dir)
    append_rows(
        data_dir,
        "monthly_rows",
        [make_may_report(2021, 1, 1, 1, loaded_at=utc_timestamp(1))],
    )
    assert select_sorted(
        compare_with_published(spark, data_dir, out_dir, ["cotton"]), "verdict"
    ) == [("match",)]
    assert spark.read.parquet(f"{out_dir}/reconciliation").count() == 2
    assert select_sorted(spark.read.parquet(f"{out_dir}/mismatches"), "crop") == [
        ("corn",)
    ]

    for table in SCHEMAS:
        append_rows(str(tmp_path), table, [])
    assert annual_final(spark, str(tmp_path), out_dir, ["corn"]).isEmpty()
    assert select_sorted(spark.read.parquet(f"{out_dir}/annual_final"), "crop") == [
        ("cotton",)
    ]


def test_single_year_extraction_preserves_sections_of_other_years(
    spark, data_dir, out_dir
):
    for year in (2020, 2021):
        append_rows(
            data_dir,
            "report_files",
            [
                make_download(
                    "a.txt", REPORT, file_id=year, report_month=month(f"{year}-01")
                )
            ],
        )
    crop_sections(spark, data_dir, out_dir, ["cotton"])
    assert select_sorted(
        crop_sections(spark, data_dir, out_dir, ["cotton"], 2021), "file_id"
    ) == [(2020,), (2021,)]


def test_folder_scan_drops_file_whose_latest_version_is_empty(spark, data_dir, out_dir):
    append_rows(
        data_dir,
        "saved_files",
        [save("cotton_2020_01.txt", "old"), save("cotton_2020_02.txt", "stays")],
    )
    section_folder_scan(spark, data_dir, out_dir)
    append_rows(
        data_dir,
        "saved_files",
        [save("cotton_2020_01.txt", "", saved_at=utc_timestamp(1))],
    )
    assert select_sorted(section_folder_scan(spark, data_dir, out_dir), "body") == [
        ("stays",)
    ]


def test_export_with_new_year_keeps_one_workbook_per_series_and_crop(
    spark, data_dir, out_dir
):
    append_rows(data_dir, "monthly_rows", [load("2020-12", 1)])
    panel_workbook_export(spark, data_dir, out_dir)
    append_rows(
        data_dir,
        "monthly_rows",
        [load("2020-12", 2, loaded_at=utc_timestamp(1)), load("2021-01", 3)],
    )
    panel_workbook_export(spark, data_dir, out_dir)
    assert [path.name for path in Path(out_dir, "panel_workbooks", "1").iterdir()] == [
        "cotton_2020_2021.xlsx"
    ]
    assert select_sorted(
        read_panel_workbooks(spark, out_dir), "year_minus_1_yield", "problem"
    ) == [(2, None), (3, None)]
