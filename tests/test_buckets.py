"""Tests that the stored panel is bucketed by series and that downstream steps do not shuffle it."""

import re
from pathlib import Path

import pyarrow.parquet as pq

from cropledger.operators.annual import ANNUAL_SCHEMA, compute_annual_figures
from cropledger.operators.panel import PANEL_SCHEMA
from cropledger.operators.reconcile import reconcile
from cropledger.plans.compare.verification import compare_with_published
from cropledger.plans.parse import build
from cropledger.sources.buckets import allow_bucketed_joins
from cropledger.sources.output import Output
from cropledger.sources.tables import read_table
from tests.rows import make_entry, make_figure
from tests.support import append_rows, select_sorted, session_settings


def test_bucketed_panel_and_annual_table_are_not_shuffled(
    spark, data_dir, out_dir, capsys, monkeypatch
):
    keys = [
        {"series_id": series_id, "crop": crop}
        for series_id in range(40)
        for crop in ("cotton", "soybean")
    ]
    append_rows(
        data_dir,
        "manual_rows",
        [make_entry(month, **key) for key in keys for month in ("2021-05", "2020-05")],
    )
    append_rows(
        data_dir,
        "published_figures",
        [make_figure("2020/21", "yield", 2, **key) for key in keys],
    )
    build.build_monthly_panel(spark, data_dir, out_dir)
    monkeypatch.setattr(build, "MEASURES_PER_BUCKET", 1)
    build.build_monthly_panel(spark, data_dir, out_dir, ["cotton"])
    assert (
        select_sorted(
            compare_with_published(spark, data_dir, out_dir, from_output=True),
            "verdict",
        )
        == [("match",)] * 80
    )

    output = Output(spark, out_dir)
    assert (
        len(set(output.layouts("monthly_panel").values())) == 1
        and not spark.catalog.listTables()
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), allow_bucketed_joins(spark):
        compute_annual_figures(
            output.read_bucketed("monthly_panel", PANEL_SCHEMA)
        ).explain()
        assert "Exchange" not in capsys.readouterr().out
        published_df = read_table(spark, data_dir, "published_figures")
        verdicts_df = reconcile(
            output.read_bucketed("annual_final", ANNUAL_SCHEMA), published_df
        )
        verdicts_df.explain("formatted")
        shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
        assert shuffle_inputs and not any(
            "yield" in columns for columns in shuffle_inputs
        )
        assert select_sorted(verdicts_df, "verdict") == [("match",)] * 80

    for file in Path(out_dir, "monthly_panel").glob("*/*.parquet"):
        table = pq.read_table(file, columns=["series_id", "report_month"])
        assert table == table.sort_by(
            [("series_id", "ascending"), ("report_month", "ascending")]
        )
