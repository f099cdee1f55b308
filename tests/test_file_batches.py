"""Tests that Python workers process files in bounded batches, regardless of task size. All files are synthetic."""

from cropledger.domain import VALUE_COLUMNS
from cropledger.plans.panel.imports import audit_panel_edits, read_panel_workbooks
from cropledger.sources.files import read_files, write_files
from cropledger.sources.xls import decode_workbooks
from tests.batches import session_with_batch_limit
from tests.support import lay_out, select_sorted
from tests.workbooks import build_xlsx


def test_highly_compressed_sheets_are_read_in_bounded_batches(
    spark, monkeypatch, tmp_path
):
    series_ids = range(30 * spark.sparkContext.defaultParallelism)
    header = ["time", VALUE_COLUMNS[0], "notes"]
    files = {
        f"{n}/corn_2020.xlsx": build_xlsx([header, ["2020-05", n, "x" * 200_000]])
        for n in series_ids
    }
    panel_df = read_panel_workbooks(
        session_with_batch_limit(spark, monkeypatch), lay_out(tmp_path, files)
    )
    assert select_sorted(panel_df, "series_id", "problem", VALUE_COLUMNS[0]) == [
        (n, None, n) for n in series_ids
    ]


def test_files_are_written_and_read_in_bounded_batches(spark, monkeypatch, tmp_path):
    session = session_with_batch_limit(spark, monkeypatch)
    file_count = 30 * spark.sparkContext.defaultParallelism
    files_df = session.range(0, file_count, 1, 1).selectExpr(
        "id || '.txt' AS path", "binary(rpad(id, 200000)) AS content"
    )
    assert write_files(files_df, str(tmp_path)).count() == file_count
    loaded_df = read_files(session, str(tmp_path), "*.txt")
    actual_df = loaded_df.selectExpr(
        "int(string(content)) AS n", "length(content) AS size"
    )
    assert select_sorted(actual_df, "n", "size") == [
        (n, 200_000) for n in range(file_count)
    ]


def test_binary_workbooks_are_decoded_in_bounded_batches(spark, monkeypatch):
    ids_df = session_with_batch_limit(spark, monkeypatch).range(0, 50, 1, 1)
    blobs_df = ids_df.selectExpr(
        "id AS blob_id", "binary(rpad(id, 200000)) AS file_bytes"
    )
    assert select_sorted(decode_workbooks(blobs_df), "blob_id", "problem") == [
        (n, "not_a_workbook") for n in range(50)
    ]


def test_annotated_workbooks_are_audited_in_bounded_batches(
    spark, monkeypatch, tmp_path
):
    series_ids = range(30 * spark.sparkContext.defaultParallelism)
    header = ["notes", VALUE_COLUMNS[0], "time"]
    files = {
        f"{n}/corn_2020.xlsx": build_xlsx([header, ["x" * 200_000, n % 2, "2020-05"]])
        for n in series_ids
    }
    zero_exprs = (f"0d AS {name}" for name in VALUE_COLUMNS)
    ids_df = session_with_batch_limit(spark, monkeypatch).range(len(series_ids))
    stored_df = ids_df.selectExpr(
        "id AS series_id",
        "'corn' AS crop",
        "DATE'2020-05-01' AS report_month",
        *zero_exprs,
    )
    edits_df = audit_panel_edits(stored_df, lay_out(tmp_path, files))
    assert select_sorted(edits_df, "series_id", "cell", "edit_kind") == [
        (n, "B2", "changed") for n in series_ids[1::2]
    ]
