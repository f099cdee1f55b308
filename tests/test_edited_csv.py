"""Tests for analyst-edited CSV panels. The files are synthetic, with deliberate typos."""

import csv
import io
import random

from pyspark.sql.functions import col, transform

from cropledger.domain import VALUE_COLUMNS
from cropledger.functions.delimited import DELIMITERS, split_fields, unquoted
from cropledger.plans.panel.checks import read_latest_rows
from cropledger.plans.panel.imports import audit_panel_edits, read_exported_panels
from tests.rows import load
from tests.support import append_rows, lay_out, month, select_sorted, session_settings

FIRST, SECOND = VALUE_COLUMNS[:2]


def test_field_parsing_round_trips_csv_writer_output(spark):
    rng, cases = random.Random(0), []
    for delimiter in DELIMITERS * 100:
        fields = [
            "".join(rng.choices('a1 ,;\t"é', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 6))
        ]
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter).writerow(fields)
        cases.append((buffer.getvalue().removesuffix("\r\n"), delimiter, fields))
    lines_df = spark.createDataFrame(
        cases, "line string, delimiter string, fields array<string>"
    )
    parsed_rows = lines_df.withColumn(
        "found", transform(split_fields("line", col("delimiter")), unquoted)
    ).collect()
    assert [row.found for row in parsed_rows] == [row.fields for row in parsed_rows]


def test_audit_of_reordered_csv_rejects_only_malformed_data(
    spark, data_dir, out_dir, tmp_path
):
    append_rows(
        data_dir,
        "monthly_rows",
        [load("2020-01", 1.0), load("2020-02", 1.0), load("2020-03", 1.0)],
    )
    header = ";".join(["notes", *reversed(VALUE_COLUMNS), '" Time"'])
    lines = [
        "\ufeffCotton;as checked",
        header,
        '"fine; ""really"""' + ";1" * 10 + ';"2.5";12,5x;2020-01-01',
        "",
        header,
        ";1" * 11 + ";;2020-02",
        '"see below' + ";1" * 12 + ";2020-03",
    ]
    files = {
        "cotton/cotton_checked.csv": "\r\n".join(lines).encode(),
        "to_do.csv": b"time\n",
        "empty.csv": b"",
    }
    stored_df = read_latest_rows(spark, data_dir)
    edits_df = audit_panel_edits(
        stored_df, lay_out(tmp_path / "processed", files), out_dir, series_id=1
    )
    assert select_sorted(
        edits_df, "report_month", "cell", "column_name", "edited_value", "edit_kind"
    ) == [
        (month("2020-01"), "L3", SECOND, 2.5, "changed"),
        (month("2020-01"), "M3", FIRST, None, "unreadable"),
        (month("2020-02"), "M6", FIRST, None, "cleared"),
    ]
    assert select_sorted(
        spark.read.parquet(f"{out_dir}/panel_rejects"), "reason", "row_no", "cell_text"
    ) == [
        ("bad_header", 1, None),
        ("bad_number", 3, "12,5x"),
        ("unclosed_quote", 7, None),
    ]


def test_files_split_across_partitions_preserve_headers_and_line_numbers(
    spark, tmp_path
):
    line_numbers = range(2, 400)
    lines_with_keys = [
        f"{FIRST},crop,time,series_id",
        *(f"{n},corn,2020-01,{n}" for n in line_numbers),
    ]
    lines_without_keys = [
        f"time\t{SECOND}\t{FIRST}",
        *(f"{1600 + n}-05\t0\t{n}" for n in line_numbers),
    ]
    files = {
        "all.csv": "\n".join(lines_with_keys).encode(),
        "7/cotton_panel.csv": "\n".join(lines_without_keys).encode(),
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        panel_df = read_exported_panels(
            spark, lay_out(tmp_path / "panels", files)
        ).filter("header_counts IS NULL")
    assert select_sorted(panel_df, "crop", "series_id", "row_no", FIRST, "problem") == [
        *(("corn", n, n, n, None) for n in line_numbers),
        *(("cotton", 7, n, n, None) for n in line_numbers),
    ]
