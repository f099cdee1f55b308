"""Tests for reading and writing workbooks. All workbooks are synthetic, some deliberately corrupted."""

import random
import struct
from datetime import date
from pathlib import Path

import pytest

from cropledger.domain import VALUE_COLUMNS
from cropledger.functions.spreadsheet import cell_address
from cropledger.plans.download.extracts import workbook_crop_extract, workbook_decode
from cropledger.plans.panel.exports import panel_workbook_export
from cropledger.plans.panel.imports import read_panel_workbooks
from cropledger.sources.workbooks import sheet_or_problem
from tests.rows import COTTON_TITLE, load
from tests.support import utc_timestamp, append_rows, month, select_sorted
from tests.workbooks import (
    formula_cell_record,
    number_cell_record,
    read_xlsx,
    biff_record,
    shared_strings_record,
    biff_substream,
    text_cell_record,
    build_xls,
    build_xlsx,
)


def append_blobs(data_dir: str, contents: list[bytes | None]) -> None:
    append_rows(
        data_dir,
        "workbook_blobs",
        [{"blob_id": n, "file_bytes": content} for n, content in enumerate(contents)],
    )


def test_decodes_all_cell_types_in_small_and_large_files(spark, data_dir):
    rk_values = [(-7 << 2) | 2, (1234 << 2) | 3, 0x3FF80000, 0x40590001]
    sheets = {
        "Première": [
            text_cell_record(0, 0, 0),
            text_cell_record(0, 1, 1),
            biff_record(0x201, struct.pack("<HHH", 0, 2, 0)),
            biff_substream(number_cell_record(0, 3, 99.0)),
            number_cell_record(65535, 255, 0.1),
        ],
        "Empty": [],
        "Packed": [
            biff_record(0x27E, struct.pack("<HHHi", 1, 0, 0, rk_values[0])),
            biff_record(
                0xBD,
                struct.pack(
                    "<HHHiHiHiH",
                    1,
                    1,
                    0,
                    rk_values[1],
                    0,
                    rk_values[2],
                    0,
                    rk_values[3],
                    3,
                ),
            ),
        ],
    }
    append_blobs(
        data_dir,
        [
            build_xls(shared_strings_record([" 12 ", ""]), sheets, padding)
            for padding in (0, 5000)
        ],
    )
    expected = [
        (1, "Première", 1, 0, " 12 ", None),
        (1, "Première", 65536, 255, None, 0.1),
        *(
            (3, "Packed", 2, col_no, None, number)
            for col_no, number in enumerate([-7.0, 12.34, 1.5, 1.0])
        ),
    ]
    columns = (
        "blob_id",
        "sheet_pos",
        "sheet_name",
        "row_no",
        "col_no",
        "cell_text",
        "cell_number",
    )
    assert select_sorted(workbook_decode(spark, data_dir), *columns) == [
        (n, *cell) for n in (0, 1) for cell in expected
    ]


def test_shared_strings_span_continue_records_and_switch_encoding(spark, data_dir):
    surrogate_pair = "🌾".encode("utf-16-le")
    payloads = [
        struct.pack("<II", 4, 4) + struct.pack("<HB", 6, 0) + b"caf\xe9",
        b"\x01" + surrogate_pair[:2],
        b"\x01"
        + surrogate_pair[2:]
        + struct.pack("<HBHI", 4, 0x0C, 1, 2)
        + b"rich"
        + b"ru",
        b"nsph",
        struct.pack("<HB", 3, 0) + b"new" + struct.pack("<HB", 4, 0),
        b"\x00late",
    ]
    shared_strings = biff_record(0xFC, payloads[0]) + b"".join(
        biff_record(0x3C, payload) for payload in payloads[1:]
    )
    append_blobs(
        data_dir,
        [
            build_xls(
                shared_strings, {"Sheet": [text_cell_record(0, n, n) for n in range(4)]}
            )
        ],
    )
    cells_df = workbook_decode(spark, data_dir)
    assert select_sorted(cells_df, "col_no", "cell_text") == list(
        enumerate(["café🌾", "rich", "new", "late"])
    )


def test_reads_cached_formula_results_and_literal_cells_as_text():
    cells = [
        formula_cell_record(0, 0, 2.5),
        formula_cell_record(0, 1, (0, 0)),
        biff_record(0x4BC, bytes(10)),
        biff_record(0x207, struct.pack("<HB", 4, 0) + b"te")
        + biff_record(0x3C, b"\x00xt"),
        formula_cell_record(0, 2, (1, 1)),
        formula_cell_record(0, 3, (2, 0x17)),
        formula_cell_record(0, 4, (3, 0)),
        biff_record(
            0x204, struct.pack("<HHHHB", 0, 5, 0, 1, 1) + "é".encode("utf-16-le")
        ),
        biff_record(0x205, struct.pack("<HHHBB", 0, 6, 0, 0x07, 1)),
        biff_record(0x205, struct.pack("<HHHBB", 0, 7, 0, 0, 0)),
    ]
    expected_texts = ["2.5", "text", "TRUE", "#REF!", "é", "#DIV/0!", "FALSE"]
    workbook = build_xls(
        shared_strings_record([]),
        {"First": cells, "Broken": [text_cell_record(0, 0, 99)]},
    )
    assert sheet_or_problem(workbook) == {
        "rows": [(1, [0, 1, 2, 3, 5, 6, 7], expected_texts)]
    }


@pytest.mark.parametrize("from_1904", [False, True])
def test_reads_first_sheet_in_workbook_order(from_1904):
    first_sheet = [
        ["name", None, date(2020, 5, 1)],
        [],
        [1.5, ("A3*2", 3), ("A3*3", "")],
    ]
    assert sheet_or_problem(
        build_xlsx(first_sheet, [["second"]], [["third"]], from_1904=from_1904)
    ) == {
        "rows": [
            (1, [0, 2], ["name", "2020-05-01"]),
            (3, [0, 1, 2], ["1.5", "3", "#N/A"]),
        ]
    }


def test_reader_does_not_raise_on_bit_flips_or_truncation():
    xlsx_bytes = build_xlsx([["time", date(2020, 5, 1), 1.5]])
    xls_bytes = build_xls(
        shared_strings_record(["a"]),
        {"Sheet": [text_cell_record(0, 0, 0), formula_cell_record(0, 1, (0, 0))]},
    )
    for workbook in (xlsx_bytes, xls_bytes):
        workbook_bits = int.from_bytes(workbook)
        corrupted_files = (
            (workbook_bits ^ 1 << bit).to_bytes(len(workbook))
            for bit in range(8 * len(workbook))
        )
        problems = {
            sheet_or_problem(content).get("problem") for content in corrupted_files
        }
        assert (
            {None, "damaged"}
            <= problems
            <= {None, "damaged", "not_a_workbook", "cut_off", "encrypted"}
        )
        assert all(
            "problem" in sheet_or_problem(workbook[:length])
            for length in range(len(workbook))
        )


def test_cell_address_uses_a1_notation(spark):
    expected = {
        0: "A7",
        25: "Z7",
        26: "AA7",
        255: "IV7",
        701: "ZZ7",
        702: "AAA7",
        16383: "XFD7",
        None: None,
    }
    cells_df = spark.createDataFrame(
        [(7, col_no) for col_no in expected], "row_no int, col_no int"
    )
    assert (
        dict(cells_df.select("col_no", cell_address("row_no", "col_no")).collect())
        == expected
    )


def test_unreadable_files_are_quarantined_with_reason(spark, data_dir, out_dir):
    workbook = build_xls(
        shared_strings_record(["a"]), {"Sheet": [text_cell_record(0, 0, 0)]}
    )
    cases = [
        (None, "no_content"),
        (b"", "no_content"),
        (b"<html>Not found</html>", "not_a_workbook"),
        (workbook[:100], "cut_off"),
        (workbook[:-1], "cut_off"),
        (
            build_xls(
                shared_strings_record(["a"]),
                {"Sheet": [text_cell_record(0, 0, 0), text_cell_record(0, 1, 7)]},
            ),
            "damaged",
        ),
        (
            build_xls(
                shared_strings_record([]), {"Sheet": [biff_record(0x06, bytes(9))]}
            ),
            "damaged",
        ),
    ]
    append_blobs(data_dir, [content for content, _ in cases])
    assert workbook_decode(spark, data_dir, out_dir).isEmpty()
    unreadable_df = spark.read.parquet(f"{out_dir}/unreadable_workbooks")
    assert select_sorted(unreadable_df, "blob_id", "problem") == [
        (n, reason) for n, (_, reason) in enumerate(cases)
    ]


def test_decode_job_tolerates_random_corruption(spark, data_dir, out_dir):
    workbook = build_xls(
        shared_strings_record(["abc", "def"]),
        {"Sheet": [text_cell_record(0, 0, 1), number_cell_record(1, 0, 2.0)]},
    )
    rng = random.Random(3)
    corrupted_files = [bytearray(workbook) for _ in range(3000)]
    for content in corrupted_files:
        for _ in range(6):
            content[rng.randrange(len(workbook))] = rng.choice([0, 1, 2, 3, 127, 255])
    append_blobs(data_dir, list(map(bytes, corrupted_files)))
    readable_ids = set(
        select_sorted(workbook_decode(spark, data_dir, out_dir), "blob_id")
    )
    unreadable_ids = set(
        select_sorted(spark.read.parquet(f"{out_dir}/unreadable_workbooks"), "blob_id")
    )
    assert readable_ids and unreadable_ids and not readable_ids & unreadable_ids


def test_extract_preserves_sheet_names_order_cell_positions_and_values(
    spark, data_dir, out_dir
):
    shared_strings = shared_strings_record(
        [COTTON_TITLE, " <a & b>\r\n", "bell\x07 _x0041_"]
    )
    sheets = {
        "Contents": [text_cell_record(0, 0, 1)],
        'Z "<&>"': [
            number_cell_record(9, 27, 1e-7),
            text_cell_record(9, 2, 1),
            text_cell_record(1, 0, 0),
            text_cell_record(10, 0, 2),
        ],
        "A notes": [text_cell_record(0, 0, 0)],
    }
    append_blobs(
        data_dir,
        [
            build_xls(shared_strings, sheets),
            b"junk",
            build_xls(shared_strings, {"Blank": []}),
        ],
    )
    for _ in range(2):
        outcomes_df = workbook_crop_extract(spark, data_dir, out_dir).filter(
            "crop = 'cotton'"
        )
    assert select_sorted(
        outcomes_df, "blob_id", "status", "sheets", "cells", "first_sheet"
    ) == [
        (0, "saved_sheets", 2, 5, 'Z "<&>"'),
        (1, "bad_workbook", 0, 0, None),
        (2, "no_matching_sheet", 0, 0, None),
    ]
    [workbook_path] = [
        path for path in Path(out_dir, "crop_workbooks").rglob("*") if path.is_file()
    ]
    escaped = "bell_x0007_ _x005F_x0041_"
    assert [
        (name, list(cells.items())) for name, cells in read_xlsx(workbook_path).items()
    ] == [
        (
            'Z "<&>"',
            [
                ("A2", COTTON_TITLE),
                ("C10", " <a & b>\r\n"),
                ("AB10", 1e-7),
                ("A11", escaped),
            ],
        ),
        ("A notes", [("A1", COTTON_TITLE)]),
    ]


def test_sample_extracts_match_reported_sheet_and_cell_counts(
    spark, sample_dir, out_dir
):
    saved_rows = (
        workbook_crop_extract(spark, sample_dir, out_dir)
        .filter("status = 'saved_sheets'")
        .collect()
    )
    assert saved_rows
    for row in saved_rows:
        sheets = read_xlsx(
            Path(out_dir, "crop_workbooks", row.crop, f"{row.blob_id}.xlsx")
        )
        assert (len(sheets), next(iter(sheets))) == (row.sheets, row.first_sheet)
        assert sum(map(len, sheets.values())) == row.cells


def test_panel_workbook_has_one_row_per_month_and_is_overwritten_on_rerun(
    spark, data_dir, out_dir
):
    append_rows(
        data_dir, "monthly_rows", [load("2000-02", None, year_minus_2_planted_area=0.1)]
    )
    append_rows(data_dir, "monthly_rows", [load("1999-12", float("nan"))])
    panel_workbook_export(spark, data_dir, out_dir)
    append_rows(
        data_dir,
        "monthly_rows",
        [
            load(
                "2000-02",
                None,
                current_year_current_month_yield=1e21,
                loaded_at=utc_timestamp(1),
            )
        ],
    )
    index_df = panel_workbook_export(spark, data_dir, out_dir)
    assert select_sorted(index_df, "file_name", "data_rows", "number_cells") == [
        ("cotton_1999_2000.xlsx", 3, 1)
    ]
    [workbook_path] = Path(out_dir, "panel_workbooks", "1").iterdir()
    header = {
        f"{letter}1": name
        for letter, name in zip("ABCDEFGHIJKLM", ("time", *VALUE_COLUMNS), strict=True)
    }
    data_cells = {
        "A2": "1999-12-01",
        "A3": "2000-01-01",
        "A4": "2000-02-01",
        "M4": 1e21,
    }
    assert read_xlsx(workbook_path) == {"cotton": header | data_cells}
    assert select_sorted(
        read_panel_workbooks(spark, out_dir),
        "report_month",
        "problem",
        VALUE_COLUMNS[-1],
    ) == [
        (month("1999-12"), None, None),
        (month("2000-01"), None, None),
        (month("2000-02"), None, 1e21),
    ]


def test_reads_panel_saved_by_spreadsheet_application(spark, tmp_path):
    shared_strings = [
        "time",
        *VALUE_COLUMNS,
        "2020-01-01",
        "2020-02-01",
        "2020-13-01",
        "n/a",
    ]
    header = "".join(
        f'<c r="{letter}1" s="1" t="s"><v>{n}</v></c>'
        for n, letter in enumerate("ABCDEFGHIJKLM")
    )
    rows = [
        header,
        '<c r="A3" t="s"><v>13</v></c><c r="B3" s="2"/><c r="C3"><f>1+1</f><v>2</v></c><c r="AB3"><v>9</v></c>',
        '<c r="A4" t="s"><v>14</v></c><c r="B4" t="s"><v>16</v></c><c r="C4"><v>3</v></c>',
        '<c r="A5" t="s"><v>15</v></c><c r="B5"><v>4</v></c>',
    ]
    folder = tmp_path / "7"
    folder.mkdir()
    sheet_xml = "".join(
        f'<row r="{row_no}">{cells}</row>'
        for row_no, cells in zip((1, 3, 4, 5), rows, strict=True)
    )
    (folder / "corn_edited.xlsx").write_bytes(
        build_xlsx(sheet_xml, texts=shared_strings)
    )
    (folder / "cotton_broken.xlsx").write_bytes(b"PK cut off")
    panel_df = read_panel_workbooks(spark, str(tmp_path))
    assert select_sorted(
        panel_df, "crop", "report_month", "problem", *VALUE_COLUMNS[:2]
    ) == [
        ("corn", month("2020-01"), None, None, 2.0),
        ("corn", month("2020-02"), "bad_number", None, 3.0),
        ("corn", None, "bad_month", None, None),
        ("cotton", None, "damaged", None, None),
    ]
