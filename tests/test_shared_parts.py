"""Parts shared between workbooks are parsed once per task. All files are synthetic, some deliberately corrupted."""

import io
import zipfile
from datetime import date
from xml.etree import ElementTree

import pyarrow as pa

from cropledger.sources import workbooks
from tests.workbooks import build_xlsx

ROW_TYPE = pa.struct(
    {
        "row_no": pa.int32(),
        "col_nos": pa.list_(pa.int32()),
        "texts": pa.list_(pa.string()),
    }
)
SHEET_TYPE = pa.struct({"problem": pa.string(), "rows": pa.list_(ROW_TYPE)})


def read_in_one_task(batch: pa.RecordBatch) -> list:
    """Return each file's error code, or its cell texts by row if it was read successfully."""
    sheets = pa.Table.from_batches(workbooks._read_batches(SHEET_TYPE, [batch]))[
        "sheet"
    ].to_pylist()
    return [
        sheet["problem"] or [row["texts"] for row in sheet["rows"]] for sheet in sheets
    ]


def make_batch(contents: list[bytes | None]) -> pa.RecordBatch:
    return pa.record_batch({"file_id": range(len(contents)), "content": contents})


def replace_in_part(workbook: bytes, part: str, old: bytes, new: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        for name in source.namelist():
            target.writestr(
                name,
                (
                    source.read(name).replace(old, new)
                    if name == part
                    else source.read(name)
                ),
            )
    return buffer.getvalue()


def test_caches_identical_relationships_and_styles_and_batches_small_sheets(
    monkeypatch,
):
    batch = make_batch([build_xlsx([[f"text {n}", n]]) for n in range(20)])
    parsed_xml = []
    batch_sizes = []
    original_fromstring = ElementTree.fromstring
    original_array = pa.array
    monkeypatch.setattr(
        ElementTree,
        "fromstring",
        lambda xml: parsed_xml.append(xml) or original_fromstring(xml),
    )
    monkeypatch.setattr(
        pa,
        "array",
        lambda sheets, data_type: batch_sizes.append(len(sheets))
        or original_array(sheets, data_type),
    )
    assert read_in_one_task(batch) == [[[f"text {n}", str(n)]] for n in range(20)]
    assert sum(b"<Relationships" in xml for xml in parsed_xml) == 2
    assert sum(b"<cellXfs" in xml for xml in parsed_xml) == 1
    assert batch_sizes == [20]


def test_cached_relationships_and_styles_do_not_leak_between_files():
    date_workbook = build_xlsx([[date(2020, 5, 1)]], [["second"]])
    expected = {
        date_workbook: [["2020-05-01"]],
        replace_in_part(date_workbook, "xl/styles.xml", b'"14"', b'"1"'): [["43952"]],
        replace_in_part(
            date_workbook, "xl/styles.xml", b"<cellXfs>", b"<cellXfs>" + b" " * 100_000
        ): [["2020-05-01"]],
        replace_in_part(date_workbook, "xl/styles.xml", b"</cellXfs>", b""): "damaged",
        replace_in_part(
            date_workbook,
            "xl/_rels/workbook.xml.rels",
            b't="worksheets/sheet2',
            b't="worksheets/sheet1',
        ): [["second"]],
        replace_in_part(
            date_workbook, "xl/_rels/workbook.xml.rels", b"types/styles", b"types/theme"
        ): [["43952"]],
        replace_in_part(
            date_workbook, "_rels/.rels", b"</Relationships>", b""
        ): "damaged",
        build_xlsx([]): [],
        b"": "no_content",
        None: "not_opened",
    }
    assert (
        read_in_one_task(make_batch(list(expected) * 2)) == list(expected.values()) * 2
    )
