"""Helpers that build test workbooks and read generated ones using only the standard library."""

import io
import struct
import zipfile
from datetime import date
from pathlib import Path
from string import ascii_uppercase
from xml.etree import ElementTree

END_OF_CHAIN = -2


def biff_record(record_type: int, data: bytes = b"") -> bytes:
    return struct.pack("<HH", record_type, len(data)) + data


def biff_substream(*records: bytes) -> bytes:
    return (
        biff_record(0x809, struct.pack("<H14x", 0x0600))
        + b"".join(records)
        + biff_record(0x0A)
    )


def text_cell_record(row: int, col: int, string_index: int) -> bytes:
    return biff_record(0xFD, struct.pack("<HHHI", row, col, 0, string_index))


def number_cell_record(row: int, col: int, number: float) -> bytes:
    return biff_record(0x203, struct.pack("<HHHd", row, col, 0, number))


def formula_cell_record(row: int, col: int, result: float | tuple[int, int]) -> bytes:
    """Build a FORMULA record whose cached result is a number, or a (type, code) pair if non-numeric."""
    cached = (
        struct.pack("<d", result)
        if isinstance(result, float)
        else struct.pack("<BxB3xH", *result, 0xFFFF)
    )
    return biff_record(0x06, struct.pack("<HHH", row, col, 0) + cached + bytes(8))


def shared_strings_record(texts: list[str]) -> bytes:
    encoded = (text.encode("utf-16-le") for text in texts)
    entries = b"".join(
        struct.pack("<HB", len(text_bytes) // 2, 1) + text_bytes
        for text_bytes in encoded
    )
    return biff_record(0xFC, struct.pack("<II", len(texts), len(texts)) + entries)


def build_xls(texts: bytes, sheets: dict[str, list[bytes]], padding: int = 0) -> bytes:
    """Build an XLS workbook, stored in the compound file's mini stream unless ``padding`` makes it too large."""

    def boundsheet_record(offset: int, name: str) -> bytes:
        return biff_record(
            0x85,
            struct.pack("<IHBB", offset, 0, len(name), 1) + name.encode("utf-16-le"),
        )

    def globals_substream(offsets: list[int]) -> bytes:
        return biff_substream(*map(boundsheet_record, offsets, sheets), texts)

    sheet_substreams = [biff_substream(*cells) for cells in sheets.values()]
    globals_size = len(globals_substream([0] * len(sheets)))
    offsets = [
        globals_size + sum(map(len, sheet_substreams[:index]))
        for index in range(len(sheet_substreams))
    ]
    return _build_compound_file(
        globals_substream(offsets) + b"".join(sheet_substreams) + bytes(padding)
    )


def _build_compound_file(stream: bytes) -> bytes:
    def pack_allocation_table(entries: list[int]) -> bytes:
        return struct.pack("<128i", *entries, *[-1] * (128 - len(entries)))

    def build_sector_chain(start_sector: int, sector_size: int) -> list[int]:
        return [
            *range(start_sector + 1, start_sector + -(-len(stream) // sector_size)),
            END_OF_CHAIN,
        ]

    def pack_directory_entry(name: str, start_sector: int) -> bytes:
        return struct.pack(
            "<64sH50xiQ",
            name.encode("utf-16-le"),
            2 * len(name) + 2,
            start_sector,
            len(stream),
        )

    use_mini_stream = len(stream) < 4096
    header = bytes.fromhex("d0cf11e0a1b11ae1") + struct.pack(
        "<16x5H6x9i109i",
        62,
        3,
        0xFFFE,
        9,
        6,
        0,
        1,
        1,
        0,
        4096,
        2,
        1,
        END_OF_CHAIN,
        0,
        0,
        *[-1] * 108,
    )
    directory = pack_directory_entry("Root Entry", 3) + pack_directory_entry(
        "Workbook", 0 if use_mini_stream else 3
    )
    sectors = (
        pack_allocation_table(
            [-3, END_OF_CHAIN, END_OF_CHAIN, *build_sector_chain(3, 512)]
        ),
        directory.ljust(512, b"\0"),
        pack_allocation_table(build_sector_chain(0, 64) if use_mini_stream else []),
        stream + bytes(-len(stream) % 512),
    )
    return header + b"".join(sectors)


def build_xlsx(
    *sheets: list[list] | str, texts: tuple[str, ...] = (), from_1904: bool = False
) -> bytes:
    """Build an XLSX workbook with sheet parts numbered in reverse, as if reordered in a spreadsheet application.

    Each sheet is either raw row XML or a grid of strings, numbers, dates and (formula, cached result) tuples.
    """
    shared_strings = list(texts)
    epoch = date(1904, 1, 1) if from_1904 else date(1899, 12, 30)

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            shared_strings.append(value)
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        if isinstance(value, date):
            return f'<c r="{address}" s="3"><v>{(value - epoch).days}</v></c>'
        if isinstance(value, tuple):
            return f'<c r="{address}"><f>{value[0]}</f><v>{value[1]}</v></c>'
        return (
            f'<c r="{address}" s="2"/>'
            if value is None
            else f'<c r="{address}" s="2"><v>{value!r}</v></c>'
        )

    def render_row(row_number: int, values: list) -> str:
        cells = "".join(
            map(
                render_cell,
                (f"{letter}{row_number}" for letter in ascii_uppercase),
                values,
            )
        )
        return f'<row r="{row_number}">{cells}</row>'

    def render_relationships(rels: dict[str, str]) -> str:
        entries = (
            f'<Relationship Id="{uri}" Type="urn:types/{kind}" Target="{uri}"/>'
            for uri, kind in rels.items()
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    sheet_paths = [
        f"worksheets/sheet{number}.xml" for number in range(len(sheets), 0, -1)
    ]
    sheets_xml = "".join(
        f'<sheet name="{index}" r:id="{part_path}"/>'
        for index, part_path in enumerate(sheet_paths)
    )
    parts = {
        "workbook.xml": f'<workbookPr date1904="{from_1904:d}"/><sheets>{sheets_xml}</sheets>'
    }
    for part_path, sheet in zip(sheet_paths, sheets, strict=True):
        rows = (
            sheet
            if isinstance(sheet, str)
            else "".join(render_row(*entry) for entry in enumerate(sheet, start=1))
        )
        parts[part_path] = f"<sheetData>{rows}</sheetData>"
    parts["texts.xml"] = "".join(f"<si><t>{text}</t></si>" for text in shared_strings)
    parts["styles.xml"] = (
        '<numFmts><numFmt numFmtId="170" formatCode="0.0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf/><xf/><xf numFmtId="170"/><xf numFmtId="14"/></cellXfs>'
    )
    workbook_rels = dict.fromkeys(sheet_paths, "worksheet") | {
        "texts.xml": "sharedStrings",
        "/xl/styles.xml": "styles",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels", render_relationships({"xl/workbook.xml": "officeDocument"})
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", render_relationships(workbook_rels)
        )
        for part_path, body in parts.items():
            archive.writestr(
                f"xl/{part_path}",
                f'<part xmlns="urn:main" xmlns:r="urn:links">{body}</part>',
            )
    return buffer.getvalue()


def read_xlsx(path: Path) -> dict[str, dict[str, str | float]]:
    """Return cell values keyed by sheet name and cell address, preserving the workbook's sheet order."""
    with zipfile.ZipFile(path) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    targets_by_id = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    declared_parts = {entry.get("PartName") for entry in parts["[Content_Types].xml"]}
    sheets = {}
    for sheet in parts["xl/workbook.xml"].iterfind(".//{*}sheet"):
        part_path = (
            "xl/"
            + targets_by_id[
                next(value for name, value in sheet.items() if name.endswith("}id"))
            ]
        )
        assert f"/{part_path}" in declared_parts
        sheets[sheet.get("name")] = {
            cell.get("r"): (
                cell.findtext(".//{*}t")
                if cell.get("t")
                else float(cell.findtext("{*}v"))
            )
            for cell in parts[part_path].iterfind(".//{*}c")
        }
    return sheets
