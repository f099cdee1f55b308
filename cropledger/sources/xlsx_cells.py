"""Read the first worksheet of an ``.xlsx`` file (ECMA-376), regardless of which application wrote it."""

import io
import posixpath
import re
import string
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache, lru_cache, reduce
from typing import IO
from xml.etree import ElementTree
from zipfile import ZipFile

# Built-in date format IDs, and the literals and modifiers to ignore when detecting custom date formats.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 37), *range(50, 59)}
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x((?i:(?!d[89a-f])[0-9a-f]{4}))_")

# Fast-path patterns for plain rows: commonly serialized values in printable ASCII, without markup or entities.
_PLAIN_TEXT = r"[ -%'-;=?-~]*+"
_ROW_START = re.compile(r'<row r="([0-9]++)"((?: [\w:]++="[\w:. -]*+")*+)', re.ASCII)
_PLAIN_CELL = (
    r'<c r="([A-Z]++)[0-9]++"(?: s="([0-9]++)"|)(?:(?: t="(n|s|b|e|str)"|)'
    rf"(?:><v>({_PLAIN_TEXT})</v></c>|/>)"
    rf'| t="(inlineStr)"><is><t(?: xml:space="preserve"|)>({_PLAIN_TEXT})</t></is></c>)'
)
_ROW_OR_CELL = re.compile(f"{_ROW_START.pattern}|{_PLAIN_CELL}", re.ASCII)
_PLAIN_ROWS = re.compile(
    re.sub(
        r"\((?!\?)",
        "(?:",
        f"(?:{_ROW_START.pattern}(?:/>|>(?:{_PLAIN_CELL})*+</row>))*+",
    ),
    re.ASCII,
)
# Larger sheets are parsed incrementally to avoid loading all of their XML into memory.
_MAX_SCANNED_BYTES = 4 * 1024**2
# Styles can grow to megabytes in a heavily edited workbook, so large styles parts are not cached.
_KEPT_PARTS, _MAX_KEPT_STYLES_BYTES = 8, 64 * 1024

Cells = Iterator[tuple[int, int, str]]


class CachingPartParser:
    """Parses relationships and styles parts, caching the results across workbooks.

    An application tends to write the same parts into every file, so a small LRU cache is keyed by their content.
    """

    def __init__(self):
        self._links = lru_cache(_KEPT_PARTS)(_links)
        self._date_styles = lru_cache(_KEPT_PARTS)(_date_styles)

    def links(self, archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each relationship of ``part``, keyed by relationship ID."""
        folder, name = posixpath.split(part)
        return self._links(
            folder, archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )

    def date_styles(self, xml: bytes) -> set[str]:
        """Return the indexes of the cell styles that use a date format."""
        return (
            self._date_styles(xml)
            if len(xml) <= _MAX_KEPT_STYLES_BYTES
            else _date_styles(xml)
        )


def first_sheet_cells(content: bytes, parser: CachingPartParser | None = None) -> Cells:
    """Yield (1-based row, 0-based column, text) per non-empty cell of the first worksheet.

    Sheet order comes from the workbook's sheet list, not from part names. Chart sheets are ignored.
    Small sheets of plain rows are scanned with a regex, which is faster than building XML elements.
    All other sheets fall back to the XML parser.
    """
    with ZipFile(io.BytesIO(content)) as archive:
        workbook = _WorkbookContext(archive, parser or CachingPartParser())
        is_small = archive.getinfo(workbook.first_sheet).file_size <= _MAX_SCANNED_BYTES
        rows = (
            _extract_plain_rows(archive.read(workbook.first_sheet))
            if is_small
            else None
        )
        yield from (
            workbook.scanned(rows)
            if rows
            else workbook.parsed(archive.open(workbook.first_sheet))
        )


class _WorkbookContext:
    """Workbook-level data needed to decode cells: shared strings, date styles and the date system."""

    def __init__(self, archive: ZipFile, parser: CachingPartParser):
        workbook_part = dict(parser.links(archive, "").values())["officeDocument"]
        root = ElementTree.fromstring(archive.read(workbook_part))
        relationships = parser.links(archive, workbook_part)
        parts = dict(relationships.values())
        sheet_attributes = (
            attribute
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute in sheet.items()
        )
        sheets = (
            relationships[value]
            for name, value in sheet_attributes
            if name.endswith("}id")
        )
        self.first_sheet = [
            part for part_type, part in sheets if part_type == "worksheet"
        ][0]

        shared_strings = (
            ElementTree.fromstring(archive.read(parts["sharedStrings"]))
            if "sharedStrings" in parts
            else []
        )
        self._texts = [_join_text_runs(item) for item in shared_strings]
        self._date_styles = (
            parser.date_styles(archive.read(parts["styles"]))
            if "styles" in parts
            else set()
        )
        self._counts_from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in root.iterfind("{*}workbookPr")
        )

    def parsed(self, sheet: IO[bytes]) -> Cells:
        """Yield the non-empty cells of any sheet using the incremental XML parser."""
        row_no = 0
        for _, row in ElementTree.iterparse(sheet):
            if row.tag.endswith("}row"):
                namespace = row.tag.removesuffix("row")
                row_no = int(row.get("r", row_no + 1))
                col_no = -1
                for cell in row:
                    letters = cell.get("r", "").rstrip(string.digits)
                    col_no = _parse_column_index(letters) if letters else col_no + 1
                    if text := self.text_of(cell, namespace):
                        yield row_no, col_no, text
                row.clear()

    def scanned(self, rows: str) -> Cells:
        """Yield the same cells as :meth:`parsed` by scanning the output of :func:`_extract_plain_rows` with a regex."""
        row_no = 0
        for (
            row_ref,
            _,
            letters,
            style_id,
            kind,
            value,
            inline_kind,
            inline_text,
        ) in _ROW_OR_CELL.findall(rows):
            if row_ref:
                row_no = int(row_ref)
            elif (value or inline_text) and (
                text := self._shown(
                    kind or inline_kind or "n", style_id or "0", value or inline_text
                )
            ):
                yield row_no, _parse_column_index(letters), text

    def text_of(self, cell: ElementTree.Element, namespace: str) -> str | None:
        """Return a cell's text: numbers as decimals, dates as ``YYYY-MM-DD`` and formulas as their cached result."""
        kind = cell.get("t", "n")
        value = cell.findtext(f"{namespace}v")
        if kind == "inlineStr":
            return "".join(map(_join_text_runs, cell.findall(f"{namespace}is")))
        if not value:
            # Distinguish a formula with no cached result from a blank cell.
            return (
                "#N/A"
                if kind == "n" and cell.find(f"{namespace}f") is not None
                else None
            )
        return self._shown(kind, cell.get("s", "0"), value)

    def _shown(self, kind: str, style_id: str, value: str) -> str:
        if kind == "n":
            return self._date(float(value)) if style_id in self._date_styles else value
        if kind == "s":
            return self._texts[int(value)]
        return (
            ("FALSE" if value == "0" else "TRUE")
            if kind == "b"
            else _unescape_text(value)
        )

    def _date(self, serial: float) -> str:
        # The 1900 date system incorrectly treats 1900 as a leap year.
        epoch = (
            datetime(1904, 1, 1)
            if self._counts_from_1904
            else datetime(1899, 12, 31 if serial < 60 else 30)
        )
        if not 0 <= serial < (datetime.max - epoch).days:
            return "#NUM!"
        return (
            (epoch + timedelta(seconds=round(serial * 86_400)))
            .isoformat()
            .removesuffix("T00:00:00")
        )


def _extract_plain_rows(sheet_xml: bytes) -> str | None:
    """Return a sheet's row XML if every row qualifies for the regex fast path, otherwise ``None``."""
    head, start_tag, rest = sheet_xml.partition(b"<sheetData>")
    body, end_tag, tail = rest.rpartition(b"</sheetData>")
    rows = body.decode("latin-1")
    if (
        not rows
        or b"<!" in head
        or b"<?" in head[4:]
        or not _PLAIN_ROWS.fullmatch(rows)
    ):
        return None
    # Still validate the surrounding XML with the parser, using one empty row per distinct set of attributes.
    placeholder_rows = {
        f'<row r="1"{attributes}/>'.encode()
        for _, attributes in _ROW_START.findall(rows)
    }
    root = ElementTree.fromstring(
        b"".join([head, start_tag, *placeholder_rows, end_tag, tail])
    )
    return (
        rows
        if sum(element.tag.endswith("}row") for element in root.iter())
        == len(placeholder_rows)
        else None
    )


def _links(folder: str, xml: bytes) -> dict[str, tuple[str, str]]:
    return {
        relationship.get("Id"): (
            posixpath.basename(relationship.get("Type")),
            posixpath.normpath(
                posixpath.join(folder, relationship.get("Target"))
            ).lstrip("/"),
        )
        for relationship in ElementTree.fromstring(xml)
    }


def _date_styles(xml: bytes) -> set[str]:
    styles = ElementTree.fromstring(xml)
    custom_formats = {
        int(fmt.get("numFmtId")): fmt.get("formatCode")
        for fmt in styles.iterfind("{*}numFmts/{*}numFmt")
    }
    custom_date_ids = {
        fmt_id
        for fmt_id, code in custom_formats.items()
        if re.search("(?i)[dmy]", _FORMAT_LITERAL_PATTERN.sub("", code))
    }
    fmt_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(style_id)
        for style_id, fmt_id in enumerate(fmt_ids)
        if fmt_id in custom_date_ids or fmt_id in _DATE_FORMAT_IDS
    }


def _join_text_runs(text: ElementTree.Element) -> str:
    """Concatenate a string's rich text runs, excluding phonetic runs."""
    nodes = (
        node
        for run in text
        if not run.tag.endswith("}rPh")
        for node in run.iter()
        if node.tag.endswith("}t")
    )
    return _unescape_text("".join(node.text or "" for node in nodes))


def _unescape_text(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


@cache
def _parse_column_index(letters: str) -> int:
    return (
        reduce(
            lambda acc, letter: 26 * acc + string.ascii_uppercase.index(letter) + 1,
            letters,
            0,
        )
        - 1
    )
