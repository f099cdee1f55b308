"""Write ``.xlsx`` workbooks (ECMA-376). Spark expressions build the cell XML, and an Arrow UDF zips it."""

import io
import zipfile
from xml.sax.saxutils import quoteattr

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrow_udf,
    collect_list,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    unix_date,
)
from pyspark.sql.types import BinaryType

from cropledger.functions import ColumnOrName, as_column

# OOXML namespaces and media types.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

# Cell style 0 is the default. Style 1 is for dates, which are stored as days since 1899-12-30.
_STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/></numFmts><fonts><font/></fonts>'
    '<fills><fill><patternFill patternType="none"/></fill></fills><borders><border/></borders>'
    '<cellXfs><xf/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs>'
)
_UNIX_EPOCH_SERIAL = 25_569


def number_cell(address: ColumnOrName, number: ColumnOrName) -> Column:
    """Return the XML for a numeric cell at ``address`` (e.g. ``B2``), or null if ``number`` is null."""
    return concat(
        lit('<c r="'),
        address,
        lit('"><v>'),
        as_column(number).cast("string"),
        lit("</v></c>"),
    )


def date_cell_xml(address: ColumnOrName, date: ColumnOrName) -> Column:
    """Return the XML for a date cell, or null if ``date`` is null. Valid for dates from March 1900 onward."""
    serial = (unix_date(date) + _UNIX_EPOCH_SERIAL).cast("string")
    return concat(lit('<c r="'), address, lit('" s="1"><v>'), serial, lit("</v></c>"))


def text_cell_xml(address: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the XML for a text cell with its content escaped, or null if ``text`` is null."""
    return plain_text_cell_xml(address, _escape_xml(text))


def plain_text_cell_xml(address: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the XML for a cell whose text is known to need no escaping, such as a formatted date."""
    prefix = '" t="inlineStr"><is><t xml:space="preserve">'
    suffix = "</t></is></c>"
    return concat(lit('<c r="'), address, lit(prefix), text, lit(suffix))


def sheet_row_xml(row_no: ColumnOrName, *cells: ColumnOrName) -> Column:
    """Build a row's XML from cells or arrays of cells in column order. Null cells are left blank."""
    return concat_ws(
        "",
        lit('<row r="'),
        as_column(row_no).cast("string"),
        lit('">'),
        *cells,
        lit("</row>"),
    )


def concat_in_order(position: ColumnOrName, xml: ColumnOrName) -> Column:
    """Return an aggregate expression that concatenates a group's XML fragments, ordered by ``position``."""
    fragments = sort_array(collect_list(struct(position, as_column(xml).alias("xml"))))
    return array_join(fragments["xml"], "")


def build_workbook(sheet_names: ColumnOrName, sheet_rows: ColumnOrName) -> Column:
    """Build a workbook's bytes from an array of sheet names and an array of each sheet's concatenated row XML."""

    def zip_workbooks(names: pa.Array, rows: pa.Array) -> pa.Array:
        return pa.array(
            (
                _zip_workbook(n.as_py(), r.as_py())
                for n, r in zip(names, rows, strict=True)
            ),
            pa.binary(),
        )

    return arrow_udf(zip_workbooks, BinaryType())(sheet_names, sheet_rows)


def _escape_xml(text: ColumnOrName) -> Column:
    """Escape markup, and encode characters that are illegal in XML using OOXML's ``_xHHHH_`` notation."""
    escaped = regexp_replace(text, "_(?=x[0-9A-Fa-f]{4}_)", "_x005F_")
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ("\r", "&#13;"),
    ):
        escaped = replace(escaped, lit(character), lit(entity))
    illegal_chars = regexp_extract_all(
        text, lit(r"[\x00-\x08\x0B\x0C\x0E-\x1F\ufffe\uffff]"), 0
    )
    return aggregate(
        array_distinct(illegal_chars),
        escaped,
        lambda acc, character: replace(
            acc, character, format_string("_x%04X_", F.ascii(character))
        ),
    )


def _zip_workbook(sheet_names: list[str], sheet_rows: list[str]) -> bytes:
    sheets = {
        f"worksheets/sheet{sheet_id}.xml": rows
        for sheet_id, rows in enumerate(sheet_rows, start=1)
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        for sheet_id, name in enumerate(sheet_names, start=1)
    )
    part_types = dict.fromkeys(sheets, "worksheet") | {"styles.xml": "styles"}
    parts = {
        "[Content_Types].xml": _content_types_xml(
            {"workbook.xml": "sheet.main"} | part_types
        ),
        "_rels/.rels": _relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _relationships_xml(part_types),
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{_STYLES_XML}</styleSheet>',
    }
    for name, rows in sheets.items():
        parts[f"xl/{name}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            # ZipInfo defaults to a fixed timestamp, which keeps the output bytes deterministic.
            archive.writestr(
                zipfile.ZipInfo(name),
                _XML_DECLARATION + xml,
                zipfile.ZIP_DEFLATED,
                compresslevel=1,
            )
    return buffer.getvalue()


def _content_types_xml(part_types: dict[str, str]) -> str:
    overrides = "".join(
        f'<Override PartName="/xl/{name}" ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.{part_type}+xml"/>'
        for name, part_type in part_types.items()
    )
    default = f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
    return f'<Types xmlns="{_PACKAGE_NS}/content-types">{default}{overrides}</Types>'


def _relationships_xml(part_types: dict[str, str]) -> str:
    entries = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{target}"/>'
        for rel_id, (target, part_type) in enumerate(part_types.items(), start=1)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{entries}</Relationships>'
    )
