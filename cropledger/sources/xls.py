"""Decode binary ``.xls`` workbooks according to the [MS-CFB] and [MS-XLS] specifications.

Spark has no reader for this format, so each task decodes the files in its partition and returns
Arrow batches of cells. Formula cells return their cached result.
"""

import struct
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from cropledger.session import limit_arrow_batch_size

_CELL_FIELDS = pa.schema(
    {
        "sheet_pos": pa.int32(),
        "row_no": pa.int32(),
        "col_no": pa.int32(),
        "sheet_name": pa.string(),
        "cell_text": pa.string(),
        "cell_number": pa.float64(),
        "problem": pa.string(),
    }
)
_DECODED_SCHEMA = """
    blob_id bigint, sheet_pos int, row_no int, col_no int, sheet_name string,
    cell_text string, cell_number double, problem string"""
_ROWS_PER_BATCH = 50_000

# Compound File Binary (CFB) format constants.
_OLE_SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")
_END_OF_CHAIN, _FREE_SECTOR = -2, -1
_MINI_SECTOR_BYTES, _MINI_STREAM_LIMIT = 64, 4096

# BIFF8 version number and supported record types.
_BIFF8 = 0x0600
_EOF = 0x0A
_FILEPASS = 0x2F
_CONTINUE = 0x3C
_BOUNDSHEET = 0x85
_MULRK = 0xBD
_SST = 0xFC
_LABELSST = 0xFD
_NUMBER, _RK, _BOF = 0x203, 0x27E, 0x809
_FORMULA = 0x06
_RSTRING = 0xD6
_LABEL = 0x204
_BOOLERR = 0x205
_STRING = 0x207
# Non-numeric formula result types, and the display text for each error code.
_TEXT_RESULT = 0
_TRUTH_RESULT = 1
_ERROR_RESULT = 2
_ERROR_CODES = {
    0x00: "#NULL!",
    0x07: "#DIV/0!",
    0x0F: "#VALUE!",
    0x17: "#REF!",
    0x1D: "#NAME?",
    0x24: "#NUM!",
    0x2A: "#N/A",
}


class UnreadableWorkbookError(Exception):
    """Raised when a file can't be decoded. The message is recorded as the failure reason."""


def decode_workbooks(blobs: DataFrame) -> DataFrame:
    """Decode ``file_bytes`` into one row per non-empty cell, or one row with ``problem`` set if unreadable."""
    limit_arrow_batch_size(blobs.sparkSession)
    return blobs.select("blob_id", "file_bytes").mapInArrow(
        _decode_batches, _DECODED_SCHEMA
    )


def iter_first_sheet_cells(content: bytes) -> Iterator[tuple[int, int, str]]:
    """Yield (1-based row, 0-based column, text) per non-empty cell of the first worksheet, ignoring chart sheets."""
    for _, row_no, col_no, _, text, number in _iter_cells(
        _read_workbook_stream(content), only_first_worksheet=True
    ):
        yield row_no, col_no, text or repr(number)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = _CELL_FIELDS.insert(0, pa.field("blob_id", pa.int64()))
    rows: list[tuple] = []
    for batch in batches:
        for blob_id, content in zip(
            batch["blob_id"].to_pylist(), batch["file_bytes"], strict=True
        ):
            rows += _decode_blob(blob_id, content.as_py())
            if len(rows) >= _ROWS_PER_BATCH:
                yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
                rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)


def _decode_blob(blob_id: int, content: bytes | None) -> list[tuple]:
    try:
        return [
            (blob_id, *cell, None)
            for cell in _iter_cells(_read_workbook_stream(content))
        ]
    except UnreadableWorkbookError as error:
        problem = str(error)
    except (struct.error, IndexError, ValueError):
        problem = "damaged"
    return [(blob_id, *[None] * (len(_CELL_FIELDS) - 1), problem)]


def _read_workbook_stream(content: bytes | None) -> bytes:
    """Extract the ``Workbook`` stream from a compound file."""
    if not content:
        raise UnreadableWorkbookError("no_content")
    if not content.startswith(_OLE_SIGNATURE):
        raise UnreadableWorkbookError("not_a_workbook")
    sector_size = 4096 if content[30:32] == b"\x0c\0" else 512

    def read_sector(sector_id: int) -> bytes:
        if len(content) < (sector_id + 2) * sector_size:
            raise UnreadableWorkbookError("cut_off")
        return content[(sector_id + 1) * sector_size : (sector_id + 2) * sector_size]

    directory_start, mini_fat_start, difat_sector, num_difat_sectors = (
        struct.unpack_from("<i8xi4xii", read_sector(-1), 48)
    )
    fat_sectors = _unpack_int32s(content[76:512])
    for _ in range(min(num_difat_sectors, len(content) // sector_size)):
        *difat_entries, difat_sector = _unpack_int32s(read_sector(difat_sector))
        fat_sectors += difat_entries
    fat = _unpack_int32s(
        b"".join(
            read_sector(sector_id)
            for sector_id in dict.fromkeys(fat_sectors)
            if sector_id >= 0
        )
    )
    read_sector(
        max(
            sector_id
            for sector_id, next_sector in enumerate(fat)
            if next_sector != _FREE_SECTOR
        )
    )

    def read_stream(start: int) -> bytes:
        return b"".join(map(read_sector, _follow_sector_chain(fat, start)))

    entries = list(struct.iter_unpack("<64sH50xiI4x", read_stream(directory_start)))
    for name, name_size, start, size in entries:
        if name[:name_size].decode("utf-16-le", "replace").lower() != "workbook\0":
            continue
        if size >= _MINI_STREAM_LIMIT:
            return read_stream(start)[:size]
        mini_stream, mini_fat = read_stream(entries[0][2]), _unpack_int32s(
            read_stream(mini_fat_start)
        )
        offsets = (
            sector_id * _MINI_SECTOR_BYTES
            for sector_id in _follow_sector_chain(mini_fat, start)
        )
        return b"".join(
            mini_stream[offset : offset + _MINI_SECTOR_BYTES] for offset in offsets
        )[:size]
    raise UnreadableWorkbookError("not_a_workbook")


def _unpack_int32s(data: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(data) // 4}i", data))


def _follow_sector_chain(fat: list[int], sector_id: int) -> list[int]:
    chain = []
    while sector_id != _END_OF_CHAIN:
        if sector_id < 0 or len(chain) > len(fat):
            raise UnreadableWorkbookError("damaged")
        chain.append(sector_id)
        sector_id = fat[sector_id]
    return chain


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield the type and payloads, including continuations, of each record in the substream at ``offset``."""
    if struct.unpack_from("<H2xH", stream, offset) != (_BOF, _BIFF8):
        raise UnreadableWorkbookError("not_a_workbook")
    depth, record_type, parts = 0, _BOF, []
    while True:
        next_type, length = struct.unpack_from("<HH", stream, offset)
        if next_type != _CONTINUE:
            # Skip nested substreams: they are embedded charts, whose cached values are not cells.
            if depth == 1:
                yield record_type, parts
            record_type, parts = next_type, []
            depth += (record_type == _BOF) - (record_type == _EOF)
            if depth == 0:
                return
        parts.append(stream[offset + 4 : offset + 4 + length])
        offset += 4 + length


def _iter_cells(stream: bytes, only_first_worksheet: bool = False) -> Iterator[tuple]:
    sheets, shared_strings = [], []
    for record_type, parts in _iter_records(stream, 0):
        if record_type == _FILEPASS:
            raise UnreadableWorkbookError("encrypted")
        if record_type == _SST:
            shared_strings = _texts(parts, 8, *struct.unpack_from("<4xI", parts[0]))
        elif record_type == _BOUNDSHEET:
            offset, is_non_worksheet, length, is_utf16 = struct.unpack_from(
                "<Ix?B?", parts[0]
            )
            name = parts[0][8 : 8 + length * (1 + is_utf16)].decode(
                "utf-16-le" if is_utf16 else "latin-1", "replace"
            )
            if not (only_first_worksheet and (sheets or is_non_worksheet)):
                sheets.append((offset, name))
    for sheet_pos, (offset, name) in enumerate(sheets, start=1):
        values = dict(_iter_sheet_values(_iter_records(stream, offset), shared_strings))
        for (row, col_no), value in values.items():
            if isinstance(value, float):
                yield sheet_pos, row + 1, col_no, name, None, value
            elif value:
                yield sheet_pos, row + 1, col_no, name, value, None


def _iter_sheet_values(
    records: Iterator[tuple[int, list[bytes]]], shared_strings: list[str]
) -> Iterator[tuple]:
    pending_string_cells = []
    for record_type, parts in records:
        data = parts[0]
        if record_type == _LABELSST:
            row, col_no, string_index = struct.unpack_from("<HH2xI", data)
            yield (row, col_no), shared_strings[string_index]
        elif record_type == _NUMBER:
            row, col_no, number = struct.unpack_from("<HH2xd", data)
            yield (row, col_no), number
        elif record_type in (_RK, _MULRK):
            row, first_col = struct.unpack_from("<HH", data)
            rk_values = struct.iter_unpack(
                "<2xi", data[4:] if record_type == _RK else data[4:-2]
            )
            for col_no, (bits,) in enumerate(rk_values, start=first_col):
                yield (row, col_no), _decode_rk_number(bits)
        elif record_type in (_LABEL, _RSTRING):
            yield struct.unpack_from("<HH", data), _texts(parts, 6)[0]
        elif record_type == _BOOLERR:
            yield struct.unpack_from("<HH", data), _format_bool_or_error(
                data[6], is_error=data[7] != 0
            )
        elif record_type == _FORMULA:
            row, col_no, number = struct.unpack_from("<HH2xd", data)
            if data[12:14] != b"\xff\xff":
                yield (row, col_no), number
            elif data[6] == _TEXT_RESULT:
                pending_string_cells = [(row, col_no)]
            elif data[6] in (_TRUTH_RESULT, _ERROR_RESULT):
                yield (row, col_no), _format_bool_or_error(
                    data[8], is_error=data[6] == _ERROR_RESULT
                )
        elif record_type == _STRING and pending_string_cells:
            yield pending_string_cells.pop(), _texts(parts, 0)[0]


def _format_bool_or_error(code: int, is_error: bool) -> str:
    return _ERROR_CODES.get(code, "#N/A") if is_error else str(bool(code)).upper()


def _decode_rk_number(bits: int) -> float:
    """Decode an RK number: a 30-bit integer or the high 30 bits of a double, divided by 100 if flagged."""
    number = (
        float(bits >> 2)
        if bits & 2
        else struct.unpack("<d", struct.pack("<4xi", bits & ~3))[0]
    )
    return number / 100 if bits & 1 else number


def _texts(parts: list[bytes], offset: int, num_strings: int = 1) -> list[str]:
    """Decode a record's strings from byte ``offset``. A string split across parts restates its character width in each."""
    data = b"".join(parts)
    part_ends = list(accumulate(map(len, parts)))
    strings = []
    for _ in range(num_strings):
        remaining_chars, flags = struct.unpack_from("<HB", data, offset)
        offset += 3
        trailer_size = 0
        for flag, size_format, item_size in ((0x08, "<H", 4), (0x04, "<I", 1)):
            if flags & flag:
                trailer_size += (
                    struct.unpack_from(size_format, data, offset)[0] * item_size
                )
                offset += struct.calcsize(size_format)
        utf16_bytes = b""
        while True:
            char_width = 1 + (flags & 1)
            num_chars = min(
                remaining_chars,
                (part_ends[bisect_left(part_ends, offset)] - offset) // char_width,
            )
            chunk = data[offset : offset + num_chars * char_width]
            utf16_bytes += (
                chunk
                if char_width == 2
                else chunk.decode("latin-1").encode("utf-16-le")
            )
            offset = offset + len(chunk)
            remaining_chars = remaining_chars - num_chars
            if not remaining_chars:
                break
            flags, offset = data[offset], offset + 1
        strings.append(utf16_bytes.decode("utf-16-le", "replace"))
        offset += trailer_size
    return strings
