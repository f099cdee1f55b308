"""Parse the first worksheet of XLS and XLSX workbooks, reporting corrupt or unreadable files."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from cropledger.session import BATCH_BYTES, limit_arrow_batch_size
from cropledger.sources import xls, xlsx_cells

_SHEET_SCHEMA = "problem string, rows array<struct<row_no: int, col_nos: array<int>, texts: array<string>>>"

# Upper bound on worksheet dimensions across both formats.
_MAX_ROWS, _MAX_COLUMNS = 2**20, 2**14
# Approximate Python memory overhead per sheet, row and cell, excluding cell text.
_SHEET_COST_BYTES = 4096
_ROW_COST_BYTES = 256
_CELL_COST_BYTES = 64


def with_first_sheet(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with a ``sheet`` struct holding the first sheet's ordered ``rows`` or a ``problem`` code.

    Each row has a 1-based ``row_no``, plus the ascending 0-based ``col_nos`` and ``texts`` of its non-empty cells.
    The format is detected from magic bytes because some programs save ``.xlsx`` content with an ``.xls`` extension.
    A parsed sheet can be much larger than its file, so each batch is emitted as soon as it reaches the size limit.
    """
    limit_arrow_batch_size(files_df.sparkSession)
    sheet_schema = StructType.fromDDL(_SHEET_SCHEMA)
    output_schema = StructType(
        [*files_df.drop("content").schema, StructField("sheet", sheet_schema)]
    )
    return files_df.mapInArrow(
        partial(_read_batches, to_arrow_type(sheet_schema)), output_schema
    )


def sheet_or_problem(
    content: bytes | None, parser: xlsx_cells.CachingPartParser | None = None
) -> dict:
    """Parse one file as in :func:`with_first_sheet`. Invalid content returns a ``problem`` instead of raising."""
    if content is None:
        return {"problem": "not_opened"}
    rows: dict[int, dict[int, str]] = {}
    try:
        is_zipped = content[:2] == b"PK"
        sheet_cells = (
            xlsx_cells.first_sheet_cells(content, parser)
            if is_zipped
            else xls.iter_first_sheet_cells(content)
        )
        for row_no, col_no, text in sorted(sheet_cells):
            if not (1 <= row_no <= _MAX_ROWS and col_no < _MAX_COLUMNS):
                return {"problem": "damaged"}
            rows.setdefault(row_no, {})[col_no] = text
    except xls.UnreadableWorkbookError as error:
        return {"problem": str(error)}
    except MemoryError:
        raise
    except Exception:
        # The zip, compression and XML layers each raise several unrelated exception types for corrupt input.
        return {"problem": "damaged"}
    return {
        "rows": [
            (row_no, list(cells), list(cells.values()))
            for row_no, cells in rows.items()
        ]
    }


def _read_batches(
    sheet_type: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parser = xlsx_cells.CachingPartParser()
    for batch in batches:
        metadata = batch.drop_columns("content")
        sheets = []
        buffered_bytes = 0
        for num_parsed, content in enumerate(batch["content"], start=1):
            sheets.append(sheet_or_problem(content.as_py(), parser))
            buffered_bytes += _estimate_sheet_bytes(sheets[-1])
            if buffered_bytes >= BATCH_BYTES or num_parsed == len(batch):
                output_batch = metadata[
                    num_parsed - len(sheets) : num_parsed
                ].append_column("sheet", pa.array(sheets, sheet_type))
                sheets, buffered_bytes = [], 0
                yield output_batch


def _estimate_sheet_bytes(sheet: dict) -> int:
    return _SHEET_COST_BYTES + sum(
        _ROW_COST_BYTES + _CELL_COST_BYTES * len(texts) + len("".join(texts).encode())
        for _, _, texts in sheet.get("rows", ())
    )
