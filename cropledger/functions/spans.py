"""Locate marker-delimited spans in long texts.

This is the only search that scans every downloaded byte. Spark's regex engine retries a
case-insensitive title at every character; Arrow's runs an automaton over a whole batch, in linear
time and about ten times as fast. The UDF returns only byte offsets, and Spark extracts the substrings.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from cropledger.functions import ColumnOrName

_SPAN_FIELDS = ("start_byte", "end_byte", "end_rank")
_UNICODE_WHITE_SPACE = r"[\s\v\x85\pZ]"
_NOT_FOUND = -1


def find_marker_spans(
    text: ColumnOrName, markers: Sequence[tuple[str, Sequence[str]]]
) -> Column:
    """Return an array with one ``(start_byte, end_byte, end_rank)`` per ``(start pattern, end patterns)`` marker.

    A span starts at the first match of its start pattern. End patterns are tried in order, and the first
    to match anywhere after the start match ends the span; ``end_rank`` is that pattern's 1-based index.
    Fields without a match are null. Patterns are case-insensitive and match Unicode whitespace.
    """
    patterns = [
        (_to_arrow_regex(start), [_to_arrow_regex(end) for end in ends])
        for start, ends in markers
    ]

    def find_spans(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("").cast(pa.large_string())
        spans = np.stack(
            [_compute_spans(texts, *marker) for marker in patterns], axis=2
        ).reshape(len(_SPAN_FIELDS), -1)
        fields = [
            pa.array(field, pa.int32(), mask=field == _NOT_FOUND) for field in spans
        ]
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(patterns)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, _SPAN_FIELDS)
        )

    span_type = StructType([StructField(name, IntegerType()) for name in _SPAN_FIELDS])
    return arrow_udf(find_spans, ArrayType(span_type))(text)


def _to_arrow_regex(pattern: str) -> str:
    return "(?i)" + re.sub(
        r"\\.",
        lambda escape: _UNICODE_WHITE_SPACE if escape[0] == r"\s" else escape[0],
        pattern,
    )


def _compute_spans(
    texts: pa.LargeStringArray, start_pattern: str, end_patterns: Sequence[str]
) -> np.ndarray:
    start, length = _find_first_match(texts, start_pattern)
    sizes = pc.binary_length(texts).to_numpy()
    end = rank = np.full(len(texts), _NOT_FOUND)
    for end_rank, pattern in enumerate(end_patterns, start=1):
        is_open = (start != _NOT_FOUND) & (rank == _NOT_FOUND)
        distance, _ = _find_first_match(
            _slice_from_offsets(texts, np.where(is_open, start + length, sizes)),
            pattern,
        )
        is_match = is_open & (distance != _NOT_FOUND)
        end = np.where(is_match, start + length + distance, end)
        rank = np.where(is_match, end_rank, rank)
    return np.stack([start, end, rank])


def _find_first_match(texts: pa.Array, pattern: str) -> list[np.ndarray]:
    """Return the byte offset and byte length of the first match in each text, as two arrays."""
    matches = pc.struct_field(
        pc.extract_regex_span(texts, f"(?P<match>{pattern})"), "match"
    )
    return [
        pc.list_element(matches, index).fill_null(_NOT_FOUND).to_numpy()
        for index in (0, 1)
    ]


def _slice_from_offsets(
    texts: pa.LargeStringArray, start_offsets: np.ndarray
) -> pa.Array:
    """Return the suffix of each text starting at its byte offset in ``start_offsets``.

    Arrow only slices by a constant, so this builds an offsets buffer that splits each text in two.
    """
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ].repeat(2)[:-1]
    bounds[1::2] += start_offsets
    parts = pa.LargeStringArray.from_buffers(2 * len(texts), pa.py_buffer(bounds), data)
    return parts.take(np.arange(1, len(parts), 2))
