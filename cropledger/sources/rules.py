"""Parsing rules: crop markers locate a crop's table, and label rules locate a measure's row within it.

Both rule tables are configuration. Each is collected once, subject to a row limit, and embedded
in the query plan, so applying the rules requires no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Row, SparkSession

from cropledger.domain import CROPS
from cropledger.sources.tables import read_table

MAX_RULE_TABLE_ROWS = 1_000

_WORD_CHARACTER_PATTERN = r"[\p{L}\p{N}_]"


@dataclass(frozen=True)
class CropMarker:
    """Title patterns that mark the start and end of a crop's table. End patterns are in priority order."""

    crop: str
    start_pattern: str
    end_patterns: list[str]
    sheet_title: str


@dataclass(frozen=True)
class LabelRule:
    """A measure's row label, effective from ``valid_from`` until the next rule for the same crop, kind and measure."""

    rule_id: int
    crop: str
    kind: str
    measure_name: str
    valid_from: date
    match_kind: str
    label_text: str
    strip_words: list[str]
    sheet_width: int | None

    @property
    def line_pattern(self) -> str:
        """Spark regex matching a full line that contains this label. ``word`` rules require word boundaries."""
        label_pattern = re.escape(self.label_text)
        if self.match_kind == "word":
            label_pattern = f"{label_pattern}(?<!{_WORD_CHARACTER_PATTERN}{label_pattern})(?!{_WORD_CHARACTER_PATTERN})"
        return rf"(?dmU)^[^\S\n]*+.*?{label_pattern}.*"


def read_crop_markers(
    spark: SparkSession, data_dir: str, crops: Sequence[str] = CROPS
) -> list[CropMarker]:
    """Read the markers for ``crops``, sorted by crop name."""
    markers = [
        CropMarker(**row.asDict())
        for row in _read_sorted_rules(spark, data_dir, "crop_markers")
        if row.crop in crops
    ]
    if not markers:
        raise ValueError(f"crop_markers has no row for any of {', '.join(crops)}")
    return markers


def read_label_rules(spark: SparkSession, data_dir: str) -> list[LabelRule]:
    """Read all label rules, sorted by rule ID."""
    return [
        LabelRule(**row.asDict())
        for row in _read_sorted_rules(spark, data_dir, "label_rules")
    ]


def _read_sorted_rules(spark: SparkSession, data_dir: str, name: str) -> list[Row]:
    rows = read_table(spark, data_dir, name).take(MAX_RULE_TABLE_ROWS + 1)
    if len(rows) > MAX_RULE_TABLE_ROWS:
        raise ValueError(
            f"{name} has more than {MAX_RULE_TABLE_ROWS} rows, too many for a rule book"
        )
    return sorted(rows, key=lambda row: row[0])
