"""Domain constants and key columns for the crop bulletins.

A *series* is one publication. Each month it reports three *measures* in four *vintages* for each
*crop*. A *pair* is a (series, crop) combination. It has at most one current row per calendar
month, which bounds the size of the window partitions and arrays that jobs build per pair.
"""

from collections.abc import Iterable
from datetime import date

# The report name as it appears in file names and, in upper case, in every page header.
REPORT_NAME = "bulletin"

CROPS = ("corn", "cotton", "soybean")
MEASURES = ("planted_area", "harvested_area", "yield")
VINTAGES = (
    "year_minus_2",
    "year_minus_1",
    "current_year_last_month",
    "current_year_current_month",
)
VALUE_COLUMNS = tuple(
    f"{vintage}_{measure}" for measure in MEASURES for vintage in VINTAGES
)
VALUES_SCHEMA = ", ".join(f"{name} double" for name in VALUE_COLUMNS)

# A season starts in May, and the May report contains the official figures for the previous season.
SEASON_START_MONTH = 5

# Year range covered by the publishers' archives.
FIRST_ARCHIVE_YEAR = 1995
LAST_ARCHIVE_YEAR = 2026

# Months in which no bulletin was issued.
KNOWN_MISSING_MONTHS = (date(2013, 10, 1), date(2019, 1, 1), date(2025, 10, 1))

PAIR_KEY = ["series_id", "crop"]
MONTH_KEY = [*PAIR_KEY, "report_month"]
MEASURE_KEY = [*MONTH_KEY, "measure_name"]
SEASON_KEY = [*PAIR_KEY, "season"]


def validate_crops(crops: Iterable[str]) -> list[str]:
    """Return ``crops`` deduplicated, raising ``ValueError`` if it is empty or contains an unknown crop."""
    unique_crops = list(dict.fromkeys(crops))
    if not unique_crops or not set(unique_crops) <= set(CROPS):
        raise ValueError(
            f"crops must be one or more of {', '.join(CROPS)}; got {unique_crops}"
        )
    return unique_crops
