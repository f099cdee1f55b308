"""Crop and month filters that define the scope of a run."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, regexp_extract

from cropledger.domain import CROPS, validate_crops
from cropledger.functions import ColumnOrName

# Matches the first crop that appears in a path as a folder name or file name prefix.
_PATH_CROP_PATTERN = rf"(?:^|/)(?:for_crop=)?({'|'.join(CROPS)})(?:/|_[^/]*$)"
_PATH_MONTH_PATTERN = r"_([12][0-9]{3})_(0[1-9]|1[0-2])\.(?:txt|xls)$"


@dataclass(frozen=True)
class RunScope:
    """The crops and month range that a run processes, and its fetch time cutoff."""

    crops: Sequence[str] = CROPS
    start: date | None = None
    end: date | None = None
    fetched_before: datetime | None = None

    def __post_init__(self):
        validate_crops(self.crops)
        if self.start and self.end and self.end < self.start.replace(day=1):
            raise ValueError(
                f"the end month {self.end:%Y-%m} lies before the start month {self.start:%Y-%m}"
            )

    @property
    def period(self) -> str | None:
        """A label for the month range, such as ``2020-01_last``, or None if neither bound is set."""
        first, last = (
            f"{bound:%Y-%m}" if bound else default
            for bound, default in ((self.start, "first"), (self.end, "last"))
        )
        return f"{first}_{last}" if self.start or self.end else None

    def covers_task(self) -> Column:
        """Return a predicate matching tasks for the selected crops between the start and end months, inclusive."""
        in_scope = col("crop").isin(*self.crops)
        if self.start:
            in_scope &= col("report_month") >= self.start.replace(day=1)
        return in_scope & (col("report_month") <= self.end) if self.end else in_scope

    def of_fetches(self, fetches: DataFrame) -> DataFrame:
        """Filter to the pages or files fetched before the cutoff, if one is set."""
        return (
            fetches.filter(col("fetched_at") < self.fetched_before)
            if self.fetched_before
            else fetches
        )

    def skips(self, relative_path: str) -> bool:
        """Return whether a path names an out-of-scope crop or month. Folder paths must end in a slash."""
        crop_match = re.search(_PATH_CROP_PATTERN, relative_path)
        month_match = re.search(_PATH_MONTH_PATTERN, relative_path)
        if crop_match and crop_match[1] not in self.crops:
            return True
        if not month_match:
            return False
        month = date(int(month_match[1]), int(month_match[2]), 1)
        return not (self.start or month).replace(day=1) <= month <= (self.end or month)


def extract_crop_from_path(relative_path: ColumnOrName) -> Column:
    """Extract a path's crop as :meth:`RunScope.skips` does. Null means that no crop filter excludes the file."""
    return nullif(regexp_extract(relative_path, _PATH_CROP_PATTERN, 1), lit(""))
