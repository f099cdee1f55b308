"""List and parse the report files in a raw folder on disk."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cropledger.domain import MONTH_KEY
from cropledger.operators import raw_files
from cropledger.operators.grids import Grids
from cropledger.operators.measures import parse_file_measures
from cropledger.scope import RunScope
from cropledger.session import materialize, run_concurrently
from cropledger.sources.files import repartition_by_size, list_files, with_content
from cropledger.sources.rules import CropMarker, LabelRule


class ParsedFiles(NamedTuple):
    """The ``measures`` parsed from readable files, and the ``problems`` of unreadable files keyed by ``file_id``."""

    measures: DataFrame
    problems: DataFrame


def list_raw_folder(
    spark: SparkSession, raw_dir: str, scope: RunScope, series_id: int | None
) -> DataFrame:
    """List the folder's current report files and unrecognized files, skipping folders of crops outside ``scope``."""
    return raw_files.identify_files(list_files(spark, raw_dir, scope=scope), series_id)


def parse_files(
    index: DataFrame,
    raw_dir: str,
    markers: Sequence[CropMarker],
    rules: Sequence[LabelRule],
) -> ParsedFiles:
    """Parse only the report files listed in the materialized ``index``, reading each file once."""

    def read_contents(kind: str) -> DataFrame:
        return with_content(
            repartition_by_size(index.filter(index["kind"] == kind)), raw_dir
        )

    texts, cells = run_concurrently(
        index.sparkSession,
        lambda: materialize(raw_files.decode_texts(read_contents("txt"))),
        lambda: materialize(raw_files.extract_first_sheet_cells(read_contents("xls"))),
    )
    problems = (
        texts.select("file_id", "problem")
        .union(cells.select("file_id", "problem"))
        .filter("problem IS NOT NULL")
    )
    workbooks = (
        index.filter("kind = 'xls'")
        .join(problems, "file_id", "left_anti")
        .select(*MONTH_KEY, "file_id")
    )
    grids = Grids(cells, ["file_id"], markers)
    return ParsedFiles(
        parse_file_measures(texts.filter("problem IS NULL"), workbooks, grids, rules),
        problems,
    )
