"""Tests for section extraction. All report texts are synthetic."""

import random
import re
from pathlib import Path

from cropledger.operators.sections import split_into_sections
from cropledger.plans.download.extracts import (
    crop_sections,
    matching_sheets,
    title_cell_matches,
)
from cropledger.sources.rules import CropMarker
from tests.rows import (
    COTTON_END_MARKER,
    COTTON_TITLE,
    make_cotton_table,
    make_download,
    make_sheet_cells,
)
from tests.support import append_rows, month, select_sorted

MARKER = CropMarker(
    "rye", r"Rye\s+Table\.?", [r"Oat\s+Table", r"The\s*End"], "Rye Table"
)


def cut(spark, bodies: list[str | None]) -> list[tuple]:
    texts_df = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    return [
        row[1:]
        for row in select_sorted(
            split_into_sections(texts_df, [MARKER]),
            "n",
            "outcome",
            "end_rank",
            "section",
        )
    ]


def test_section_boundaries(spark):
    cases = {
        "Rye Table 1 Oat Table": ("ok", 1, "Rye Table 1 "),
        "a\nrye\u00a0\nTABLE 1 TheEnd": ("ok", 2, "a\nrye\u00a0\nTABLE 1 "),
        "a\n🌾b\r\nc\rd\n穂 Rye Table\nThe End ß oat\ttable": (
            "ok",
            1,
            "🌾b\r\nc\rd\n穂 Rye Table\nThe End ß ",
        ),
        "\n\n\nRye TableOat Table Rye Table Oat Table": ("ok", 1, "\n\nRye Table"),
        "Oat Table Rye Table": ("no_end", None, None),
        "Oat Table": ("no_start", None, None),
        "": ("no_start", None, None),
        None: ("no_start", None, None),
    }
    assert cut(spark, list(cases)) == list(cases.values())


def test_sections_of_random_texts_match_reference_implementation(spark):
    def extract_expected_section(body: str) -> tuple:
        title = re.search(MARKER.start_pattern, body, re.IGNORECASE)
        if not title:
            return "no_start", None, None
        end_splits = [
            re.split(pattern, body[title.end() :], flags=re.IGNORECASE)
            for pattern in MARKER.end_patterns
        ]
        for rank, parts in enumerate(end_splits, start=1):
            if len(parts) > 1:
                return (
                    "ok",
                    rank,
                    "\n".join(body[: title.start()].split("\n")[-3:])
                    + title[0]
                    + parts[0],
                )
        return "no_end", None, None

    tokens = [
        "\n",
        "\n",
        "\r\n",
        " ",
        "é",
        "🌾",
        "word",
        "rye\ntable",
        "Rye\u2003Table.",
        "OAT TABLE",
        "the\u00a0end",
    ]
    rng = random.Random(1)
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(2000)]
    assert cut(spark, bodies) == [extract_expected_section(body) for body in bodies]


def test_crop_year_partition_is_read_and_overwritten_independently(
    spark, data_dir, out_dir
):
    report = make_download(
        "a.txt",
        make_cotton_table() + COTTON_END_MARKER,
        file_id=1,
        report_month=month("2001-05"),
    )
    append_rows(
        data_dir,
        "report_files",
        [
            report,
            report,
            make_download("b.txt", "gone", http_status=404),
            make_download("c.xls"),
        ],
    )
    for _ in range(2):
        assert crop_sections(spark, data_dir, out_dir).count() == 3
    partition_df = spark.read.parquet(
        str(Path(out_dir, "crop_sections/crop=cotton/report_year=2001"))
    )
    assert select_sorted(partition_df, "file_id", "section") == [
        (1, make_cotton_table())
    ]

    append_rows(
        data_dir,
        "report_files",
        [
            report | {"file_id": 2},
            report | {"file_id": 3, "report_month": month("2002-01")},
        ],
    )
    refreshed_df = crop_sections(spark, data_dir, out_dir, crops=["cotton"], year=2001)
    assert select_sorted(refreshed_df, "file_id", "crop") == [
        (1, "corn"),
        (1, "cotton"),
        (1, "soybean"),
        (2, "cotton"),
    ]


def test_title_match_in_any_cell_selects_entire_sheet(spark, data_dir, out_dir):
    wide_sheet = [
        [
            COTTON_TITLE.upper() if col_no in (0, 25, 26, 255) else None
            for col_no in range(256)
        ],
        [" ", ""],
    ]
    two_crop_sheet = [
        [
            "US\u00a0Cotton Supply\nand Use 1 and U.S. Soybeans and Products Supply and Use"
        ]
    ]
    cells = (
        make_sheet_cells([["Contents"]], 1, file_id=7)
        + make_sheet_cells(wide_sheet, 2, file_id=7)
        + make_sheet_cells(two_crop_sheet, 5, file_id=7)
    )
    append_rows(data_dir, "report_cells", cells * 2)
    matches_df = title_cell_matches(spark, data_dir).filter("sheet_pos = 2")
    assert select_sorted(matches_df, "col_letters") == [
        ("A",),
        ("AA",),
        ("IV",),
        ("Z",),
    ]
    sheets_df = matching_sheets(spark, data_dir, out_dir)
    assert select_sorted(
        sheets_df, "crop", "sheet_pos", "kept_order", "title_cells", "filled_cells"
    ) == [
        ("cotton", 2, 1, 4, 5),
        ("cotton", 5, 2, 1, 1),
        ("soybean", 5, 1, 1, 1),
    ]
    assert spark.read.parquet(f"{out_dir}/matching_cells/crop=cotton").count() == 7
