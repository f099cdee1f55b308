"""Tests for the supply-and-use balance, using synthetic reports."""

import pytest

from cropledger.plans.parse.supply import supply_use_balance
from tests.rows import save, make_sheet_cells
from tests.support import append_rows, month, select_sorted

TEXT = """Output rose in 2019 2020 2021
Output 1 2 3 4 5
Carry-in :  10 10 10
 OUTPUT * :\t100 100 120\r
Output 7 7 7 7
Inbound\u00a0 trade 5 NA 5
Available, all 115 115 115
Home use 60 60 60
Shipped abroad 40 40 40
Used, all 100 0 100
Carry-out 15 15 15
Mean price 2/ 1e999 2.5 3
"""


def test_balance_items_origins_and_findings_match_expected_values(
    spark, data_dir, out_dir
):
    text_files = [
        save("corn_2020_05.txt", TEXT),
        save("corn_2020_06.txt", "No table."),
        save("cotton_2020_05.txt", TEXT),
    ]
    workbooks = [
        save("corn_2020_05.xls", save_id=1),
        save("corn_2020_06.xls", save_id=2),
    ]
    append_rows(data_dir, "saved_files", text_files + workbooks)
    grid = [
        ["Output", 0, 0, 0],
        ["Opening\nstocks", None, "1 2", 3, "4 *"],
        *[["-"]] * 300,
        ["Output", 5, 6, 7, 8],
    ]
    cells = make_sheet_cells([*grid, ["Opening stocks", 9, 9, 9, 9]], save_id=2)
    second_sheet = make_sheet_cells([[], ["Imports", 1, 1, 1]], sheet_pos=2, save_id=2)
    append_rows(
        data_dir,
        "saved_cells",
        [*make_sheet_cells(grid, save_id=1), *cells, *cells, *second_sheet],
    )

    balance_df = supply_use_balance(
        spark, data_dir, out_dir, ["corn"], {"exports": ["Shipped  Abroad:"]}
    )
    assert select_sorted(
        balance_df.filter("origin = 'txt'"),
        "vintage",
        "production",
        "price",
        "imbalance",
        "stocks_to_use",
    ) == [
        ("current_year_current_month", 120, 3, 20, 15),
        ("current_year_last_month", None, None, None, None),
        ("year_minus_1", 100, 2.5, None, None),
        ("year_minus_2", 100, None, 0, 15),
    ]
    assert select_sorted(
        balance_df.filter("origin = 'xls'"),
        "report_month",
        "opening_stocks",
        "production",
        "imports",
    ) == [(month("2020-06"), value, value + 4, None) for value in (1, 2, 3, 4)]
    findings = select_sorted(
        spark.read.parquet(f"{out_dir}/balance_findings"),
        "origin",
        "finding",
        "difference",
    )
    expected_differences = {
        "imbalance": 20,
        "wrong_total_supply": -20,
        "wrong_total_use": -100,
    }
    assert findings[:3] == [
        ("txt", *finding) for finding in expected_differences.items()
    ]
    assert findings[3:] == [("xls", "absent_item", None)] * 7


@pytest.mark.parametrize(
    "labels",
    [{"area": ["planted"]}, {"price": []}, {"price": [" * "]}, {"price": ["price 2"]}],
)
def test_rejects_unmatchable_labels(spark, data_dir, labels):
    with pytest.raises(ValueError):
        supply_use_balance(spark, data_dir, labels=labels)
