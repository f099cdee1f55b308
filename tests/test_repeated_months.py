"""Check that deduplicating exported panels shuffles values only for duplicate months. All rows are synthetic."""

import pytest

from cropledger.domain import MONTH_KEY, VALUE_COLUMNS
from cropledger.operators import panel_sheets
from cropledger.session import materialize, using_settings
from tests.support import month, select_sorted, session_settings

FIRST, SECOND = VALUE_COLUMNS[:2]
TEXT_ROW_SCHEMA = """
    path string, path_crop string, series_id string, crop string, problem string,
    row_no int, col_nos array<int>, texts array<string>, header_counts array<int>"""


def make_stored_rows(spark, *records: tuple):
    """Parse and materialize rows for one file from (series ID, month, *leading value strings) tuples."""
    width = len(panel_sheets.PANEL_COLUMNS)
    text_rows = [
        (
            "file",
            "corn",
            series_id,
            "corn",
            None,
            row_no,
            list(range(width)),
            texts + [None] * (width - len(texts)),
            None,
        )
        for row_no, (series_id, *texts) in enumerate(records, start=1)
    ]
    return materialize(
        panel_sheets.parse_text_rows(spark.createDataFrame(text_rows, TEXT_ROW_SCHEMA))
    )


def count_shuffled_rows(df) -> int:
    """Run a query and count the shuffle records written. It must have no joins and be planned with AQE disabled."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if node.children().nonEmpty():
            nodes.append(node.children().head())
    return total


def test_duplicate_detection_shuffles_one_row_per_year_and_finds_exact_months(
    spark, monkeypatch
):
    all_months = [
        f"{year}-{month_no:02d}" for year in (1969, 1970) for month_no in range(1, 13)
    ]
    duplicate_months = ["1969-01", "1969-12", "1970-02"]
    input_df = make_stored_rows(
        spark,
        *(
            ("1", year_month, "1")
            for year_month in all_months + duplicate_months + duplicate_months[:1] * 500
        ),
    )
    captured_dfs = []
    monkeypatch.setattr(
        panel_sheets,
        "materialize",
        lambda keys: captured_dfs.append(keys) or materialize(keys),
    )
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        deduplicated_df = panel_sheets.deduplicate_panel_months(input_df.coalesce(2))
        assert 0 < count_shuffled_rows(captured_dfs[0]) <= 4
    assert select_sorted(captured_dfs[0], "report_month") == [
        (month(year_month),) for year_month in duplicate_months
    ]
    expected_counts = dict.fromkeys(all_months, 1) | {
        "1969-01": 502,
        "1969-12": 2,
        "1970-02": 2,
    }
    assert select_sorted(deduplicated_df, "report_month", "copies") == [
        (month(year_month), count) for year_month, count in expected_counts.items()
    ]


def test_values_are_not_shuffled_when_months_are_unique(spark, capsys):
    input_df = make_stored_rows(
        spark, ("1", "2020-01", "1"), ("1", "2020-02", "x"), ("2", "2020-01", "3")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = panel_sheets.deduplicate_panel_months(input_df)
        deduplicated_df.explain()
        panel_sheets.panel_rejects(input_df, materialize(deduplicated_df)).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


@pytest.mark.parametrize("broadcast_months", [1, 1000])
def test_deduplicated_months_and_rejects_match_with_and_without_broadcast(
    spark, monkeypatch, broadcast_months
):
    monkeypatch.setattr(panel_sheets, "_BROADCAST_MONTHS", broadcast_months)
    edge_cases = [
        ("1", "2020-01", "1", "2"),
        ("1", "2020-02", "x", "2"),
        ("1", "2020-03"),
        *[("1", "2020-04", "1", "2")] * 2,
        *[("1", "2020-05", text, "2") for text in ("1", "")],
        *[("1", "2020-06", text, "2") for text in ("1", "x")],
        *[("1", "soon", "1")] * 2,
    ]
    # Use enough duplicates to saturate the smallest Bloom filter, so unique months pass as false positives.
    filler_rows = [
        (str(series_id), "2020-01", "5")
        for series_id in [*range(2, 300), *range(2, 150)]
    ]
    input_df = make_stored_rows(spark, *edge_cases, *filler_rows)
    deduplicated_df = materialize(panel_sheets.deduplicate_panel_months(input_df))
    assert select_sorted(
        deduplicated_df,
        "series_id",
        "report_month",
        "copies",
        "conflicts",
        "problem",
        FIRST,
        SECOND,
    ) == [
        (1, month("2020-01"), 1, [], None, 1, 2),
        (1, month("2020-02"), 1, [], "bad_number", None, 2),
        (1, month("2020-03"), 1, [], None, None, None),
        (1, month("2020-04"), 2, [], "repeated_month", 1, 2),
        (1, month("2020-05"), 2, [FIRST], "conflicting_values", None, 2),
        (1, month("2020-06"), 2, [], "bad_number", 1, 2),
        *[
            (series_id, month("2020-01"), 2, [], "repeated_month", 5, None)
            for series_id in range(2, 150)
        ],
        *[
            (series_id, month("2020-01"), 1, [], None, 5, None)
            for series_id in range(150, 300)
        ],
    ]
    rejects = select_sorted(
        panel_sheets.panel_rejects(input_df, deduplicated_df),
        "series_id",
        "reason",
        "row_no",
    )
    assert [reject[1:] for reject in rejects if reject[0] == 1] == [
        *[("bad_month", row_no) for row_no in (10, 11)],
        *[("bad_number", row_no) for row_no in (2, 9)],
        *[("conflicting_values", row_no) for row_no in (6, 7)],
        *[("repeated_month", row_no) for row_no in range(4, 10)],
    ]
    assert [reject[0] for reject in rejects if reject[0] != 1] == sorted(
        [*range(2, 150)] * 2
    )


def test_deduplicates_rows_with_null_series_id(spark):
    input_df = make_stored_rows(
        spark, ("1", "2020-01", "1"), ("1", "2020-01", "1"), ("1", "2020-02", "2")
    )
    deduplicated_df = panel_sheets.deduplicate_panel_months(
        input_df.selectExpr("* EXCEPT (series_id)", "nullif(series_id, 1) AS series_id")
    )
    assert select_sorted(deduplicated_df, *MONTH_KEY, "copies", FIRST) == [
        (None, "corn", month("2020-01"), 2, 1),
        (None, "corn", month("2020-02"), 1, 2),
    ]
    assert panel_sheets.deduplicate_panel_months(
        input_df.filter("row_no < 0")
    ).isEmpty()
