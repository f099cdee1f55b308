"""Validate approximate and sampled results against exact counts."""

import math
import statistics

import pytest

from cropledger.jobs import JOBS
from cropledger.operators.archive import estimate_frequent_texts
from cropledger.operators.saved_files import index_files, sample_files
from cropledger.sources.tables import read_table
from tests.support import assert_same_rows, select_sorted, sorted_rows, run_statement


@pytest.fixture(scope="module")
def large_dir(samples) -> str:
    return str(samples / "sf0.1")


def test_distinct_counts_are_within_five_percent(spark, large_dir):
    exact_rows = sorted_rows(run_statement("exact_distinct_reports", large_dir))
    assert select_sorted(JOBS["approx_distinct_reports"](spark, large_dir), "*") == [
        (
            year,
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for year, row_count, *distinct_counts in exact_rows
    ]


def test_quantile_rank_error_is_within_half_a_percent(spark, large_dir):
    groups = sorted_rows(run_statement("sorted_revisions", large_dir))
    estimates = select_sorted(JOBS["approx_revision_quantiles"](spark, large_dir), "*")
    for row, (*key, revisions) in zip(estimates, groups, strict=True):
        assert row[:4] == (*key, len(revisions))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            min_rank = math.floor((quantile - 0.005) * len(revisions))
            max_rank = math.ceil((quantile + 0.005) * len(revisions))
            assert (
                revisions[max(min_rank, 1) - 1]
                <= estimate
                <= revisions[min(max_rank, len(revisions)) - 1]
            )


def test_finds_frequent_texts_when_cardinality_exceeds_sketch_capacity(spark):
    total = 1_000_000
    text_expr = """
        CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1500 IN (1, 2, 4) THEN 'just frequent'
             WHEN id % 1002 = 5 THEN 'just rare' ELSE string(id) END AS cell_text
    """
    blanks_df = spark.range(total).selectExpr("IF(id % 2 = 0, '', NULL) AS cell_text")
    estimated_counts = dict(
        estimate_frequent_texts(
            spark.range(total).selectExpr(text_expr).union(blanks_df), share=0.002
        ).collect()
    )
    assert estimated_counts == pytest.approx(
        {"hot": total / 3, "just frequent": total / 500}, abs=total / 1000
    )


def test_stratified_sample_has_exact_size_and_is_uniform_and_order_independent(
    spark, large_dir
):
    sample_df = JOBS["spot_check_sample"](spark, large_dir)
    group_size_by_id = dict(select_sorted(sample_df, "save_id", "group_files"))
    positions = []
    for save_ids in run_statement("sampling_groups", large_dir)["save_ids"].to_pylist():
        assert [
            group_size_by_id[save_id]
            for save_id in save_ids
            if save_id in group_size_by_id
        ] == [len(save_ids)] * min(5, len(save_ids))
        if len(save_ids) > 5:
            positions += [
                index / (len(save_ids) - 1)
                for index, save_id in enumerate(save_ids)
                if save_id in group_size_by_id
            ]
    assert len(positions) >= 400 and 0.45 < statistics.mean(positions) < 0.55
    shuffled_df = read_table(spark, large_dir, "saved_files").repartition(5)
    assert_same_rows(
        sample_files(index_files(shuffled_df), per_group=5, seed=0), sample_df
    )
