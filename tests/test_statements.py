"""Compare each job with its reference SQL statement on the sample tables."""

import pytest

from cropledger.jobs import JOBS
from cropledger.statements import list_statement_names
from tests.support import assert_same_rows, run_statement


@pytest.mark.parametrize(
    "name", [name for name in list_statement_names() if name in JOBS]
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    expected = run_statement(name, sample_dir)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, sample_dir), expected)


def test_parse_reject_reasons_match_reference_sql(spark, sample_dir):
    rejects_df = JOBS["parse_rejects"](spark, sample_dir)
    assert_same_rows(
        rejects_df.drop("evidence"), run_statement("parse_reject_reasons", sample_dir)
    )
    assert rejects_df.filter(
        "reason IN ('bad_number', 'bad_layout') AND evidence IS NULL"
    ).isEmpty()
