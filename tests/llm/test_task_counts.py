"""Tests that a corpus too large for the session's shuffle partitions uses more tasks and gives the same results."""

import re

import pytest

from cropledger.llm import frames
from cropledger.llm.queries import END_OF_DOCUMENT_ID
from cropledger.llm.substrings import remove_repeated_passages
from cropledger.llm.token_files import read_token_files, write_token_files
from cropledger.session import materialize
from tests.llm.corpus import make_documents, random_words, words_of
from tests.llm.test_substrings import brute_force_deduplicate
from tests.llm.test_token_files import reference_token_ids, tokenizer_path
from tests.support import select_sorted

NUM_TASKS = 11
TEXTS = [
    " ".join(random_words(i, 10) + random_words(f"shared {i % 7}", 22))
    for i in range(220)
]


@pytest.fixture
def docs(spark, monkeypatch):
    df = materialize(make_documents(spark, TEXTS))
    monkeypatch.setattr(
        frames, "TASK_BYTES", frames.total_text_bytes(df) // NUM_TASKS + 1
    )
    return df


def test_uses_session_partition_count_until_size_limit_is_exceeded(spark):
    sizes = (0, 8 * frames.TASK_BYTES, 8 * frames.TASK_BYTES + 1, 100 * 1024**4)
    assert [frames.estimate_shuffle_partitions(spark, size) for size in sizes] == [
        None,
        None,
        9,
        819_200,
    ]


def test_passage_deduplication_scales_all_shuffles_and_scans_texts_once(docs):
    deduplicated_df = remove_repeated_passages(docs)
    assert [
        words_of(row.text) for row in sorted(deduplicated_df.collect())
    ] == brute_force_deduplicate(TEXTS, 20)
    plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert set(re.findall(r"hashpartitioning\(\S+, (\d+)\)", plan)) == {str(NUM_TASKS)}
    assert plan.count("FileScan") == 1


def test_token_file_write_tasks_scale_with_text_size(spark, docs, out_dir):
    write_token_files(docs, out_dir, tokenizer_path(), END_OF_DOCUMENT_ID, by_word=True)
    assert spark.read.parquet(f"{out_dir}/manifest").count() == NUM_TASKS
    assert [
        ids
        for _, ids in select_sorted(read_token_files(spark, out_dir), "start", "ids")
    ] == reference_token_ids(TEXTS)
