from pathlib import Path
from unittest import mock

import pytest

from cropledger.operators.ranking import get_latest_per_key
from cropledger.session import get_shared_folder
from cropledger.sources import stored_table
from cropledger.sources.output import Output
from cropledger.sources.stored_table import StoredTable, DeduplicationRule
from tests.stops import SimulatedCrash, crash_before_commit
from tests.support import select_sorted

PARTITION_BY_TENS = "key DIV 10"


def rows(spark, *pairs: tuple[int, int]):
    return spark.createDataFrame(list(pairs), "key int, version int")


def keep_newest(stored, batch):
    return get_latest_per_key(stored.unionByName(batch), ["key"], "version", "key")


def test_merge_rewrites_only_affected_partitions(spark, out_dir):
    table = StoredTable(spark, out_dir, PARTITION_BY_TENS)
    table.merge(rows(spark, (1, 1), (2, 5), (11, 1)), keep_newest)
    snapshot_df = table.read()
    untouched_files = table.read([1]).inputFiles()
    assert table.merge(rows(spark, (1, 2), (2, 2), (-21, 2)), keep_newest) == {0, -2}

    reopened = StoredTable(spark, out_dir, "another_expression")
    assert select_sorted(reopened.read(), "key", "version") == [
        (-21, 2),
        (1, 2),
        (2, 5),
        (11, 1),
    ]
    assert (reopened.partitioning, reopened.read([1]).inputFiles()) == (
        PARTITION_BY_TENS,
        untouched_files,
    )
    assert select_sorted(snapshot_df, "key", "version") == [(1, 1), (2, 5), (11, 1)]
    assert [Path(folder).name for folder in reopened.unused_folders()] == ["part=0"]


def test_merge_is_atomic_and_idempotent(spark, out_dir):
    StoredTable(spark, out_dir, PARTITION_BY_TENS).replace(rows(spark, (1, 1)))
    batch = rows(spark, (1, 2), (11, 2))
    with crash_before_commit("versions"), pytest.raises(SimulatedCrash):
        StoredTable(spark, out_dir).merge(batch, keep_newest)
    assert select_sorted(StoredTable(spark, out_dir).read(), "key", "version") == [
        (1, 1)
    ]
    for _ in range(2):
        StoredTable(spark, out_dir).merge(batch, keep_newest)
    assert select_sorted(StoredTable(spark, out_dir).read(), "key", "version") == [
        (1, 2),
        (11, 2),
    ]


def test_add_new_skips_existing_keys_but_returns_their_partitions(spark, out_dir):
    table = StoredTable(spark, out_dir, PARTITION_BY_TENS)
    assert table.add_new(rows(spark), ["key"]) == set()
    table.add_new(rows(spark, (1, 1), (1, 1)), ["key"])
    assert table.add_new(rows(spark, (1, 1), (12, 1), (12, 1)), ["key"]) == {0, 1}
    assert select_sorted(table.read(), "key") == [(1,), (12,)]


def test_add_new_compacts_partition_at_folder_limit(spark, out_dir, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS_PER_PARTITION", 2)
    table = StoredTable(spark, out_dir, PARTITION_BY_TENS)
    file_counts = []
    for key in range(4):
        table.add_new(rows(spark, (0, 1), (key, 1)), ["key"])
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [1, 2, 1, 2]
    assert select_sorted(table.read(), "key") == [(0,), (1,), (2,), (3,)]


def test_upsert_appends_until_folder_limit_then_compacts(spark, out_dir, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS_PER_PARTITION", 2)
    StoredTable(
        spark, out_dir, PARTITION_BY_TENS, DeduplicationRule(["key"], "version DESC")
    ).upsert(rows(spark, (1, 5), (1, 4), (2, 1)))
    states = []
    for batch in ([(1, 3), (2, 2)], [(2, 2), (3, 1)]):
        table = StoredTable(spark, out_dir)
        table.upsert(rows(spark, *batch))
        states.append(
            (
                len(table.read().inputFiles()),
                select_sorted(table.read(), "key", "version"),
            )
        )
    assert states == [(2, [(1, 5), (2, 2)]), (1, [(1, 5), (2, 2), (3, 1)])]


def test_overwrite_archives_previous_table_and_failed_write_has_no_effect(
    spark, out_dir
):
    output = Output(spark, out_dir)
    original_df = output.write("own", rows(spark, (1, 1)))
    with pytest.raises(SimulatedCrash), output.replacing("own") as folder:
        rows(spark, (2, 1)).write.parquet(folder)
        raise SimulatedCrash
    assert select_sorted(
        output.write("own", original_df.selectExpr("key + 10 AS key")), "key"
    ) == [(11,)]
    assert select_sorted(
        spark.read.parquet(*map(str, Path(out_dir).glob("_replaced/*/own"))), "key"
    ) == [(1,)]


def test_write_overwrites_job_output_but_rejects_unmanaged_folder(spark, out_dir):
    unmanaged_file = Path(out_dir, "foreign", "keep.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("not written by a job")
    with pytest.raises(FileExistsError):
        Output(spark, out_dir).write("foreign", rows(spark, (1, 1)))
    assert unmanaged_file.exists()
    Output(spark, out_dir).write("own", rows(spark, (1, 1)))
    assert select_sorted(
        Output(spark, out_dir).write("own", rows(spark, (2, 1))), "key"
    ) == [(2,)]


def test_concurrent_writer_fails_on_commit_conflict(spark, out_dir):
    first_writer, second_writer = (
        StoredTable(spark, out_dir, PARTITION_BY_TENS) for _ in range(2)
    )
    first_writer.replace(rows(spark, (1, 1)))
    with pytest.raises(FileExistsError):
        second_writer.replace(rows(spark, (2, 1)))


def test_shared_folder_must_be_configured_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = "hdfs://namenode/shared/"
    assert get_shared_folder(mock_spark) == "hdfs://namenode/shared"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
