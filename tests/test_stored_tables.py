"""Tests for incrementally appended tables and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from copaylake.functions.times import utc_date
from copaylake.sources import filesystem
from copaylake.sources.bucketed import BucketedTable
from copaylake.sources.history import HistoryTable, collect_days
from copaylake.sources.scratch import (
    IterationCheckpointer,
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from tests.support.feeds import at, collect_sorted_rows, table

_PAIRS_SCHEMA = "key string, value int"
_EVENTS_SCHEMA = "id int, time timestamp"


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    bucketed = BucketedTable(spark, str(tmp_path), _PAIRS_SCHEMA, "key")
    assert bucketed.read().isEmpty()
    for batch_id, rows in [
        (0, [("a", 1), (None, 1)]),
        (1, []),
        (2, [("a", 5)]),
        (2, [("a", 5)]),
    ]:
        bucketed.append(table(spark, _PAIRS_SCHEMA, rows), batch_id)
    assert collect_sorted_rows(bucketed.read()) == [(None, 1), ("a", 1), ("a", 5)]
    assert collect_sorted_rows(
        spark.read.parquet(bucketed.path), "key", "value"
    ) == collect_sorted_rows(bucketed.read())


def test_uncommitted_batch_is_ignored_and_discarded(spark, tmp_path):
    bucketed = BucketedTable(spark, str(tmp_path), _PAIRS_SCHEMA, "key")
    bucketed.append(table(spark, _PAIRS_SCHEMA, [("a", 1)]))
    bucketed.append(table(spark, _PAIRS_SCHEMA, [("a", 2), ("half", 2)]))
    max(tmp_path.rglob("_COMMITTED")).unlink()
    assert collect_sorted_rows(bucketed.read()) == [("a", 1)]
    bucketed.append(table(spark, _PAIRS_SCHEMA, [("b", 3)]))
    assert collect_sorted_rows(bucketed.read()) == [("a", 1), ("b", 3)]


def test_table_missing_from_catalog_keeps_its_bucketing(spark, configure, tmp_path):
    BucketedTable(spark, str(tmp_path / "old"), _PAIRS_SCHEMA, "key").append(
        table(spark, _PAIRS_SCHEMA, [("a", 1)])
    )
    shutil.copytree(tmp_path / "old", tmp_path / "new")
    configure({"spark.sql.shuffle.partitions": "3"})
    bucketed = BucketedTable(spark, str(tmp_path / "new"), _PAIRS_SCHEMA, "key")
    bucketed.append(table(spark, _PAIRS_SCHEMA, [("a", 2)]))
    assert collect_sorted_rows(bucketed.read().groupBy("key").sum()) == [("a", 3)]


def test_history_table_deduplicates_rows_and_prunes_day_partitions(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path), _EVENTS_SCHEMA, utc_date("time"))
    monday = (1, at("2025-01-06T23:59:59"))
    tuesday = (2, at("2025-01-07"))
    undated = (3, None)
    assert (
        len(
            collect_sorted_rows(
                history.append_unseen(
                    table(spark, _EVENTS_SCHEMA, [monday, monday, undated]),
                    "a/b",
                    ["id"],
                )
            )
        )
        == 2
    )
    for _ in range(2):
        assert collect_sorted_rows(
            history.append_unseen(
                table(spark, _EVENTS_SCHEMA, [monday, tuesday, undated]), 1, ["id"]
            )
        ) == [tuesday]

    assert collect_sorted_rows(history.read()) == [monday, tuesday, undated]
    assert collect_sorted_rows(history.read(without="a/b")) == [tuesday]
    tuesday_df = history.read(
        collect_days(table(spark, _EVENTS_SCHEMA, [tuesday]), history.day)
    )
    assert (collect_sorted_rows(tuesday_df), len(tuesday_df.inputFiles())) == (
        [tuesday],
        1,
    )
    assert history.read([]).isEmpty()


def test_checkpointer_keeps_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer("counting")
    first = checkpointer.store(spark.range(3))
    second = checkpointer.store(first.selectExpr("id + 1 AS id"))
    assert collect_sorted_rows(second) == [(1,), (2,), (3,)]
    assert not any(Path(urlparse(file).path).exists() for file in first.inputFiles())


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    folder = create_scratch_folder(spark, "test")
    assert Path(urlparse(folder).path).is_dir()
    assert folder.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_short_lived_scratch_removes_only_folders_created_in_scope(spark):
    before = materialize(spark.range(3), "before")
    with pytest.raises(ConnectionError), short_lived_scratch():
        scoped_folder = Path(urlparse(create_scratch_folder(spark, "within")).path)
        assert scoped_folder.is_dir()
        raise ConnectionError("the batch failed")
    after = materialize(before, "after")
    assert not scoped_folder.exists()
    assert before.count() == after.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "test")


def test_make_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.make_folder(spark, str(tmp_path))
