"""Tests for KeyedTable, Journal and the shared work directory."""

import json
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from milepost.sources.files import Folder
from milepost.sources.journal import Journal
from milepost.sources.keyed_table import KeyedTable
from milepost.sources.tables import create_local_df
from milepost.sources.workspace import materialize, release, get_work_root
from tests.helpers import assert_same_rows, get_parquet_mtimes


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, "key string, n int")


@pytest.mark.parametrize("compact_after", [2, 16])
def test_read_applies_latest_change_per_key(spark, tmp_path, rows, compact_after):
    table = KeyedTable(spark, str(tmp_path), compact_after)
    table.create(
        ["key"], rows(("a", 1), ("a", 2), ("b", 1), ("b", 1), ("c", 1), (None, 1))
    )
    table.upsert(rows(("a", 3), (None, 3), ("d", 3)), batch=0)
    table.upsert(rows(("a", None)), batch=1, removed=rows(("c", 0), ("d", 0)))
    table.upsert(rows(("d", 5)), batch=2)
    assert_same_rows(
        KeyedTable(spark, str(tmp_path)).read(),
        [("a", None), ("b", 1), ("b", 1), ("d", 5), (None, 3)],
    )
    assert len(table.folders_in_use()) == (2 if compact_after == 2 else 4)


def test_upsert_is_idempotent_and_does_not_rewrite_files(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path)).create(["key"], rows(("a", 1)))
    mtimes_before = get_parquet_mtimes(tmp_path)
    for batch_id, n in [("july", 2), ("august", 3), ("july", 2)]:
        table.upsert(rows(("a", n)), batch_id)
    assert_same_rows(table.read(), [("a", 3)])
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, rows, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path)).create(["key"], rows(("a", 1)))
    with pytest.raises(PySparkException):
        table.upsert(
            rows(("a", 2)).withColumn("n", raise_error("lost").cast("int")), batch=0
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Journal, "append", lambda *_: 1 / 0)
        table.upsert(rows(("a", 2), ("b", 2)), batch=0)
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(rows(("a", 2)), batch=0)
    assert_same_rows(table.read(), [("a", 2)])


def test_small_batches_keep_change_dirs_bounded_without_rewriting_large_base(
    spark, tmp_path, rows
):
    base_df = spark.range(100_000).selectExpr("md5(string(id)) AS key", "int(id) AS n")
    table = KeyedTable(spark, str(tmp_path), retention=timedelta(0)).create(
        ["key"], base_df
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    for batch_id in range(50):
        table.upsert(
            rows((f"new {batch_id % 2}", batch_id)),
            batch_id,
            removed=base_df.filter("n = 7") if batch_id == 0 else None,
        )
        assert len(list(tmp_path.glob("changes-*"))) <= 16
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    assert table.read().count() == 100_001
    lookup_keys_df = rows(("new 0", 0), ("new 1", 0)).select("key")
    assert_same_rows(
        table.read_matching(lookup_keys_df), [("new 0", 48), ("new 1", 49)]
    )


def test_superseded_dirs_are_kept_if_within_retention_or_from_earlier_run(
    spark, tmp_path, rows
):
    first_run_table = KeyedTable(spark, str(tmp_path), compact_after=1).create(
        ["key"], rows(("a", 1))
    )
    snapshot_df = first_run_table.read()
    first_run_table.upsert(rows(("a", 2)), batch=0)
    mtimes_before = get_parquet_mtimes(tmp_path)
    KeyedTable(spark, str(tmp_path), compact_after=1, retention=timedelta(0)).upsert(
        rows(("a", 3)), batch=1
    )
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    assert_same_rows(snapshot_df, [("a", 1)])


def test_only_intermediate_tables_can_be_released(spark, rows):
    materialized_df = materialize(rows(("a", 1)))
    folder = Folder(spark, materialized_df.inputFiles()[0])
    release(materialized_df)
    assert not folder.exists()
    with pytest.raises(KeyError):
        release(rows(("a", 1)))


def test_reading_nonexistent_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path)).read()


def test_journal_preserves_order_beyond_ten_entries(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.last() is None
    for i in range(12):
        journal.append({"no": i, "text": "two\nlines é"})
        assert journal.last() == {"no": i, "text": "two\nlines é"}
    assert Journal(spark, str(tmp_path / "journal")).last()["no"] == 11
    entries = [
        json.loads(path.read_text())
        for path in sorted((tmp_path / "journal").glob("*.json"))
    ]
    assert [entry["no"] for entry in entries] == list(range(12))


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_line("a", "first")
    with pytest.raises(FileExistsError):
        folder.write_line("a", "second")
    assert folder.first_line("a") == "first"


def test_intermediate_tables_are_written_under_work_root(spark, rows):
    assert all(
        get_work_root(spark).split(":")[-1] in path
        for path in materialize(rows(("a", 1))).inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_work_root(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared/milepost"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_work_root(make_cluster_session({}))
