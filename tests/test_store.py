"""Test table storage under reruns, batch replays and partial write failures."""

import pytest
from pyspark.sql.functions import assert_true, col, lit, raise_error

from tests.support import collect_sorted_tuples
from textsignal.core.outputs import ensure, publish
from textsignal.core.session import session_settings
from textsignal.core.storage import resolve_output_folder, get_checkpoint_folder
from textsignal.core.store import KeyedTable, Table

COUNTS_SCHEMA = "word string, n bigint"


def test_republish_replaces_parquet_table_and_archives_old_files(spark, tmp_path):
    publish(spark.range(3), str(tmp_path), "numbers")
    publish(spark.range(1), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="stopped"):
        publish(
            spark.range(1).filter(raise_error("stopped").isNull()),
            str(tmp_path),
            "numbers",
        )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/numbers")) == [(0,)]
    assert spark.read.parquet(f"{tmp_path}/_superseded/numbers/*").count() == 3


def test_publish_does_not_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "notes.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        publish(spark.range(3), str(tmp_path), "numbers")
    assert (tmp_path / "numbers" / "notes.txt").read_text() == "not ours"


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), "first")
    failing_df = spark.range(8).filter(
        assert_true(col("id") < 7, lit("stopped")).isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        table.append(failing_df, "second/try-1")
    assert Table(spark, str(tmp_path), "id bigint").read().count() == 2
    table.append(spark.range(8), "second/try-1")
    table.append(spark.range(8), "second/try-1")
    assert table.read().count() == 10


def test_upsert_is_idempotent_on_batch_replay(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["word"], COUNTS_SCHEMA)
    assert table.read().isEmpty()
    first_batch = spark.createDataFrame([("a", 1), ("b", 1)], COUNTS_SCHEMA)
    table.upsert(first_batch, 0)
    table.upsert(spark.createDataFrame([("b", None), ("c", 3)], COUNTS_SCHEMA), 1)
    assert spark.read.parquet(str(tmp_path)).count() == 4
    table.upsert(first_batch, 0)
    table.upsert(
        table.plus(spark.createDataFrame([("c", 4), ("d", 1)], COUNTS_SCHEMA), ["n"]), 2
    )
    assert collect_sorted_tuples(table.read()) == [
        ("a", 1),
        ("b", None),
        ("c", 7),
        ("d", 1),
    ]


def test_default_output_folders_are_unique_and_under_checkpoint_folder(spark):
    folders = {resolve_output_folder(spark, None), resolve_output_folder(spark, None)}
    assert len(folders) == 2
    assert all(folder.startswith(get_checkpoint_folder(spark)) for folder in folders)


def test_publish_commits_when_success_markers_are_disabled(spark, tmp_path):
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        publish(spark.range(3), str(tmp_path), "numbers")
    assert ensure(spark, f"{tmp_path}/numbers", lambda: spark.range(9)).count() == 3
