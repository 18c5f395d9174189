"""Tests for table replacement, scratch storage and response files."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fieldwatch.schemas import DOCUMENTS
from fieldwatch.sources import scratch, tables
from fieldwatch.sources.folders import Folder
from fieldwatch.sources.scratch import (
    frees_scratch,
    create_scratch_folder,
    scratch_table,
)
from fieldwatch.sources.tables import read_table, replace_table
from tests.support import column, session_settings


@pytest.fixture
def path(spark, tmp_path):
    """Create a table with ids 0, 1 and 2 and return its path."""
    replace_table(spark.range(3), str(tmp_path / "table"))
    return str(tmp_path / "table")


def ids(spark, path):
    return sorted(column(read_table(spark, path), "id"))


def test_replace_table_supports_query_on_same_table(spark, path):
    assert replace_table(read_table(spark, path).filter("id > 0"), path) == 2
    assert sorted(column(spark.read.parquet(path), "id")) == [1, 2]


def test_replace_table_accepts_empty_dataframe(spark, path):
    assert replace_table(spark.range(0), path) == 0
    assert ids(spark, path) == []


def test_failed_write_preserves_table_and_removes_staging_dir(spark, path, tmp_path):
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 90).isNull())
    with pytest.raises(Exception, match="is not true"):
        replace_table(failing_df, path)
    assert ids(spark, path) == [0, 1, 2]
    assert not list(tmp_path.glob("*/staged-*"))


def test_interrupted_swap_preserves_table(spark, path, monkeypatch):
    original_move_to = Folder.move_to

    def interrupt_staged_move(folder, target):
        if folder.name.startswith("staged-"):
            raise KeyboardInterrupt
        original_move_to(folder, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move_to", interrupt_staged_move)
        replace_table(spark.range(7, 8), path)
    assert ids(spark, path) == [0, 1, 2]

    replace_table(spark.range(7, 8), path)
    assert ids(spark, path) == [7]


def test_task_retries_do_not_duplicate_rows_or_inflate_metrics(spark, path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    flaky_df = spark.range(100, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    assert replace_table(flaky_df, path) == 100
    assert ids(spark, path) == list(range(100))
    assert scratch_table(flaky_df, total=F.sum("id")).metrics == {
        "n_rows": 100,
        "total": 4950,
    }


def test_replace_table_retains_previous_version(spark, path, tmp_path):
    replace_table(spark.range(7, 8), path)
    [previous_version_dir] = tmp_path.glob("_table.versions/retired-*")
    assert ids(spark, str(previous_version_dir)) == [0, 1, 2]


def test_replace_table_writes_requested_number_of_files(spark, path):
    replace_table(spark.range(100, numPartitions=5), path, n_files=1)
    assert len(read_table(spark, path).inputFiles()) == 1


def test_read_table_raises_on_missing_column(spark, path):
    with pytest.raises(AnalysisException, match="source"):
        read_table(spark, path, DOCUMENTS)


def test_existing_folder_cannot_be_claimed_for_cleanup(spark, path, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).claim("table")


def test_collect_config_rows_enforces_row_limit(spark):
    with pytest.raises(ValueError, match="at most"):
        tables.collect_config_rows(spark.range(tables.MAX_CONFIG_ROWS + 1))


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark, tmp_path):
    allow_core_conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path)}
    with session_settings(spark, allow_core_conf), session_settings(
        spark, checkpoint_conf
    ):
        table = scratch_table(spark.range(4), total=F.sum("id"))
    assert table.metrics == {"n_rows": 4, "total": 6}
    assert all(str(tmp_path) in file for file in table.rows.inputFiles())
    table.drop()
    assert not list(tmp_path.rglob("*.parquet"))


def test_frees_scratch_keeps_only_result_and_cleans_up_on_failure(spark, tmp_path):
    @frees_scratch
    def double_ids(df, n_times):
        doubled_df = scratch_table(df.select((F.col("id") * 2).alias("id"))).rows
        return double_ids(doubled_df, n_times - 1) if n_times > 1 else doubled_df

    allow_core_conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path)}
    with session_settings(spark, allow_core_conf), session_settings(
        spark, checkpoint_conf
    ):
        result_df = double_ids(spark.range(3), 3)
        with pytest.raises(ZeroDivisionError):
            frees_scratch(lambda: (scratch_table(result_df), 1 / 0))()
    assert sorted(row.id for row in result_df.collect()) == [0, 8, 16]
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1


@pytest.mark.parametrize(
    "exceeded", [None, "MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"]
)
def test_broadcast_if_small_respects_row_and_byte_limits(
    spark, monkeypatch, capsys, exceeded
):
    if exceeded:
        monkeypatch.setattr(scratch, exceeded, 2)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(10).join(
            scratch.broadcast_if_small(spark.range(3)), "id"
        )
        joined_df.explain()
        assert sorted(column(joined_df, "id")) == [0, 1, 2]
    assert ("Broadcast" in capsys.readouterr().out) == (exceeded is None)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
