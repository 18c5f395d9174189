"""Streaming results must match batch regardless of micro-batch boundaries, order or restarts."""

import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldwatch.functions.matching import prune_redundant_substrings
from fieldwatch.schemas import INPUT_TABLES
from fieldwatch.streaming import ingest, monitors, queries
from fieldwatch.streaming.inputs import read_file_stream, replay_as_stream
from fieldwatch.streaming.sinks import MergedTable, read_appended, start_append_stream
from fieldwatch.vocabulary import FOCUS_KEYWORDS
from tests import brute_force
from tests.awkward import TERMS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    column,
    document,
    paper,
    repo,
    collect_rows,
    run_sql,
    read_stored_rows,
)


def expected_paper_entries(tables_dir, _):
    return [
        {"payload_id": feed["payload_id"], "entry_no": entry_no, **row}
        for feed in read_stored_rows(tables_dir, "paper_feeds")
        for entry_no, row in enumerate(brute_force.raw_papers([feed]), 1)
    ]


def expected_from_sql(name):
    return lambda tables_dir, _: run_sql(tables_dir, name).to_pylist()


def expected_alert_ids(tables_dir, _):
    matches = run_sql(tables_dir, "focus_filter").to_pylist()
    return [
        {"doc_id": doc_id}
        for doc_id in {row["doc_id"] for row in matches if row["source_id"]}
    ]


@dataclass(frozen=True)
class StreamingJobCase:
    tables: list[str]
    start: Callable
    read: Callable
    expected: Callable


def merged(table_factory):
    return lambda spark, output_dir: table_factory(spark, output_dir).read()


VOCABULARY = brute_force.union_by_key((topic, [keyword]) for topic, keyword in TERMS)


def write_input_batch(base_dir: Path, table: str, rows) -> None:
    input_dir = base_dir / table
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def run(spark, job: StreamingJobCase, base_dir: Path) -> str:
    streams = [
        read_file_stream(spark, str(base_dir / name), INPUT_TABLES[name])
        for name in job.tables
    ]
    job.start(*streams, str(base_dir / "out")).awaitTermination()
    return str(base_dir / "out")


def delete_checkpoint_commit(base_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit files to simulate a crash between its output write and commit."""
    commits_dir = base_dir / "out" / "checkpoint" / "commits"
    for name in (str(batch_id), f".{batch_id}.crc"):
        (commits_dir / name).unlink()


def test_replayed_feeds_emit_each_entry_exactly_once(spark, sample_dir, tmp_path):
    entries_df = queries.stream_ingest_papers(spark, sample_dir)
    assert_same_rows(entries_df, expected_paper_entries(sample_dir, tmp_path))


def test_each_alert_comes_from_a_matching_row(spark, sample_dir, tmp_path):
    alerts = collect_rows(queries.stream_focus_alerts(spark, sample_dir))
    assert_same_rows(
        [{"doc_id": row["doc_id"]} for row in alerts],
        expected_alert_ids(sample_dir, tmp_path),
    )
    candidate_alerts = {
        (row["doc_id"], row["source"], row["title"], keyword, row["ingested_at"])
        for keyword in prune_redundant_substrings(FOCUS_KEYWORDS)
        for row in read_stored_rows(sample_dir, "research_docs")
        if keyword in brute_force.search_text(row)
    }
    assert {tuple(alert.values()) for alert in alerts} <= candidate_alerts


def test_replay_streams_all_rows_in_multiple_micro_batches(
    spark, awkward_dir, tmp_path
):
    query = start_append_stream(
        replay_as_stream(spark, awkward_dir, "raw_repos"), str(tmp_path), None
    )
    query.awaitTermination()
    assert len([batch for batch in query.recentProgress if batch.numInputRows]) == 3
    assert_same_rows(
        read_appended(spark, str(tmp_path)), read_stored_rows(awkward_dir, "raw_repos")
    )


def test_starting_stream_preserves_session_config(spark, awkward_dir):
    original_conf = spark.conf.getAll
    queries.stream_focus_alerts(spark, awkward_dir)
    assert spark.conf.getAll == original_conf


def test_duplicates_are_partially_aggregated_in_jvm_before_shuffle(
    spark, tmp_path, capsys
):
    write_input_batch(
        tmp_path, "research_docs", [document("github:1", title="agent")] * 5000
    )
    stream_df = read_file_stream(
        spark, str(tmp_path / "research_docs"), INPUT_TABLES["research_docs"]
    )
    query = monitors.emit_focus_alerts(stream_df, str(tmp_path / "out"))
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan.rpartition("Exchange")[2] and "Arrow" not in plan
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_large_merged_table_is_not_rewritten_for_small_batches(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    def make_batch(n_ids):
        return spark.range(n_ids).withColumn("n", F.lit(1))

    def list_part_suffixes():
        return [path.suffix for path in sorted((tmp_path / "table").glob("0*"))]

    table = MergedTable(spark, str(tmp_path), "id long, n long", sum_by_id)
    assert table.read().count() == 0
    for batch_id, n_ids in [(0, 20_000), (1, 2), (1, 2), (2, 1)]:
        table.add(make_batch(n_ids), batch_id)
    assert list_part_suffixes() == [".snapshot", ".changes", ".changes"]
    assert column(table.read().filter("id < 3").orderBy("id"), "n") == [3, 2, 1]

    for batch_id, n_ids in [(3, 20_000), (4, 1), (4, 1), (5, 1)]:
        table.add(make_batch(n_ids), batch_id)
    assert list_part_suffixes() == [".snapshot", ".changes"]
    assert column(table.read().filter("id < 3").orderBy("id"), "n") == [6, 3, 2]

    for batch_id, n_ids in [(6, 1), (7, 20_000), (8, 1), (9, 1)]:
        assert table.outdated_parts() == []
        MergedTable(spark, str(tmp_path), "id long, n long", sum_by_id).add(
            make_batch(n_ids), batch_id
        )
    assert list_part_suffixes().count(".snapshot") == 2
    assert [int(Path(part).stem) for part in table.outdated_parts()] == [4, 5, 6, 7]
