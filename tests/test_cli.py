import shutil

import pytest

from fieldwatch import cli
from fieldwatch.plans.layout import DataFolder
from fieldwatch.sources.tables import read_table, table_path
from fieldwatch.streaming.sinks import read_appended
from tests.support import assert_same_rows, make_response_rows, run_sql, write_tables


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "start_session", lambda: spark)

    def run_command(*arguments):
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


def test_individual_commands_match_full_refresh(spark, run, awkward_dir, tmp_path):
    feeds = table_path(awkward_dir, "paper_feeds")
    pages = table_path(awkward_dir, "repo_pages")
    full = DataFolder(str(tmp_path / "whole"))
    staged = DataFolder(str(tmp_path / "steps"))
    assert "tagged" in run("refresh", feeds, pages, full.root)

    run("export-archive", "arxiv", feeds, tmp_path / "files")
    run("ingest-papers", tmp_path / "files", staged.raw("arxiv").root)
    run("ingest-repos", pages, staged.raw("github").root)
    run(
        "build", staged.raw("arxiv").table, staged.raw("github").table, staged.documents
    )
    run("publish-ai", staged.documents, staged.ai_documents)
    run("publish-focus", staged.documents, staged.focus_documents)
    run("tag", staged.documents, staged.tagged_documents)
    for table in ("ai_documents", "focus_documents", "tagged_documents"):
        assert_same_rows(
            *[read_table(spark, getattr(data, table)) for data in (staged, full)]
        )


def test_maintenance_commands_report_changes(run, awkward_dir, tmp_path):
    feeds = table_path(awkward_dir, "paper_feeds")
    pages = table_path(awkward_dir, "repo_pages")
    assert run("ingest-all", feeds, pages, tmp_path / "data").count("ok") == 2
    assert "inserted" in run(
        "upsert", tmp_path / "data", tmp_path / "current", tmp_path / "aside"
    )
    batch_path = table_path(awkward_dir, "research_docs")
    assert "n_added=0" not in run("propagate", batch_path, tmp_path / "data")
    assert run("propagate", batch_path, tmp_path / "data").count("=0") == 12
    run(
        "store-by-month", table_path(awkward_dir, "research_docs"), tmp_path / "monthly"
    )
    assert "2025-01-01" in run(
        "backfill", tmp_path / "data", tmp_path / "monthly", "2025-01", "2025-03"
    )


def test_search_describe_and_validate_commands(run, awkward_dir):
    repos = table_path(awkward_dir, "raw_repos")
    assert (
        run("search", "github", repos, "--query", "c++", "--max-results", 2).count(
            "2025-"
        )
        == 2
    )
    assert "stargazers_count: long" in run("describe", repos)
    assert "|    true|   all|   424|" in run(
        "validate", table_path(awkward_dir, "research_docs")
    )


def test_single_source_ingest_fails_when_all_responses_are_malformed(run, tmp_path):
    tables_dir = write_tables(tmp_path / "in", paper_feeds=make_response_rows("<feed>"))
    with pytest.raises(SystemExit, match="1 malformed"):
        run("ingest-papers", table_path(tables_dir, "paper_feeds"), tmp_path / "out")


def test_named_query_writes_to_output_path(spark, run, awkward_dir, tmp_path):
    run("query", "cleaning_audit", awkward_dir, "--output", tmp_path / "audit")
    expected = run_sql(awkward_dir, "cleaning_audit").to_pylist()
    assert_same_rows(read_table(spark, str(tmp_path / "audit")), expected)


def test_stream_without_interval_processes_available_data_and_stops(
    spark, run, awkward_dir, tmp_path
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(table_path(awkward_dir, "repo_pages"), tmp_path / "inbox")
    run("stream-repos", tmp_path / "inbox", tmp_path / "out")
    expected = run_sql(awkward_dir, "stream_ingest_repos").to_pylist()
    assert_same_rows(read_appended(spark, str(tmp_path / "out")), expected)


def test_unknown_query_is_a_usage_error(run, awkward_dir):
    with pytest.raises(SystemExit):
        run("query", "no_such_query", awkward_dir)
