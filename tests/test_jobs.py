"""Tests for what batch jobs publish and leave unchanged. Malformed inputs are synthetic."""

import logging
import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from fieldwatch.catalog import discover_queries
from fieldwatch.operators import documents, subsets, topics
from fieldwatch.plans import live, maintain, publish, queries, report
from fieldwatch.plans.ingest import ingest, ingest_sources
from fieldwatch.plans.layout import DataFolder
from fieldwatch.plans.refresh import refresh
from fieldwatch.schemas import DOCUMENTS
from fieldwatch.sources.folders import Folder
from fieldwatch.sources.tables import (
    load,
    load_raw_tables,
    read_table,
    replace_table,
    table_path,
)
from fieldwatch.streaming.inputs import read_file_stream
from fieldwatch.vocabulary import AI_KEYWORDS, FOCUS_KEYWORDS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    column,
    day,
    document,
    make_input_df,
    make_response_rows,
    collect_rows,
    run_sql,
    read_stored_rows,
    write_tables,
)


def feed(*titles):
    entries = [
        f"<entry><id>abs/{title}</id><title>{title}</title></entry>" for title in titles
    ]
    return f"<feed>{''.join(entries)}</feed>"


def page(name):
    return f'{{"items": [{{"id": 1, "name": "{name}"}}]}}'


def inputs(folder, feeds, pages=()):
    tables_dir = write_tables(
        folder,
        paper_feeds=make_response_rows(*feeds),
        repo_pages=make_response_rows(*pages),
    )
    return {
        "arxiv": table_path(tables_dir, "paper_feeds"),
        "github": table_path(tables_dir, "repo_pages"),
    }


def list_data_files(path):
    return sorted(Path(path).rglob("*.parquet"))


def test_ingest_report_counts_payloads_and_rows(spark, tables_dir):
    def build_expected_row(source, table, parser):
        records = [
            parser(row["payload"]) for row in read_stored_rows(tables_dir, table)
        ]
        n_rows = sum(map(len, filter(None, records)))
        return (
            source,
            "ok",
            len(records),
            records.count(None),
            records.count([]),
            n_rows,
        )

    assert list(map(tuple, queries.ingest_all(spark, tables_dir).collect())) == [
        build_expected_row("arxiv", "paper_feeds", brute_force.feed_entries),
        build_expected_row("github", "repo_pages", brute_force.page_items),
    ]


@pytest.mark.parametrize(
    ("feeds", "status"),
    [(["<feed>", "<feed/>"], "failed"), (["<feed/>"], "empty"), (None, "failed")],
)
def test_failed_or_empty_source_keeps_table_and_does_not_block_others(
    spark, tmp_path, feeds, status
):
    data = DataFolder(str(tmp_path / "data"))
    ingest_sources(
        spark, inputs(tmp_path / "1", [feed("old")], [page("old")]), data.root
    )
    paths = inputs(tmp_path / "2", feeds or [], [page("new")])
    if feeds is None:
        paths["arxiv"] = str(tmp_path / "missing")

    assert column(ingest_sources(spark, paths, data.root), "status") == [status, "ok"]
    assert column(read_table(spark, data.raw("arxiv").table), "title") == ["old"]
    assert column(read_table(spark, data.raw("arxiv").archive), "payload") == [
        feed("old")
    ]
    assert column(read_table(spark, data.raw("github").table), "repo_name") == ["new"]


def test_build_reports_counts_before_and_after_cleaning(
    spark, awkward_dir, tmp_path, caplog
):
    raw_paths = [table_path(awkward_dir, name) for name in ("raw_papers", "raw_repos")]
    with caplog.at_level(logging.INFO, "fieldwatch"):
        result = publish.build(spark, *raw_paths, str(tmp_path / "documents"))

    audit = sorted(
        run_sql(awkward_dir, "cleaning_audit").to_pylist(),
        key=lambda row: row["source"],
    )
    assert result.per_source == {row["source"]: row["n_after"] for row in audit}
    assert (
        f"before cleaning: { {row['source']: row['n_before'] for row in audit} }"
        in caplog.text
    )
    assert len(result.preview) == 5


def test_build_raises_on_missing_raw_column(spark, awkward_dir, tmp_path):
    repos_path = str(tmp_path / "repos")
    replace_table(load(spark, awkward_dir, "raw_repos").drop("topics"), repos_path)
    with pytest.raises(AnalysisException, match="topics"):
        publish.build(
            spark,
            table_path(awkward_dir, "raw_papers"),
            repos_path,
            str(tmp_path / "out"),
        )


def test_replace_and_count_returns_counts_of_new_table(spark, tmp_path):
    path = str(tmp_path / "documents")
    replace_table(make_input_df(spark, "research_docs", [document("arxiv:1")]), path)
    new_df = make_input_df(
        spark, "research_docs", map(document, ["github:1", "github:1", "github:2"])
    )
    counts = sorted(map(tuple, publish.replace_and_count(new_df, path).collect()))
    assert counts == [(False, "github", 3, 2), (True, "all", 3, 2)]


def test_republishing_overwrites_all_previous_subsets(spark, tmp_path):
    docs_path = str(tmp_path / "documents")
    output_path = str(tmp_path / "subsets")
    replace_table(
        make_input_df(spark, "research_docs", [document("arxiv:1", title="Agents")]),
        docs_path,
    )
    publish.publish_subsets(
        spark, docs_path, output_path, {"gone": ["agent"], "emptied": ["agent"]}
    )
    keyword_lists = {"emptied": ["robot"], "": ["agent"], "007": [""], "a/b=c": ["ENT"]}
    published_df = publish.publish_subsets(spark, docs_path, output_path, keyword_lists)
    assert sorted(column(published_df, "subset")) == ["", "007", "a/b=c"]
    assert (
        publish.publish_subsets(
            spark, docs_path, output_path, {"emptied": ["robot"]}
        ).count()
        == 0
    )


def test_refresh_resumes_after_failure_and_rebuilds_on_new_input(
    spark, tmp_path, monkeypatch
):
    def raise_error(*_):
        raise RuntimeError("stopped")

    data = DataFolder(str(tmp_path / "data"))
    paths = inputs(tmp_path / "in", [feed("agent")])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(publish, "publish_tagged", raise_error)
        refresh(spark, paths, data.root)
    completed_files = list_data_files(data.root)

    counts = {
        (row.stage, row.source): row.n_rows
        for row in refresh(spark, paths, data.root).collect()
    }
    assert list_data_files(data.root) == sorted(
        completed_files + list_data_files(data.tagged_documents)
    )
    assert (len(counts), counts["tagged", "arxiv"], counts["raw", "github"]) == (
        10,
        1,
        0,
    )

    refresh(spark, inputs(tmp_path / "in", [feed("agent", "risk")]), data.root)
    assert read_table(spark, data.tagged_documents).count() == 2


def test_upsert_result_is_independent_of_batching(spark, awkward_dir, tmp_path):
    target_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "set_aside")
    existing_df = load(spark, awkward_dir, "research_docs")
    incoming_df = documents.build(*load_raw_tables(spark, awkward_dir))
    is_late = incoming_df["ingested_at"] > day(200)
    for batch_df in (
        incoming_df.filter(is_late),
        existing_df,
        incoming_df.filter(~is_late),
        incoming_df,
    ):
        merged_df = maintain.upsert(batch_df, target_path, quarantine_path)

    expected = run_sql(awkward_dir, "upsert_documents").to_pylist()
    assert_same_rows(merged_df, [row | {"outcome": "kept"} for row in expected])
    missing_id_df = documents.rows_without_source_id(
        existing_df.unionByName(incoming_df)
    ).distinct()
    assert_same_rows(read_table(spark, quarantine_path), missing_id_df)


def test_small_upserts_keep_existing_files_and_large_upserts_are_compacted(
    spark, tmp_path
):
    target_path = str(tmp_path / "table")

    def upsert(ids, title):
        rows = [
            document(f"arxiv:{n}", title=title, updated_at=day(len(title))) for n in ids
        ]
        merged_df = maintain.upsert(
            make_input_df(spark, "research_docs", rows),
            target_path,
            f"{tmp_path}/aside",
        )
        return Counter(column(merged_df, "outcome"))

    assert upsert(range(5000), "a") == {"inserted": 5000}
    files_before = set(list_data_files(target_path))
    assert upsert([1, 2, 5000], "bb") == {"kept": 4998, "updated": 2, "inserted": 1}
    assert upsert([2], "ccc") == {"kept": 5000, "updated": 1}
    assert upsert([1, 2], "a") == {"kept": 5001}
    assert files_before <= set(list_data_files(target_path))
    assert Counter(column(read_table(spark, target_path), "title")) == {
        "a": 4998,
        "bb": 2,
        "ccc": 1,
    }

    assert upsert(range(5001), "dddd") == {"updated": 5001}
    assert upsert([], "") == {"kept": 5001}
    assert set(column(spark.read.parquet(target_path), "title")) == {"dddd"}


@pytest.mark.parametrize("max_amended_share", [0.0, 1.0])
def test_upserts_are_visible_to_batch_and_streaming_queries(
    spark, tmp_path, monkeypatch, max_amended_share
):
    monkeypatch.setattr(maintain, "MAX_AMENDED_SHARE", max_amended_share)
    target_path = table_path(str(tmp_path), "research_docs")
    queries_by_name = discover_queries()
    for ids, title in ((range(50), "notes"), ([1, 50], "agent notes")):
        rows = [
            document(f"arxiv:{n}", title=title, updated_at=day(len(title))) for n in ids
        ]
        maintain.upsert(
            make_input_df(spark, "research_docs", rows),
            target_path,
            f"{tmp_path}/aside",
        )
        with pytest.raises(ValueError, match="changed in place"):
            read_file_stream(spark, target_path, DOCUMENTS)
    assert queries_by_name["parquet_scan"](spark, str(tmp_path)).count() == 51
    for name in ("focus_filter", "publish_focus_subset", "stream_focus_alerts"):
        result_df = queries_by_name[name](spark, str(tmp_path))
        assert sorted(column(result_df, "doc_id")) == ["arxiv:1", "arxiv:50"]


def live_tables(spark, data_dir):
    return {
        name: collect_rows(live.read(spark, data_dir, name)) for name in live.TABLES
    }


def test_live_tables_match_full_rebuild_after_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    docs_df = load(spark, awkward_dir, "research_docs")
    is_late = docs_df["ingested_at"] > day(200)
    for batch_df in (
        docs_df.filter(is_late).limit(150),
        docs_df.filter(~is_late),
        docs_df,
    ):
        live.apply_batch(batch_df, str(tmp_path))
    current_df = documents.current(documents.rows_with_source_id(docs_df))
    tagged_df = topics.tag(current_df).select(*DOCUMENTS.names, "topic_tags")
    rebuilt_dfs = [
        current_df,
        *(
            subsets.subset(current_df, keywords)
            for keywords in (AI_KEYWORDS, FOCUS_KEYWORDS)
        ),
    ]
    rebuilt_dfs.append(tagged_df.filter("size(topic_tags) > 0"))
    for actual, expected in zip(
        live_tables(spark, str(tmp_path)).values(), rebuilt_dfs, strict=True
    ):
        assert actual
        assert_same_rows(actual, expected)


def test_apply_batch_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def apply_batch(title, ids=(1,)):
        rows = [
            document(f"arxiv:{n}", title=title, updated_at=day(len(title))) for n in ids
        ]
        changes = live.apply_batch(
            make_input_df(spark, "research_docs", rows), str(tmp_path)
        )
        return [change[1:] for change in changes]

    added = (1, 0, 0)
    removed = (0, 1, 0)
    changed = (0, 0, 1)
    unchanged = (0, 0, 0)
    apply_batch("notes", range(20_000))
    assert apply_batch("LLM agent") == [changed, added, added, added]
    tables_before = live_tables(spark, str(tmp_path))
    files = set(tmp_path.rglob("*.parquet"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move_to", lambda *_: 1 / 0)
        apply_batch("just an LLM")
    assert live_tables(spark, str(tmp_path)) == tables_before

    assert apply_batch("just an LLM") == [changed, changed, removed, removed]
    assert files < (files := set(tmp_path.rglob("*.parquet")))
    assert apply_batch("just an LLM") == apply_batch("LLM agent") == [unchanged] * 4
    assert files == set(tmp_path.rglob("*.parquet"))
    assert apply_batch("the agent is back") == [changed, removed, added, added]
    assert [len(rows) for rows in live_tables(spark, str(tmp_path)).values()] == [
        20_000,
        0,
        1,
        1,
    ]


def upsert_titles(spark, data_dir, updated_day, *titles):
    rows = [
        document(f"arxiv:{n}", title=t, updated_at=day(updated_day))
        for n, t in enumerate(titles)
    ]
    changes = live.apply_batch(
        make_input_df(spark, "research_docs", rows), str(data_dir)
    )
    return [change[1:] for change in changes]


def test_apply_batch_reads_only_the_documents_table(spark, tmp_path):
    for _ in range(2):
        upsert_titles(spark, tmp_path, 0, "LLM agent", "LLM agent")
    # Add a corrupt file to each derived table so the batch fails if it reads any of them.
    for name in live.TABLES[1:]:
        partition_dir = Path(
            DataFolder(str(tmp_path)).live_tables, f"table_name={name}"
        )
        (partition_dir / "broken.parquet").write_text("not a table")
    changes = upsert_titles(spark, tmp_path, 1, None, "LLM")
    assert changes == [(0, 0, 2), (0, 1, 1), (0, 2, 0), (0, 2, 0)]


def test_documents_without_stored_memberships_are_still_removed_from_subsets(
    spark, tmp_path
):
    upsert_titles(spark, tmp_path, 0, "LLM agent", "LLM", None)
    table_dfs = [
        live.read(spark, str(tmp_path), name).selectExpr("*", f"'{name}' AS table_name")
        for name in live.TABLES
    ]
    combined_df = table_dfs[-1].unionByName(
        documents.union_all(*table_dfs[:-1]), allowMissingColumns=True
    )
    replace_table(
        combined_df, DataFolder(str(tmp_path)).live_tables, partition_by=["table_name"]
    )
    changes = upsert_titles(spark, tmp_path, 1, None, "LLM", "agent")
    assert changes == [(0, 0, 3), (0, 1, 1), (1, 1, 0), (1, 1, 0)]


def test_batch_with_duplicates_missing_ids_and_nulls_counts_each_document_once(
    spark, tmp_path
):
    rows = [
        document("arxiv:1"),
        document("arxiv:2", title="LLM"),
        document("arxiv:", title="LLM"),
    ]
    batch_df = make_input_df(spark, "research_docs", rows * 2)
    for input_df, expected_added in (
        (batch_df.limit(0), [0, 0, 0, 0]),
        (batch_df, [2, 1, 0, 0]),
    ):
        assert [
            change.n_added for change in live.apply_batch(input_df, str(tmp_path))
        ] == expected_added


def test_failed_report_preserves_previous_output_and_rerun_is_idempotent(
    spark, awkward_dir, tmp_path
):
    first_run_rows = collect_rows(
        report.publish_report(spark, awkward_dir, str(tmp_path))
    )
    files = sorted((tmp_path / "report").rglob("*"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(report, "emerging", lambda corpus: 1 / 0)
        report.publish_report(spark, awkward_dir, str(tmp_path))
    assert sorted((tmp_path / "report").rglob("*")) == files
    assert_same_rows(
        report.publish_report(spark, awkward_dir, str(tmp_path)), first_run_rows
    )


def test_backfill_overwrites_only_month_partitions_in_range(spark, tmp_path):
    def make_documents(source, *days):
        return [
            document(f"{source}:{offset}", ingested_at=day(offset)) for offset in days
        ]

    target_path = str(tmp_path / "table")
    existing_rows = make_documents("arxiv", 25.999, 26, 60, 85)
    maintain.store_by_month(
        make_input_df(spark, "research_docs", existing_rows), target_path
    )
    out_of_range_files = [
        file
        for file in list_data_files(target_path)
        if file.parent.name[-5:] in ("01-01", "04-01")
    ]
    rebuilt_df = make_input_df(
        spark, "research_docs", make_documents("github", 0, 26, 84.999, 85)
    )

    for _ in range(2):
        counts = collect_rows(
            maintain.backfill(
                rebuilt_df, target_path, date(2025, 2, 10), date(2025, 3, 1)
            )
        )
        months = [
            (row["source"], row["month_start"].month, row["rebuilt"]) for row in counts
        ]
        assert sorted(months) == [
            ("arxiv", 1, False),
            ("arxiv", 4, False),
            ("github", 2, True),
            ("github", 3, True),
        ]
    assert len(out_of_range_files) == 2 and all(
        file.exists() for file in out_of_range_files
    )
    with pytest.raises(ValueError, match="no month"):
        maintain.backfill(rebuilt_df, target_path, date(2025, 3, 1), date(2025, 2, 1))
