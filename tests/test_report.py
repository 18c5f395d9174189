"""Tests that report tables reuse intermediate results and match the standalone queries."""

from unittest.mock import Mock

import pytest

from fieldwatch.briefs import evidence, writing
from fieldwatch.plans import report
from fieldwatch.trends.topics import momentum
from tests.support import assert_same_rows, day, document, make_input_df, collect_rows

VOCABULARY = {"agents": ["agent", "planning"], "code": ["github"]}


def published(doc_id, day_offset, **overrides):
    return document(
        doc_id,
        published_at=day(day_offset),
        ingested_at=day(day_offset + 1),
        **overrides,
    )


CONSISTENT_SOURCE_DOCS = [
    *[published("arxiv:1", 8, title="An agent")] * 2,
    published("arxiv:2", 9),
    published("arxiv:", 9, title="A nameless agent"),
    published("github:1", 1, body_text="Planning", stars=3),
    document("other:1", title="An undated agent", ingested_at=day(15)),
]
MISMATCHED_SOURCE_DOCS = [
    *CONSISTENT_SOURCE_DOCS,
    published("arxiv:3", 8, title="Agent planning", source="github"),
]


@pytest.mark.parametrize(
    "rows, n_passes",
    [(CONSISTENT_SOURCE_DOCS, 1), (MISMATCHED_SOURCE_DOCS, 2), ([], 1)],
)
def test_report_computes_candidates_once_unless_source_is_mismatched(
    spark, tmp_path, monkeypatch, rows, n_passes
):
    docs_df = make_input_df(spark, "research_docs", rows)
    path = str(tmp_path / "report")
    matched_keywords_spy = Mock(wraps=evidence.matched_keywords)
    monkeypatch.setattr(evidence, "matched_keywords", matched_keywords_spy)
    report.write_report(docs_df, VOCABULARY, path)
    assert matched_keywords_spy.call_count == n_passes

    standalone_queries = {
        "topic_momentum": momentum,
        "weekly_brief_evidence": evidence.weekly_evidence,
        "research_brief_text": writing.weekly_briefs,
    }
    for name, query in standalone_queries.items():
        assert_same_rows(
            spark.read.parquet(f"{path}/{name}"), query(docs_df, VOCABULARY)
        )
    expected_edition = {
        "week_start": day(7).date() if rows else None,
        "n_documents": len(rows),
    }
    assert collect_rows(spark.read.parquet(f"{path}/edition")) == [expected_edition]


def test_weekly_briefs_compute_counts_without_join(spark):
    briefs_df = writing.weekly_briefs(
        make_input_df(spark, "research_docs", CONSISTENT_SOURCE_DOCS), VOCABULARY
    )
    assert (
        "Join Inner, ((topic"
        not in briefs_df._jdf.queryExecution().optimizedPlan().toString()
    )
    counts_df = (
        briefs_df.filter("topic = 'agents'")
        .orderBy("week_start")
        .select("n_papers", "n_repos")
    )
    assert list(map(tuple, counts_df.collect())) == [(0, 1), (1, 0)]
