"""Every query must handle empty and nearly empty input tables."""

import re
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from fieldwatch.catalog import discover_queries
from tests.support import day, document, paper, repo, make_response_rows, write_tables

QUERIES = discover_queries()

# Reports whose row count does not depend on the input.
FIXED_ROW_COUNTS = {
    "total_count": 1,
    "ingest_all": 2,
    "refresh_corpus": 10,
    "raw_quality_report": 12,
    "keyword_hit_audit": 26,
}
QUERIES_REQUIRING_KEYWORDS = {"keyword_filter", "publish_keyword_subsets"}


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(result_of, empty_dir, name):
    if name in QUERIES_REQUIRING_KEYWORDS:
        with pytest.raises(ValueError, match="at least one keyword"):
            result_of(name, empty_dir)
    else:
        assert result_of(name, empty_dir).num_rows == FIXED_ROW_COUNTS.get(name, 0)


@pytest.fixture(scope="module")
def documented_columns():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    entries = re.findall(r"### (\w+)\n.*?- Returns: (.*?)(?:\n\n|\Z)", text, re.DOTALL)
    return {name: re.findall(r"`(\w+) (\S+)`", columns) for name, columns in entries}


@pytest.fixture(scope="module")
def bare_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("bare"),
        paper_feeds=make_response_rows(None),
        repo_pages=make_response_rows(None),
        raw_papers=[paper("1", authors=["Solo"])],
        raw_repos=[repo("1", topics=["solo"])],
        research_docs=[
            document("arxiv:1"),
            document("github:1", title="agent", published_at=day(0)),
        ],
        doc_reviews=[
            {
                "review_id": 1,
                "doc_id": "arxiv:1",
                "topic": "agents",
                "reviewed_at": day(0),
            }
        ],
        topic_terms=[{"term_id": 1, "topic": "agents", "keyword": "agent"}],
        saved_searches=[{"search_id": 1, "source": "arxiv", "search_query": ""}],
    )


@pytest.mark.parametrize("name", QUERIES)
def test_minimal_tables_with_nulls(result_of, bare_dir, name):
    rows_per_topic = {
        "paper_repo_lead_lag": 17,
        "forecast_topic_volume": 8,
        "stream_topic_windows": 7,
        "propagate_document_changes": 4,
    }
    assert result_of(name, bare_dir).num_rows <= (
        FIXED_ROW_COUNTS | rows_per_topic
    ).get(name, 2)


@pytest.mark.parametrize("name", QUERIES)
def test_output_schema_matches_documentation(
    result_of, bare_dir, documented_columns, name
):
    schema = from_arrow_schema(result_of(name, bare_dir).schema)
    assert [(f.name, f.dataType.simpleString()) for f in schema] == documented_columns[
        name
    ]
