"""Declared schemas of every table that the library reads or publishes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Values of the `source` column.
PAPERS_SOURCE = "arxiv"
REPOS_SOURCE = "github"
SOURCES = (PAPERS_SOURCE, REPOS_SOURCE)

_STRING = StringType()
_STRING_ARRAY = ArrayType(StringType())
_LONG = LongType()
_TIMESTAMP = TimestampType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RESPONSES = _table(payload_id=_LONG, fetched_at=_TIMESTAMP, payload=_STRING)

RAW_PAPERS = _table(
    source=_STRING,
    id=_STRING,
    title=_STRING,
    abstract=_STRING,
    published=_STRING,
    updated=_STRING,
    authors=_STRING_ARRAY,
    categories=_STRING_ARRAY,
    published_ts=_TIMESTAMP,
    updated_ts=_TIMESTAMP,
    ingested_at=_TIMESTAMP,
)

RAW_REPOS = _table(
    source=_STRING,
    id=_STRING,
    repo_name=_STRING,
    full_name=_STRING,
    description=_STRING,
    html_url=_STRING,
    language=_STRING,
    stargazers_count=_LONG,
    forks_count=_LONG,
    open_issues_count=_LONG,
    created_at=_STRING,
    updated_at=_STRING,
    topics=_STRING_ARRAY,
    created_at_ts=_TIMESTAMP,
    updated_at_ts=_TIMESTAMP,
    ingested_at=_TIMESTAMP,
)

DOCUMENTS = _table(
    source=_STRING,
    source_id=_STRING,
    doc_id=_STRING,
    title=_STRING,
    body_text=_STRING,
    authors=_STRING_ARRAY,
    tags=_STRING_ARRAY,
    url=_STRING,
    published_at=_TIMESTAMP,
    updated_at=_TIMESTAMP,
    language=_STRING,
    stars=_LONG,
    ingested_at=_TIMESTAMP,
)

VERDICTS = _table(
    review_id=_LONG,
    doc_id=_STRING,
    topic=_STRING,
    relevant=BooleanType(),
    reviewed_at=_TIMESTAMP,
)

TOPIC_TERMS = _table(term_id=_LONG, topic=_STRING, keyword=_STRING)

SAVED_SEARCHES = _table(
    search_id=_LONG,
    source=_STRING,
    search_query=_STRING,
    max_results=IntegerType(),
    question=_STRING,
)

CATALOG = _table(
    entry_id=_LONG,
    title=_STRING,
    body_text=_STRING,
    published_at=_TIMESTAMP,
    subject=_STRING,
)

# Input tables for the named queries, each stored as `<name>.parquet` in the tables directory.
INPUT_TABLES = {
    "paper_feeds": RESPONSES,
    "repo_pages": RESPONSES,
    "raw_papers": RAW_PAPERS,
    "raw_repos": RAW_REPOS,
    "research_docs": DOCUMENTS,
    "doc_reviews": VERDICTS,
    "topic_terms": TOPIC_TERMS,
    "saved_searches": SAVED_SEARCHES,
    "catalog_docs": CATALOG,
}
