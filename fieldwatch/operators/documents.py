"""Normalise papers and repositories into the document schema used by all downstream steps."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.addresses import extract_paper_number
from fieldwatch.functions.text import is_blank
from fieldwatch.operators.ranking import max_row_per_key
from fieldwatch.schemas import DOCUMENTS, PAPERS_SOURCE, REPOS_SOURCE, SOURCES

TEXT_COLUMNS = ("title", "body_text")

# Sort columns for picking a document's latest row. The remaining columns break ties.
RECENCY_COLUMNS = ("updated_at", "ingested_at")

# Document column -> raw column, where the names differ. None means there is no raw equivalent.
_PAPER_COLUMNS = {
    "body_text": "abstract",
    "tags": "categories",
    "url": "id",
    "published_at": "published_ts",
    "updated_at": "updated_ts",
    "language": None,
    "stars": None,
}
_REPO_COLUMNS = {
    "title": "repo_name",
    "body_text": "description",
    "authors": None,
    "tags": "topics",
    "url": "html_url",
    "published_at": "created_at_ts",
    "updated_at": "updated_at_ts",
    "stars": "stargazers_count",
}


def to_document_schema(
    raw_df: DataFrame,
    source: str,
    source_id: Column,
    column_mapping: dict[str, str | None],
) -> DataFrame:
    """Project a raw table onto the document schema using `column_mapping`."""
    keyed_df = raw_df.withColumns(
        {"source_id": source_id, "doc_id": F.concat(F.lit(f"{source}:"), source_id)}
    )
    select_exprs = []
    for field in DOCUMENTS:
        raw_col = column_mapping.get(field.name, field.name) or "NULL"
        select_exprs.append(
            f"CAST({raw_col} AS {field.dataType.simpleString()}) AS {field.name}"
        )
    return keyed_df.selectExpr(*select_exprs)


def from_papers(raw_papers: DataFrame) -> DataFrame:
    """Convert raw papers to documents. Each version of a paper is a separate document."""
    return to_document_schema(
        raw_papers, PAPERS_SOURCE, extract_paper_number("id"), _PAPER_COLUMNS
    )


def from_repos(raw_repos: DataFrame) -> DataFrame:
    """Convert raw repositories to documents."""
    return to_document_schema(raw_repos, REPOS_SOURCE, F.col("id"), _REPO_COLUMNS)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name. A missing column raises an error."""
    return reduce(DataFrame.unionByName, dfs)


def from_raw(raw_papers: DataFrame, raw_repos: DataFrame) -> DataFrame:
    """Convert both raw tables to documents and union them, without cleaning."""
    return union_all(from_papers(raw_papers), from_repos(raw_repos))


def normalize_text(documents: DataFrame) -> DataFrame:
    """Trim spaces from the title and body, and replace empty strings with null."""
    return documents.withColumns(
        {name: F.nullif(F.trim(name), F.lit("")) for name in TEXT_COLUMNS}
    )


def lacks_text() -> Column:
    return is_blank("title") & is_blank("body_text")


def clean(documents: DataFrame) -> DataFrame:
    """Drop the documents with neither a title nor a body, and normalise the text of the rest."""
    return normalize_text(documents.filter(~lacks_text()))


def build(raw_papers: DataFrame, raw_repos: DataFrame) -> DataFrame:
    """Build cleaned documents from both raw tables, without deduplicating or shuffling."""
    return clean(from_raw(raw_papers, raw_repos))


def rows_with_source_id(documents: DataFrame) -> DataFrame:
    """Return rows with a non-empty `source_id`, whose `doc_id` identifies a single document."""
    return documents.filter(F.col("source_id") != "")


def rows_without_source_id(documents: DataFrame) -> DataFrame:
    """Return rows with an empty `source_id`. These share a `doc_id` but are unrelated."""
    return documents.filter(F.col("source_id") == "")


def rows_with_timestamp(documents: DataFrame) -> DataFrame:
    """Return rows with a non-empty `source_id` and a non-null `published_at`."""
    return rows_with_source_id(documents).filter(F.col("published_at").isNotNull())


def with_source_from_doc_id(documents: DataFrame) -> DataFrame:
    """Derive `source` from `doc_id`, so a mislabelled row cannot split a document across sources."""
    prefix = F.substring_index("doc_id", ":", 1)
    return documents.withColumn(
        "source", F.coalesce(F.when(prefix.isin(*SOURCES), prefix), "source")
    )


def raw_rows_with_id(raw_df: DataFrame) -> DataFrame:
    """Return the rows of a raw table that have a non-empty `id`."""
    return raw_df.filter(F.col("id") != "")


def current(documents: DataFrame) -> DataFrame:
    """Return the latest row per `doc_id`. Late-arriving stale rows do not replace newer ones."""
    return max_row_per_key(documents, ["doc_id"], RECENCY_COLUMNS)
