"""Named read-only queries that build, filter, tag, search and count documents."""

from pyspark.sql import DataFrame, SparkSession

from fieldwatch.functions.addresses import extract_paper_number
from fieldwatch.operators import documents, reports, search, subsets, topics
from fieldwatch.operators.search import PAPER_SEARCH, REPO_SEARCH
from fieldwatch.sources.tables import load, load_raw_tables
from fieldwatch.vocabulary import (
    AI_KEYWORDS,
    FOCUS_KEYWORDS,
    get_distinct_keywords,
    load_vocabulary,
)


def paper_id_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each raw paper's entry URL and the paper number extracted from it."""
    return load(spark, tables_dir, "raw_papers").select(
        "id", extract_paper_number("id").alias("source_id")
    )


def paper_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw papers in the document schema."""
    return documents.from_papers(load(spark, tables_dir, "raw_papers"))


def repo_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw repositories in the document schema."""
    return documents.from_repos(load(spark, tables_dir, "raw_repos"))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union papers and repositories into one document table, before cleaning."""
    return documents.from_raw(*load_raw_tables(spark, tables_dir))


def text_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return documents from both sources with text trimmed and blank text set to null."""
    return documents.normalize_text(union_sources(spark, tables_dir))


def drop_empty_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the normalised documents that have a title or a body."""
    return documents.clean(union_sources(spark, tables_dir))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows kept and dropped by cleaning, per source."""
    return reports.cleaning_stats(union_sources(spark, tables_dir))


def focus_counts_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the documents about evaluation, safety or agents, per source."""
    return subsets.focus_counts(documents.build(*load_raw_tables(spark, tables_dir)))


def search_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the text used for subset keyword matching for each document."""
    docs_df = load(spark, tables_dir, "research_docs")
    return docs_df.select("doc_id", subsets.search_text().alias("search_text"))


def keyword_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the documents that contain any keyword from the team's vocabulary."""
    keywords = get_distinct_keywords(load_vocabulary(spark, tables_dir))
    return subsets.subset(load(spark, tables_dir, "research_docs"), keywords)


def ai_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the documents that contain a general AI keyword."""
    return subsets.subset(load(spark, tables_dir, "research_docs"), AI_KEYWORDS)


def focus_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the documents that contain an evaluation, safety or agent keyword."""
    return subsets.subset(load(spark, tables_dir, "research_docs"), FOCUS_KEYWORDS)


def analysis_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the text used for topic keyword matching for each document."""
    docs_df = load(spark, tables_dir, "research_docs")
    return topics.with_analysis_text(docs_df).select("doc_id", "analysis_text")


def topic_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every document with one flag per built-in topic."""
    return topics.with_topic_flags(load(spark, tables_dir, "research_docs"))


def topic_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the list of matching built-in topics for each document."""
    return topics.with_topic_tags(topic_flags(spark, tables_dir)).select(
        "doc_id", "topic_tags"
    )


def tag_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag every document with the built-in topics: model evaluation, AI safety and agents."""
    return topics.tag(load(spark, tables_dir, "research_docs"))


def tag_custom_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag every document with the team's topics and the keywords that matched."""
    tagged_df = topics.tag_with_evidence(
        load(spark, tables_dir, "research_docs"), load_vocabulary(spark, tables_dir)
    )
    return tagged_df.select(
        "source", "doc_id", "title", "ingested_at", "topic_tags", "matched_keywords"
    )


def paper_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all raw paper rows that match the default paper search."""
    matches_df = search.matching_rows(
        load(spark, tables_dir, "raw_papers"), PAPER_SEARCH
    )
    return matches_df.select(
        "id", "title", "authors", "categories", "published_ts", "ingested_at"
    )


def repo_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all raw repository rows that match the default repository search."""
    matches_df = search.matching_rows(load(spark, tables_dir, "raw_repos"), REPO_SEARCH)
    return matches_df.select(
        "id", "full_name", "description", "topics", "updated_at_ts", "ingested_at"
    )


def newest_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 25 most recently submitted papers that match the default search."""
    return search.get_latest_matches(
        load(spark, tables_dir, "raw_papers"), PAPER_SEARCH
    )


def recent_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 30 most recently updated repositories that match the default search."""
    return search.get_latest_matches(load(spark, tables_dir, "raw_repos"), REPO_SEARCH)


def saved_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest matches for every saved search."""
    searches_df = load(spark, tables_dir, "saved_searches")
    return search.run_saved_searches(searches_df, *load_raw_tables(spark, tables_dir))


def total_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows in the document table."""
    return reports.total(load(spark, tables_dir, "research_docs"))


def source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows per source in the document table."""
    return reports.per_source(load(spark, tables_dir, "research_docs"))


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a five-row preview of the document table."""
    return reports.preview(load(spark, tables_dir, "research_docs"))
