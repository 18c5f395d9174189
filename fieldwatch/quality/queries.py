"""Named queries that audit the fetches, the raw tables and the keyword rules."""

from pyspark.sql import DataFrame, SparkSession

from fieldwatch.quality import keywords, raw
from fieldwatch.sources.tables import load, load_raw_tables
from fieldwatch.vocabulary import (
    AI_KEYWORDS,
    BUILT_IN_TOPICS,
    FOCUS_KEYWORDS,
    load_vocabulary,
)


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count raw rows that are duplicates or are missing an id, text or a valid date."""
    return raw.failed_checks(*load_raw_tables(spark, tables_dir))


def fetch_yield_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many of each day's fetched records were new, and the cumulative growth."""
    return raw.daily_yield(*load_raw_tables(spark, tables_dir))


def subset_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the overlap between the two subsets and the built-in topics."""
    return keywords.overlap(load(spark, tables_dir, "research_docs"))


def keyword_hit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count matches per subset keyword to reveal redundant keywords and partial-word matches."""
    keyword_lists = {"ai": AI_KEYWORDS, "focus": FOCUS_KEYWORDS}
    return keywords.hit_counts(load(spark, tables_dir, "research_docs"), keyword_lists)


def vocabulary_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the topics gained and lost if the team's vocabulary replaced the built-in one."""
    documents_df = load(spark, tables_dir, "research_docs")
    return keywords.change_impact(
        documents_df, BUILT_IN_TOPICS, load_vocabulary(spark, tables_dir)
    )


def keyword_rule_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision and recall of the team's topics against human labels."""
    documents_df = load(spark, tables_dir, "research_docs")
    reviews_df = load(spark, tables_dir, "doc_reviews")
    return keywords.accuracy(
        documents_df, load_vocabulary(spark, tables_dir), reviews_df
    )


def suggest_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest up to 20 new keywords for each of the team's topics."""
    documents_df = load(spark, tables_dir, "research_docs")
    return keywords.suggestions(documents_df, load_vocabulary(spark, tables_dir))
