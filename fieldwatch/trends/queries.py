"""Named queries for trend reports."""

from pyspark.sql import DataFrame, SparkSession

from fieldwatch.sources.tables import load
from fieldwatch.trends import (
    authors,
    convergence,
    estimates,
    novelty,
    phrases,
    tags,
    topics,
)
from fieldwatch.vocabulary import load_vocabulary


def topic_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each topic's weekly volume and share of new documents per source, filling gaps."""
    documents = load(spark, tables_dir, "research_docs")
    return topics.compute_weekly_volume(documents, load_vocabulary(spark, tables_dir))


def topic_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank topics by how much their share grew in the last four weeks."""
    documents = load(spark, tables_dir, "research_docs")
    return topics.momentum(documents, load_vocabulary(spark, tables_dir))


def keyword_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect the weeks in which a tracked keyword spikes above its recent baseline."""
    documents = load(spark, tables_dir, "research_docs")
    return topics.detect_bursts(documents, load_vocabulary(spark, tables_dir))


def paper_repo_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure whether each topic's papers lead or lag its new repositories."""
    documents = load(spark, tables_dir, "research_docs")
    return topics.compute_lagged_correlation(
        documents, load_vocabulary(spark, tables_dir)
    )


def topic_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the quarterly co-occurrence count and lift of each topic pair."""
    documents = load(spark, tables_dir, "research_docs")
    return convergence.compute_topic_cooccurrence(
        documents, load_vocabulary(spark, tables_dir)
    )


def emerging_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 100 fastest-growing bigrams of the last four weeks."""
    return phrases.emerging(load(spark, tables_dir, "research_docs"))


def approx_frequent_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the most frequent bigrams per source and quarter."""
    return phrases.estimate_frequent_terms(load(spark, tables_dir, "research_docs"))


def paper_novelty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the phrases that each paper introduced and how often later papers reused them."""
    return novelty.of_papers(load(spark, tables_dir, "research_docs"))


def tag_rank_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each month's top ten categories and tags, with their previous month's rank."""
    return tags.rank_monthly_tags(load(spark, tables_dir, "research_docs"))


def top_authors_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most active authors for each topic."""
    documents = load(spark, tables_dir, "research_docs")
    return authors.get_top_authors(documents, load_vocabulary(spark, tables_dir))


def author_inflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the authors entering each topic per month, as beginners or from other topics."""
    documents = load(spark, tables_dir, "research_docs")
    return authors.compute_author_inflow(documents, load_vocabulary(spark, tables_dir))


def approx_active_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the distinct authors in each category per month, per year and overall."""
    return estimates.estimate_active_authors(load(spark, tables_dir, "raw_papers"))


def approx_star_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 star counts for each programming language."""
    return estimates.estimate_star_quantiles(load(spark, tables_dir, "raw_repos"))


def approx_discovery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the lag from publication to first ingestion, per source and month."""
    return estimates.estimate_discovery_lag(load(spark, tables_dir, "research_docs"))
