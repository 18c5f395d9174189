"""Named queries that train a model on the tables and return its output."""

from pyspark.sql import DataFrame, SparkSession

from fieldwatch.functions.addresses import strip_version
from fieldwatch.learning import (
    categories,
    evolution,
    forecasts,
    meanings,
    relevance,
    tagging,
    themes,
)
from fieldwatch.operators.documents import rows_with_source_id
from fieldwatch.operators.ranking import max_timestamp_literal
from fieldwatch.sources.tables import load
from fieldwatch.vocabulary import load_vocabulary


def learned_topic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's relevance to each topic with a model trained on human reviews."""
    documents = load(spark, tables_dir, "research_docs")
    return relevance.score_topics(documents, load(spark, tables_dir, "doc_reviews"))


def predict_paper_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each paper's primary category from its text."""
    return categories.predict(load(spark, tables_dir, "raw_papers"))


def suggest_repo_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest three tags for every repository, including untagged ones."""
    return tagging.suggest(load(spark, tables_dir, "raw_repos"))


def discover_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all documents into up to twenty themes to find areas that no keyword list covers."""
    return themes.discover(load(spark, tables_dir, "research_docs"))


def track_theme_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each month's themes and their lifecycle events, such as splits and merges."""
    documents = load(spark, tables_dir, "research_docs")
    # Versions of the same paper are near-duplicates that would otherwise form a spurious theme.
    unversioned_docs = rows_with_source_id(documents).withColumn(
        "doc_id", strip_version("doc_id")
    )
    return evolution.theme_events(unversioned_docs, max_timestamp_literal(documents))


def catalog_field_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return monthly lifecycle events for the research fields in a library catalogue."""
    papers = load(spark, tables_dir, "catalog_docs")
    documents = papers.withColumn("doc_id", papers["entry_id"].cast("string"))
    return evolution.theme_events(
        documents, max_timestamp_literal(papers, "published_at")
    )


def related_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most semantically similar terms for each of the team's keywords."""
    documents = load(spark, tables_dir, "research_docs")
    return meanings.nearest_terms(documents, load_vocabulary(spark, tables_dir))


def forecast_topic_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast weekly documents per topic four weeks ahead, and backtest on the last four weeks."""
    documents = load(spark, tables_dir, "research_docs")
    return forecasts.topic_volume(documents, load_vocabulary(spark, tables_dir))


def forecast_star_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return active repositories' star counts as forecast four weeks ago, with the actual counts."""
    return forecasts.forecast_star_counts(load(spark, tables_dir, "raw_repos"))
