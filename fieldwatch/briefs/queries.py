"""Named queries that retrieve supporting documents and generate research briefs."""

from pyspark.sql import DataFrame, SparkSession

from fieldwatch.briefs import evidence, retrieval, similarity, writing
from fieldwatch.sources.tables import load
from fieldwatch.vocabulary import load_vocabulary


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most relevant documents for each saved search."""
    searches = load(spark, tables_dir, "saved_searches")
    return retrieval.retrieve_top_documents(
        searches, load(spark, tables_dir, "research_docs")
    )


def related_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return up to three similar repositories per paper, whether or not they are linked."""
    return similarity.closest_repos(load(spark, tables_dir, "research_docs"))


def weekly_brief_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the papers and repositories to cite in each weekly topic brief, with quotes."""
    documents = load(spark, tables_dir, "research_docs")
    return evidence.weekly_evidence(documents, load_vocabulary(spark, tables_dir))


def research_brief_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate a short brief per topic and week that cites a document for every statement."""
    documents = load(spark, tables_dir, "research_docs")
    return writing.weekly_briefs(documents, load_vocabulary(spark, tables_dir))
