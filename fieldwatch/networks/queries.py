"""Named queries on the connections between authors, papers, repositories and tags."""

from pyspark.sql import DataFrame, SparkSession

from fieldwatch.networks import coauthors, communities, links, releases, spread, tags
from fieldwatch.sources.tables import load, load_raw_tables
from fieldwatch.vocabulary import load_vocabulary


def paper_code_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match papers to repositories using the URLs in abstracts and descriptions."""
    return links.code_links(*load_raw_tables(spark, tables_dir))


def stars_around_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the change in a repository's stars in the four weeks after a paper linked to it."""
    return links.publication_effect(*load_raw_tables(spark, tables_dir))


def code_release_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the share of papers with code and the time to release, by category and quarter."""
    return releases.release_rates(*load_raw_tables(spark, tables_dir))


def project_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group linked paper versions and repositories into projects."""
    return links.families(load(spark, tables_dir, "research_docs"))


def coauthor_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the connected components of the co-author network."""
    return coauthors.groups(load(spark, tables_dir, "raw_papers"))


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each researcher's centrality in the co-author network."""
    return coauthors.influence(load(spark, tables_dir, "raw_papers"))


def collaboration_distance(
    spark: SparkSession, tables_dir: str, phrase: str = "ai safety"
) -> DataFrame:
    """Compute each researcher's co-author distance to authors who publish on a subject."""
    return coauthors.distances(load(spark, tables_dir, "raw_papers"), phrase)


def tag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find co-occurring categories and tags, with the lift of each pair."""
    return tags.cooccurrence(load(spark, tables_dir, "research_docs"))


def frequent_tag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find all sets of tags that repositories frequently use together."""
    return tags.frequent_sets(load(spark, tables_dir, "raw_repos"))


def tag_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster repository tags into research areas."""
    return communities.research_areas(load(spark, tables_dir, "raw_repos"))


def keyword_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace the adoption of each tracked keyword through co-authors back to its origin."""
    documents = load(spark, tables_dir, "research_docs")
    return spread.adoption_chains(documents, load_vocabulary(spark, tables_dir))
