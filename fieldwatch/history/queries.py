"""Named queries on the current state and history of repositories, papers and documents."""

from pyspark.sql import DataFrame, SparkSession

from fieldwatch.history import repos, revisions, stars, survival
from fieldwatch.operators import documents
from fieldwatch.sources.tables import load, load_raw_tables


def document_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the documents that a rebuild from the raw tables would add, remove or change."""
    rebuilt = documents.build(*load_raw_tables(spark, tables_dir))
    return revisions.diff_documents(load(spark, tables_dir, "research_docs"), rebuilt)


def paper_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the versions of each paper into one row."""
    return revisions.versions(load(spark, tables_dir, "raw_papers"))


def paper_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the title, abstract, category and author changes in each new paper version."""
    return revisions.compute_version_changes(load(spark, tables_dir, "raw_papers"))


def current_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the current state of each repository."""
    return repos.get_current_states(load(spark, tables_dir, "raw_repos"))


def repo_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each repository's name, description, language and tags."""
    return repos.build_profile_history(load(spark, tables_dir, "raw_repos"))


def owner_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each owner's repositories."""
    return repos.build_owner_portfolios(load(spark, tables_dir, "raw_repos"))


def trending_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 50 repositories that gained the most stars in the last four weeks."""
    return stars.find_top_gainers(load(spark, tables_dir, "raw_repos"))


def repo_weekly_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a forward-filled weekly star count series for each repository."""
    return stars.build_weekly_series(load(spark, tables_dir, "raw_repos"))


def star_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the weeks when a repository gained stars at three or more times its baseline rate."""
    return stars.detect_surges(load(spark, tables_dir, "raw_repos"))


def repo_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the share of repositories still maintained at each age, per language."""
    return survival.estimate_survival_curves(load(spark, tables_dir, "raw_repos"))
