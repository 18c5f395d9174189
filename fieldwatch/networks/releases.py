"""Code release rates and time to release for papers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.addresses import strip_version
from fieldwatch.functions.text import or_empty, primary_category
from fieldwatch.functions.times import epoch_day, quarter_start
from fieldwatch.networks.links import code_links
from fieldwatch.operators.documents import raw_rows_with_id
from fieldwatch.sources.scratch import broadcast_if_small


def release_rates(raw_papers: DataFrame, raw_repos: DataFrame) -> DataFrame:
    """Return the share of papers with linked code by primary category and publication quarter.

    All versions of a paper count as one, and links in either direction qualify.
    `median_days_to_code` is measured from publication to the creation of a paper's oldest linked
    repository, so it is negative when the code typically predates the paper.
    """
    papers = (
        raw_rows_with_id(raw_papers)
        .filter(F.col("published_ts").isNotNull())
        .groupBy(strip_version("id").alias("paper"))
        .agg(
            or_empty(F.min(primary_category("categories"))).alias("category"),
            F.min("published_ts").alias("published_at"),
        )
    )
    repo_creation_times = broadcast_if_small(
        raw_repos.groupBy(F.col("id").alias("repo_id")).agg(
            F.min("created_at_ts").alias("created_at")
        )
    )
    releases = (
        code_links(raw_papers, raw_repos)
        .join(repo_creation_times, "repo_id")
        .groupBy(strip_version("paper_id").alias("paper"))
        .agg(F.min("created_at").alias("created_at"), F.lit(True).alias("has_code"))
    )
    days_to_code = epoch_day("created_at") - epoch_day("published_at")
    return (
        papers.join(releases, "paper", "left")
        .groupBy("category", quarter_start("published_at").alias("quarter_start"))
        .agg(
            F.count("*").alias("n_papers"),
            F.count("has_code").alias("n_with_code"),
            (F.count("has_code") / F.count("*")).alias("code_share"),
            # An exact median stores one count per distinct value; whole days keep cardinality low.
            F.median(days_to_code).alias("median_days_to_code"),
        )
    )
