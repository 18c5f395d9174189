"""URL links between papers and repositories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.addresses import (
    URL_SCHEME_PATTERN,
    pieces,
    without_punctuation,
    strip_version,
)
from fieldwatch.functions.text import distinct_labels, or_empty
from fieldwatch.functions.times import add_days
from fieldwatch.history.stars import reading, get_star_snapshots
from fieldwatch.operators.components import connected_components
from fieldwatch.operators.documents import rows_with_source_id, raw_rows_with_id
from fieldwatch.operators.openings import Openings
from fieldwatch.operators.timelines import with_running_max
from fieldwatch.schemas import PAPERS_SOURCE, REPOS_SOURCE
from fieldwatch.session import run_concurrently
from fieldwatch.sources.scratch import broadcast_if_small, frees_scratch, materialize


def _join_on_cited_urls(
    citing_df: DataFrame, text_col: str, urls: DataFrame
) -> DataFrame:
    """Join `citing_df` to `urls` on each `address` found in `text_col`, dropping both columns."""
    known_urls = materialize(urls.distinct())
    cited_url = F.explode(Openings.of(known_urls, "address").pieces_of(text_col))
    mentions = citing_df.withColumn("address", cited_url).drop(text_col).distinct()
    return mentions.join(known_urls, "address").drop("address")


def _linked_repos(
    raw_papers: DataFrame, raw_repos: DataFrame, *carried: str
) -> DataFrame:
    papers = raw_rows_with_id(raw_papers).select(
        F.col("id").alias("paper_id"), "abstract", *carried
    )
    urls = raw_rows_with_id(raw_repos).select(
        F.col("id").alias("repo_id"), F.lower("html_url").alias("address")
    )
    return _join_on_cited_urls(papers, "abstract", urls)


def _linked_papers(raw_papers: DataFrame, raw_repos: DataFrame) -> DataFrame:
    repos = raw_rows_with_id(raw_repos).select(
        F.col("id").alias("repo_id"), "description"
    )
    url_variant = F.explode(F.array(F.lower("id"), F.lower(strip_version("id"))))
    urls = raw_rows_with_id(raw_papers).select(
        F.col("id").alias("paper_id"), url_variant.alias("address")
    )
    return _join_on_cited_urls(repos, "description", urls)


def code_links(raw_papers: DataFrame, raw_repos: DataFrame) -> DataFrame:
    """Return linked paper-repository pairs, with a flag for each link direction.

    All historical URLs of a repository match, and an unversioned link matches every paper version.
    """
    spark = raw_papers.sparkSession
    link_finders = (_linked_repos, _linked_papers)
    forward, backward = run_concurrently(
        spark, lambda find: find(raw_papers, raw_repos), link_finders
    )
    return (
        forward.withColumn("from_paper", F.lit(True))
        .unionByName(backward.withColumn("from_paper", F.lit(False)))
        .groupBy("paper_id", "repo_id")
        .agg(
            F.bool_or("from_paper").alias("in_abstract"),
            F.bool_or(~F.col("from_paper")).alias("in_description"),
        )
    )


def publication_effect(
    raw_papers: DataFrame, raw_repos: DataFrame, days: int = 28
) -> DataFrame:
    """Return each linked repository's stars at publication and up to `days` days later.

    Joining links to snapshots would produce a cross product for each popular repository. Instead,
    this is an as-of join: both timestamps of each link are unioned into the repository's timeline
    and take the latest preceding snapshot.
    """
    published_ts = F.col("published_ts")
    links = materialize(
        _linked_repos(
            raw_papers.filter(published_ts.isNotNull()), raw_repos, "published_ts"
        )
        .groupBy("paper_id", "repo_id")
        .agg(F.min(published_ts).alias("published_ts"))
    )
    as_of_rows = links.withColumn(
        "ingested_at", F.explode(F.array(published_ts, add_days(published_ts, days)))
    )
    snapshots = (
        get_star_snapshots(raw_repos)
        .groupBy(F.col("id").alias("repo_id"), "ingested_at")
        .agg(F.max("stargazers_count").alias("stargazers_count"))
        .join(
            broadcast_if_small(links.select("repo_id").distinct()),
            "repo_id",
            "left_semi",
        )
    )
    timeline = materialize(as_of_rows.unionByName(snapshots, allowMissingColumns=True))
    # Snapshots have a null paper_id, so they sort before links with the same timestamp.
    order_by = ["ingested_at", "paper_id"]
    latest = F.col("known")
    return (
        with_running_max(timeline, ["repo_id"], order_by, "known", reading())
        .filter(F.col("paper_id").isNotNull())
        .groupBy(*links.columns)
        .agg(
            F.max(F.when(latest["at"] <= published_ts, latest["stars"])).alias(
                "stars_before"
            ),
            F.max(F.when(latest["at"] > published_ts, latest["stars"])).alias(
                "stars_after"
            ),
        )
        .withColumn("gain", F.col("stars_after") - F.col("stars_before"))
    )


def _document_urls() -> Column:
    """Return a document's own URL and the URLs in its body, with paper versions stripped."""

    def strip_paper_version(url: Column) -> Column:
        return F.when(url.contains("/abs/"), strip_version(url)).otherwise(url)

    own_url = without_punctuation(F.lower("url"))
    urls = F.array_append(pieces(or_empty("body_text"), URL_SCHEME_PATTERN), own_url)
    return distinct_labels(F.transform(urls, strip_paper_version))


@frees_scratch
def families(documents: DataFrame) -> DataFrame:
    """Group documents transitively connected by shared URLs, so each project is counted once.

    URLs are also graph nodes, so a frequently cited URL adds one edge per document rather than one
    per pair. A document counts towards `n_papers` and `n_repos` based on the `source` of its rows.
    """
    doc_node = F.concat(F.lit("document:"), "doc_id")
    url_node = F.coalesce(F.concat(F.lit("address:"), "address"), doc_node)
    edges = (
        rows_with_source_id(documents)
        .withColumn("address", F.explode_outer(_document_urls()))
        .select(doc_node.alias("a"), url_node.alias("b"))
        .distinct()
    )
    nodes = (
        rows_with_source_id(documents)
        .groupBy("doc_id", doc_node.alias("node"))
        .agg(
            *[
                F.bool_or(F.col("source") == source).alias(source)
                for source in (PAPERS_SOURCE, REPOS_SOURCE)
            ]
        )
    )
    members = materialize(nodes.join(connected_components(edges), "node").drop("node"))
    summary = members.groupBy("component").agg(
        F.min("doc_id").alias("family_id"),
        F.count_if(PAPERS_SOURCE).alias("n_papers"),
        F.count_if(REPOS_SOURCE).alias("n_repos"),
    )
    return members.join(broadcast_if_small(summary), "component").drop(
        "component", PAPERS_SOURCE, REPOS_SOURCE
    )
