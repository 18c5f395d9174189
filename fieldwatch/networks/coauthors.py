"""Connected components, shortest-path distances and centrality in the co-author network.

The network is stored as author lists and their members rather than as pairwise edges, because a
paper can have thousands of authors and therefore millions of pairs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.matching import contains_any_keyword
from fieldwatch.functions.text import clean_author_names
from fieldwatch.functions.values import any_of, digest
from fieldwatch.operators.adjacency import LinkLists
from fieldwatch.operators.companions import CoMemberships, companions
from fieldwatch.operators.components import connected_components
from fieldwatch.operators.paths import nearest_seeds
from fieldwatch.operators.propagation import solve_centrality
from fieldwatch.sources.scratch import (
    ScratchTable,
    broadcast_if_small,
    frees_scratch,
    materialize,
    scratch_table,
)

DAMPING = 0.85


def authorships(raw_papers: DataFrame) -> DataFrame:
    """Return one row per distinct author list (`group`) and author in it (`member`)."""
    author_lists = raw_papers.select(
        F.sort_array(clean_author_names("authors")).alias("names")
    ).distinct()
    keyed_lists = author_lists.withColumn("group", digest("names"))
    return keyed_lists.select("group", F.explode("names").alias("member"))


@frees_scratch
def groups(raw_papers: DataFrame) -> DataFrame:
    """Return the name and size of each author's connected component in the co-author network."""
    edges = (
        raw_papers.select(clean_author_names("authors").alias("names"))
        .select(F.get("names", 0).alias("a"), F.explode("names").alias("b"))
        .distinct()
    )
    components = materialize(connected_components(edges))
    summary = components.groupBy("component").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    return components.join(broadcast_if_small(summary), "component").select(
        F.col("node").alias("author"), "group_name", "group_size"
    )


@frees_scratch
def distances(raw_papers: DataFrame, phrase: str) -> DataFrame:
    """Return each author's shortest co-author distance to an author whose paper mentions `phrase`.

    `nearest_core` is the nearest such author, with ties going to the name that sorts first. Both
    `nearest_core` and `hops` are null if no such author is reachable.
    """
    memberships = materialize(authorships(raw_papers))
    mentions_phrase = any_of(
        contains_any_keyword(F.lower(field), [phrase], whole_words=True)
        for field in ("title", "abstract")
    )
    core_authors = raw_papers.filter(mentions_phrase).select(
        F.explode(clean_author_names("authors")).alias("member")
    )
    all_authors = memberships.select("member").distinct()
    return all_authors.join(
        nearest_seeds(memberships, core_authors.distinct()), "member", "left"
    ).toDF("author", "hops", "nearest_core")


@frees_scratch
def influence(raw_papers: DataFrame) -> DataFrame:
    """Return each author's distinct co-author count and PageRank, accurate to within 0.1%.

    The solver computes the share of rank that an author passes to each co-author. Authors without
    co-authors only affect the normalisation.
    """
    network = companions(materialize(authorships(raw_papers)))
    all_authors = network.memberships.select("member").distinct()
    nodes = all_authors.join(network.cohorts, "member", "left")
    node_table = scratch_table(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )
    nodes = node_table.rows
    aggregate_coauthors = _make_coauthor_aggregator(network, node_table)

    degree = F.col("degree")
    degrees = aggregate_coauthors(nodes.withColumn("value", F.lit(1.0))).groupBy("node")
    degrees = degrees.agg(F.sum("amount").cast("long").alias("degree"))
    authors = scratch_table(
        nodes.join(degrees, "node", "left").fillna({"degree": 0}),
        n_alone=F.count_if(degree == 0),
    )
    shares = solve_centrality(
        authors.rows.filter(degree > 0).drop("member"), aggregate_coauthors, DAMPING
    )

    total_rank = shares.metrics["total"] + authors.metrics["n_alone"]
    rank = F.coalesce(F.col("value") * degree, F.lit(1.0)) / total_rank
    ranked = authors.rows.join(shares.rows.select("node", "value"), "node", "left")
    return ranked.select("member", degree, rank).toDF(
        "author", "n_coauthors", "influence"
    )


def _make_coauthor_aggregator(
    network: CoMemberships, authors: ScratchTable
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that maps `(node, cohort, value)` to partial sums of the co-authors' values.

    Co-authors who share only short author lists send their values along individual edges. For long
    lists, an author receives the total over everyone on those lists, minus their own value.
    """
    nodes = authors.rows
    adjacency = LinkLists.of(
        network.pairs.filter("n_large = 0")
        .join(nodes.select("member", "node"), "member")
        .join(nodes.select("member", "node").toDF("other", "target"), "other")
        .select("node", "target", F.lit(1.0).alias("share"))
    )
    send = adjacency.send_few if authors.is_small() else adjacency.send

    def aggregate_coauthors(values: DataFrame) -> DataFrame:
        pairwise_amounts = send(values.selectExpr("node", "value AS amount"))
        if not network.has_large:
            return pairwise_amounts
        cohort_values = values.filter("cohort IS NOT NULL")
        totals = cohort_values.join(network.sum_over_met(cohort_values), "cohort")
        return pairwise_amounts.union(
            totals.select("node", F.col("total") - F.col("value"))
        )

    return aggregate_coauthors
