"""Shortest paths from a set of seeds, where one step leads to everyone in a shared group.

The search goes breadth first. Real networks are nearly used up after a few such steps, and what is
left is mostly thin chains, which would take a job for each link. So the search then also contracts:
in each pass a share of all thinly connected nodes is bypassed by longer edges, and a chain loses a
third of its length. Edges always stand for true paths, so the result is exact.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.operators.documents import union_all
from fieldwatch.sources.scratch import materialize, scratch_table

MAX_BFS_STEPS = 8

# Bypassing a node joins each of its sources with each of its targets, so it may have few sources.
_MAX_SOURCES = 8
# The node from which one edge leads to everything that has been reached. It has the path's `seed`.
_ORIGIN_NODE = -1


def nearest_seeds(
    memberships: DataFrame, seeds: DataFrame, plain_steps: int = MAX_BFS_STEPS
) -> DataFrame:
    """Each reachable `member` with its fewest `hops` to a seed, and the least such `seed`.

    `memberships` has `(group, member)` and `seeds` has distinct members.
    """
    rings = [
        scratch_table(seeds.withColumns({"hops": F.lit(0), "seed": F.col("member")}))
    ]
    while rings[-1].n_rows and len(rings) <= plain_steps:
        # A neighbour that is not new can only lie in the last ring or the one before it.
        known = union_all(*[ring.rows for ring in rings[-2:]])
        new = _expand_frontier(memberships, rings[-1].rows).join(
            known, "member", "left_anti"
        )
        rings.append(scratch_table(new))
    passed = union_all(*[ring.rows for ring in rings])
    if not rings[-1].n_rows:
        return passed
    remainder = memberships.join(passed, "member", "left_anti")
    return passed.unionByName(
        _search_by_contraction(remainder, _frontier_groups(memberships, rings[-1].rows))
    )


def _min_hops_and_seed() -> list[Column]:
    return [F.min("hops").alias("hops"), F.min("seed").alias("seed")]


def _frontier_groups(memberships: DataFrame, ring: DataFrame) -> DataFrame:
    return memberships.join(ring, "member").groupBy("group").agg(*_min_hops_and_seed())


def _expand_frontier(memberships: DataFrame, ring: DataFrame) -> DataFrame:
    """Go from a ring to its groups and on to their members, so that no pairs are formed."""
    reached = memberships.join(_frontier_groups(memberships, ring), "group").groupBy(
        "member"
    )
    return reached.agg(*_min_hops_and_seed()).withColumn("hops", F.col("hops") + 1)


def _search_by_contraction(
    memberships: DataFrame, reached_groups: DataFrame
) -> DataFrame:
    """Search on from some groups. Members and groups are nodes, and a hop has the length two."""
    names = [memberships.select(name).distinct() for name in ("member", "group")]
    nodes = names[0].unionByName(names[1], allowMissingColumns=True)
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
    members, groups = (
        nodes.select(name, "node").dropna() for name in ("member", "group")
    )
    ties = memberships.join(members, "member").join(
        groups.toDF("group", "other"), "group"
    )
    edges = (
        reached_groups.join(groups, "group")
        .select(F.lit(_ORIGIN_NODE), "node", 2 * F.col("hops") + 1, "seed")
        .union(ties.select("node", "other", F.lit(1), F.lit(None)))
        .union(ties.select("other", "node", F.lit(1), F.lit(None)))
    )
    edges = scratch_table(edges.toDF("source", "target", "length", "seed"))
    for number in count():
        senders = scratch_table(_active_nodes(edges.rows), least=F.min("distance"))
        if (least := senders.metrics["least"]) is None:
            break
        shortened = scratch_table(_bypass(edges.rows, senders.rows, least, number))
        edges.drop()
        senders.drop()
        edges = shortened
    reached = edges.rows.filter(F.col("source") == _ORIGIN_NODE)
    paths = reached.join(members.toDF("member", "target"), "target")
    return paths.select(
        "member", (F.col("length") / 2).cast("int").alias("hops"), "seed"
    )


def _active_nodes(edges: DataFrame) -> DataFrame:
    """The nodes that are not bypassed yet, with their `n_sources` and best `distance` so far."""
    is_target = F.col("pos") == 1
    return (
        edges.select(
            "*", F.posexplode(F.array("source", "target")).alias("pos", "node")
        )
        .filter(F.col("node") != _ORIGIN_NODE)
        .groupBy("node")
        .agg(
            F.count_if(is_target).alias("n_sources"),
            F.min(F.when(F.col("source") == _ORIGIN_NODE, F.col("length"))).alias(
                "distance"
            ),
            F.bool_or(~is_target).alias("sends"),
        )
        .filter("sends")
    )


def _bypass(edges: DataFrame, senders: DataFrame, least: int, seed: int) -> DataFrame:
    """Move the outgoing edges of some nodes to their sources.

    The nodes at the `least` distance are final, so they keep only their edge from the origin and
    all go. A thin node goes unless one of its sources draws a higher lot.
    """
    is_final = F.col("distance").eqNullSafe(least)
    lot = F.struct(is_final.alias("is_final"), F.xxhash64("node", F.lit(seed)), "node")
    lots = senders.filter(is_final | (F.col("n_sources") <= _MAX_SOURCES)).select(
        "node", lot
    )
    kept = edges.join(lots.toDF("target", "lot"), "target", "left").filter(
        (F.col("source") == _ORIGIN_NODE) | ~F.col("lot.is_final").eqNullSafe(True)
    )
    going = (
        kept.filter(F.col("lot").isNotNull())
        .join(lots.toDF("source", "rival"), "source", "left")
        .groupBy("target")
        .agg(
            F.collect_list(F.struct("source", "length", "seed")).alias("ways_in"),
            F.count_if(F.col("rival") > F.col("lot")).alias("n_higher"),
        )
        .filter("n_higher = 0")
        .select(F.col("target").alias("source"), "ways_in")
    )
    path = F.struct(
        (F.col("length") + F.coalesce("way_in.length", F.lit(0))).alias("length"),
        F.coalesce("way_in.seed", "seed").alias("seed"),
    )
    return (
        kept.join(going, "source", "left")
        .withColumn("way_in", F.explode_outer("ways_in"))
        .groupBy(F.coalesce("way_in.source", "source").alias("source"), "target")
        .agg(F.min(path).alias("best"))
        .filter("source != target")
        .select("source", "target", "best.*")
    )
