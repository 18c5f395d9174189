"""Detect research areas as high-modularity communities in the repository tag graph.

The edge weight between two tags is the number of repositories that have both. Two initial labelings
are built by keeping one edge per tag: either its heaviest or the one furthest above its expected
weight. Label propagation then moves each tag to its best community, and closely connected
communities in the best labeling are merged. Tag-to-community weights are aggregated over
repositories, never over tag pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.networks.tags import repo_tags
from fieldwatch.operators.companions import SMALL_GROUP_SIZE, CoMemberships, companions
from fieldwatch.operators.components import connected_components
from fieldwatch.operators.ranking import top_k_per_group
from fieldwatch.sources.scratch import (
    broadcast_if_small,
    frees_scratch,
    materialize,
    scratch_table,
)

SWEEPS = 2
# Modularity gain required to merge two communities. At most 1 / MIN_MERGE_GAIN pairs can qualify.
MIN_MERGE_GAIN = 0.005

_HEAVIEST, _SURPRISING = "h", "s"
_INIT_STRATEGIES = (_HEAVIEST, _SURPRISING)


@frees_scratch
def research_areas(
    raw_repos: DataFrame, small_group: int = SMALL_GROUP_SIZE
) -> DataFrame:
    """Return each tag with its repository count and `community`, named after its smallest tag.

    `small_group` is the maximum size of a tag list that is expanded into pairs. It does not affect
    the result.
    """
    network = companions(
        materialize(repo_tags(raw_repos).toDF("group", "member")), small_group
    )
    tag_stats = scratch_table(
        network.memberships.groupBy("member").agg(
            F.count("*").alias("n_repos"),
            F.count_if(F.col("size") > 1).alias("n_in_company"),
            F.sum(F.col("size") - 1.0).alias("degree"),
        ),
        weight=F.sum("degree"),
    )
    all_tags = tag_stats.rows.select("member", "n_repos")
    if not tag_stats.metrics["weight"]:
        return all_tags.select("*", "member").toDF("tag", "n_repos", "community")

    optimizer = _LabelOptimizer(network, tag_stats.rows, tag_stats.metrics["weight"])
    labels = optimizer.merge_close_groups(
        optimizer.best_of_sweeps(optimizer.first_labels())
    )
    names = broadcast_if_small(
        labels.groupBy("label").agg(F.min("member").alias("name"))
    )
    return all_tags.join(labels.join(names, "label"), "member", "left").select(
        F.col("member").alias("tag"),
        "n_repos",
        F.coalesce("name", "member").alias("community"),
    )


class _LabelOptimizer:
    """Optimizes modularity over labels: `(start, member, degree, label)` per non-isolated tag."""

    def __init__(
        self, network: CoMemberships, tags: DataFrame, total_weight: float
    ) -> None:
        self._network = network
        self._degrees = tags.select("member", "degree")
        self._usage = tags.select("member", "n_in_company")
        self._total = total_weight

    def first_labels(self) -> DataFrame:
        """Label tags by connected component after keeping one edge per tag, for each strategy."""
        expected_weight = F.col("degree") * F.col("other_degree") / self._total

        def select_best_edges(strategy: str, rank: Column, score: Column) -> DataFrame:
            ranks = self._degrees.select("member", rank.alias("rank"))
            best_neighbour = F.min(F.struct(-score, "other"))["other"]
            return (
                self._network.leading_partners(ranks)
                .join(self._degrees.toDF("other", "other_degree"), "other")
                .join(self._degrees, "member")
                .groupBy(F.concat(F.lit(strategy), "member").alias("a"))
                .agg(F.concat(F.lit(strategy), best_neighbour).alias("b"))
            )

        edges = select_best_edges(_HEAVIEST, F.lit(0), F.col("n_shared")).union(
            select_best_edges(
                _SURPRISING, F.col("degree"), F.col("n_shared") - expected_weight
            )
        )
        labels = connected_components(edges).select(
            F.left("node", F.lit(1)).alias("start"),
            F.substr("node", F.lit(2)).alias("member"),
            F.col("component").alias("label"),
        )
        return materialize(labels.join(self._degrees, "member"))

    def _ties(self, labels: DataFrame, volumes: DataFrame) -> DataFrame:
        """Return each tag's `weight` to its own community and to every candidate `target`.

        Large tag lists are aggregated once per cohort. Among communities that a tag reaches only
        through those lists and with equal weight, the lowest-volume one scores highest. The
        runner-up is also kept in case that one is the tag's own community.
        """
        network = self._network
        target = F.col("label").alias("target")
        labeled_small = network.small.join(labels, "member")
        by_target = labeled_small.groupBy("start", "group", target).count()
        weights = labeled_small.join(by_target, ["start", "group"]).select(
            *labels.columns, "target", "count"
        )
        self_loops = labels.join(self._usage, "member")
        weights = weights.union(
            self_loops.select(*labels.columns, "label", -F.col("n_in_company"))
        )
        if not network.has_large:
            return weights.groupBy(*labels.columns, "target").agg(
                F.sum("count").alias("weight")
            )

        cohort_labels = labels.join(network.cohorts, "member")
        by_target = cohort_labels.join(network.attendance, "cohort").groupBy(
            "start", "group", target
        )
        cohort_weights = (
            network.attendance.join(by_target.count(), "group")
            .groupBy("start", "cohort", "target")
            .agg(F.sum("count").alias("in_long_lists"))
        )
        partition_cols = ["start", "cohort", "in_long_lists"]
        order_by = ["volume", F.desc("target")]
        lowest_volume = top_k_per_group(
            cohort_weights.join(volumes, "target"), partition_cols, order_by, 2
        )
        candidates = cohort_labels.join(lowest_volume, ["start", "cohort"])
        weight = F.col("in_short_lists") + F.coalesce("in_long_lists", F.lit(0))
        return (
            weights.union(candidates.select(*labels.columns, "target", F.lit(0)))
            .groupBy(*labels.columns, "target")
            .agg(F.sum("count").alias("in_short_lists"))
            .join(network.cohorts, "member", "left")
            .join(cohort_weights, ["start", "cohort", "target"], "left")
            .select(*labels.columns, "target", weight.alias("weight"))
        )

    @staticmethod
    def _volumes(labels: DataFrame) -> DataFrame:
        """Return the `volume` of each `label`: the sum of its tags' degrees."""
        return broadcast_if_small(
            labels.groupBy("label").agg(F.sum("degree").alias("volume"))
        )

    def best_of_sweeps(self, labels: DataFrame) -> DataFrame:
        """Run `SWEEPS` rounds of label propagation and return the highest-modularity labeling.

        Synchronous updates can reduce modularity, so every labeling is scored before it is updated.
        """
        is_current = F.col("target") == F.col("label")
        surplus = F.col("weight") - F.col("degree") * F.col("volume") / self._total
        move_score = surplus + F.when(
            is_current, F.col("degree") ** 2 / self._total
        ).otherwise(0)
        modularity = {
            s: F.sum(F.when(F.col("start") == s, F.col("surplus")))
            for s in _INIT_STRATEGIES
        }
        scored_labelings = []
        for _ in range(SWEEPS + 1):
            volumes = self._volumes(labels).toDF("target", "volume")
            sweep = scratch_table(
                self._ties(labels, volumes)
                .join(volumes, "target")
                .groupBy(*labels.columns)
                .agg(
                    F.max(F.when(is_current, surplus)).alias("surplus"),
                    F.max(F.struct(move_score, is_current, "target"))["target"].alias(
                        "best"
                    ),
                ),
                **modularity,
            )
            for strategy in _INIT_STRATEGIES:
                labeling = sweep.rows.filter(F.col("start") == strategy).select(
                    *labels.columns
                )
                scored_labelings.append(
                    (round(sweep.metrics[strategy] / self._total, 12), labeling)
                )
            labels = sweep.rows.withColumn("label", F.col("best")).select(
                *labels.columns
            )
        return max(scored_labelings, key=lambda candidate: candidate[0])[1]

    def _worthwhile_merges(self, labels: DataFrame) -> DataFrame:
        """Return `(gain, label, target)` for merges whose modularity gain exceeds `MIN_MERGE_GAIN`.

        Each community must hold more than `MIN_MERGE_GAIN / 2` of the total weight, so at most a
        few hundred are compared.
        """
        eligible = self._volumes(labels).filter(
            2 * F.col("volume") / self._total > MIN_MERGE_GAIN
        )
        label_counts = (
            self._network.memberships.join(labels.join(eligible, "label"), "member")
            .groupBy("group", "label", "volume")
            .count()
        )
        weight = F.sum(F.col("count") * F.col("target_count"))
        expected_weight = F.max("volume") * F.max("target_volume") / self._total
        return (
            label_counts.join(
                label_counts.toDF("group", "target", "target_volume", "target_count"),
                "group",
            )
            .filter(F.col("label") < F.col("target"))
            .groupBy("label", "target")
            .agg((2 * (weight - expected_weight) / self._total).alias("gain"))
            .filter(F.col("gain") > MIN_MERGE_GAIN)
            .select("gain", "label", "target")
        )

    def merge_close_groups(self, labels: DataFrame) -> DataFrame:
        """Greedily merge disjoint pairs of communities until no gain exceeds `MIN_MERGE_GAIN`."""
        while merges := self._worthwhile_merges(labels).collect():
            label_mapping: dict[str, str] = {}
            for _, label, target in sorted(merges, reverse=True):
                if label not in label_mapping and target not in label_mapping:
                    label_mapping |= {label: label, target: label}
            labels = materialize(labels.replace(label_mapping, subset=["label"]))
        return labels
