"""Cluster texts by the cosine similarity of their IDF-weighted words, for many groups in parallel.

Each group is hash-partitioned into parts of bounded size, and k-means reduces each part to a few
micro-clusters. The clusters of adjacent parts are then merged hierarchically until one set remains
(Guha et al., 2003). This trains on every text in two passes over the data, not one per iteration.

Signed feature hashing maps words to a fixed number of dimensions and approximately preserves cosine
similarity.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fieldwatch.operators.lookups import skew_join
from fieldwatch.operators.words import count_hash_buckets
from fieldwatch.session import register_pickle_by_value, get_shuffle_partitions
from fieldwatch.sources.scratch import ScratchTable, materialize, scratch_table

TEXTS_PER_PARTITION = 4000

_DIMENSIONS = 4096
_MERGE_FAN_IN = 8
_MAX_ITERATIONS = 30
# K-means has converged when at most this fraction of the texts is closer to another cluster.
_CONVERGENCE_TOLERANCE = 0.005
_CLUSTERS_SCHEMA = "group int, part long, cluster int, total array<float>, weight double, squares double"

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Clusters:
    """Per-cluster sums of the texts' weighted unit vectors, weights and squared weights."""

    total: np.ndarray
    weight: np.ndarray
    squares: np.ndarray

    @classmethod
    def from_rows(cls, rows: pa.Table) -> "Clusters":
        total = (
            rows["total"].combine_chunks().flatten().to_numpy().reshape(-1, _DIMENSIONS)
        )
        return cls(
            total.astype(float), rows["weight"].to_numpy(), rows["squares"].to_numpy()
        )

    def to_rows(self, group: pa.Scalar, part: pa.Scalar) -> pa.Table:
        n = len(self.weight)
        return pa.table(
            {
                "group": pa.repeat(group, n),
                "part": pa.repeat(part, n),
                "cluster": np.arange(n, dtype=np.int32),
                "total": pa.array(
                    list(self.total.astype(np.float32)), pa.list_(pa.float32())
                ),
                "weight": self.weight.astype(float),
                "squares": self.squares.astype(float),
            }
        )

    def united(self, labels: np.ndarray) -> "Clusters":
        """Merge clusters that share a label, returning one cluster per distinct label."""
        membership = (np.unique(labels)[:, None] == labels).astype(self.total.dtype)
        return Clusters(
            membership @ self.total, membership @ self.weight, membership @ self.squares
        )

    def likeness(self) -> np.ndarray:
        """Return pairwise between-cluster similarity, normalized by within-cluster similarity.

        The score is near 1 for two samples of the same subject regardless of sample size, whereas
        the cosine similarity of their centroids drops as the samples get smaller.
        """
        gram = self.total @ self.total.T
        n_pairs = self.weight**2 - self.squares
        cohesion = np.where(
            n_pairs > 1, (gram.diagonal() - self.squares) / n_pairs.clip(1), 1
        )
        scale = self.weight * np.sqrt(cohesion.clip(0.01, 1))
        return gram / np.outer(scale, scale)

    def merged_to(self, k: int) -> "Clusters":
        """Greedily merge the pair with the lowest merge loss until at most `k` clusters remain."""
        gram = self.total @ self.total.T
        labels = np.arange(len(self.weight))
        while len(active := np.unique(labels)) > k:
            active_gram = gram[np.ix_(active, active)]
            squared_norms = active_gram.diagonal()
            norms = np.sqrt(active_gram.diagonal())
            merged_norms = np.sqrt(
                (squared_norms[:, None] + squared_norms + 2 * active_gram).clip(0)
            )
            loss = (
                norms[:, None]
                + norms
                - merged_norms
                + np.diag(np.full(len(active), np.inf))
            )
            a, b = active[list(np.unravel_index(loss.argmin(), loss.shape))]
            gram[a] += gram[b]
            gram[:, a] += gram[:, b]
            labels[labels == b] = a
        return self.united(labels)

    def merged_while_alike(self, min_similarity: float) -> "Clusters":
        clusters = self
        while (similarity := np.triu(clusters.likeness(), 1)).max(
            initial=0
        ) >= min_similarity:
            a, b = np.unravel_index(similarity.argmax(), similarity.shape)
            clusters = clusters.united(
                np.where(np.arange(len(similarity)) == b, a, range(len(similarity)))
            )
        return clusters


def cluster(
    texts: ScratchTable,
    n_micro_clusters: int,
    finalize: Callable[[Clusters], Clusters],
    texts_per_partition: int = TEXTS_PER_PARTITION,
) -> tuple[DataFrame, DataFrame]:
    """Return each group's `Clusters` as rows, and the (`doc_id`, `group`, `cluster`) assignments.

    `texts` has `doc_id`, `group` and `slots`, the hash buckets of its words. Each group is reduced
    to at most `n_micro_clusters` micro-clusters, which `finalize` turns into the final clusters.
    Words are weighted by IDF, and texts by the square root of their length. A text that shares no
    informative word with any other has a zero vector and gets a null cluster.
    """
    bucket_counts = count_hash_buckets(texts.rows)
    idf = np.log(max(texts.n_rows, 1) / bucket_counts.clip(1)) * (bucket_counts > 1)
    n_tasks = get_shuffle_partitions(texts.rows.sparkSession)
    part_counts = scratch_table(
        texts.rows.groupBy("group").agg(
            F.ceil(F.count("*") / texts_per_partition).alias("n_parts")
        ),
        most=F.max("n_parts"),
    )
    partitioned = skew_join(
        texts.rows, part_counts, "group", spread_by="doc_id"
    ).select(
        "group",
        F.pmod(F.xxhash64("doc_id"), "n_parts").alias("part"),
        "doc_id",
        "slots",
    )

    def group_by_part(df: DataFrame) -> GroupedData:
        return df.repartition(n_tasks, "group", "part").groupBy("group", "part")

    def cluster_part(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        points, _ = _build_singleton_clusters(rows.sort_by("doc_id"), idf)
        return _k_means(points, n_micro_clusters).to_rows(*key)

    def merge_level(
        clusters: DataFrame, postprocess: Callable[[Clusters], Clusters]
    ) -> DataFrame:
        def merge(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            sorted_rows = rows.sort_by(
                [("origin", "ascending"), ("cluster", "ascending")]
            )
            return postprocess(
                Clusters.from_rows(sorted_rows).merged_to(n_micro_clusters)
            ).to_rows(*key)

        next_level_columns = {
            "origin": F.col("part"),
            "part": F.floor(F.col("part") / _MERGE_FAN_IN),
        }
        return group_by_part(clusters.withColumns(next_level_columns)).applyInArrow(
            merge, _CLUSTERS_SCHEMA
        )

    def assign_clusters(rows: pa.Table, centroids: pa.Table) -> pa.Table:
        points, is_nonzero = _build_singleton_clusters(rows, idf)
        nearest = np.zeros(len(rows), np.int32)
        if is_nonzero.any():
            scores = (
                points.total
                @ _l2_normalize(
                    Clusters.from_rows(centroids.sort_by("cluster")).total
                ).T
            )
            nearest[is_nonzero] = scores.argmax(axis=1)
        labels = pa.array(nearest, mask=~is_nonzero)
        return rows.select(["doc_id", "group"]).append_column("cluster", labels)

    clusters, n_parts = (
        group_by_part(partitioned).applyInArrow(cluster_part, _CLUSTERS_SCHEMA),
        part_counts.metrics["most"] or 1,
    )
    while (n_parts := -(-n_parts // _MERGE_FAN_IN)) > 1:
        clusters = merge_level(clusters, lambda micro_clusters: micro_clusters)
    clusters = materialize(merge_level(clusters, finalize).drop("part"))
    all_parts = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part")
    replicated_clusters = (
        part_counts.rows.select("group", all_parts)
        .repartition(n_tasks)
        .join(clusters, "group")
    )
    cogrouped = group_by_part(partitioned).cogroup(group_by_part(replicated_clusters))
    assignments = cogrouped.applyInArrow(
        assign_clusters, "doc_id string, group int, cluster int"
    )
    return clusters, materialize(assignments)


def is_coherent() -> Column:
    """Return whether similarity between texts makes up at least half a cluster's squared norm."""
    squared_norm = F.aggregate("total", F.lit(0.0), lambda acc, x: acc + x * x)
    return squared_norm >= 2 * F.col("squares")


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)


def _build_singleton_clusters(
    rows: pa.Table, idf: np.ndarray
) -> tuple[Clusters, np.ndarray]:
    """Return one cluster per text with a nonzero vector, and a boolean mask of those rows."""
    bucket_lists = rows["slots"].combine_chunks()
    text_ids = bucket_lists.value_parent_indices().to_numpy()
    buckets = bucket_lists.flatten().to_numpy()
    vectors = np.zeros((len(rows), _DIMENSIONS), np.float32)
    signed_idf = np.where(buckets & _DIMENSIONS, idf[buckets], -idf[buckets])
    np.add.at(vectors, (text_ids, buckets % _DIMENSIONS), signed_idf)
    is_nonzero = vectors.any(axis=1)
    word_counts = np.bincount(text_ids, signed_idf != 0, len(rows))[is_nonzero].astype(
        np.float32
    )
    weights = np.sqrt(word_counts)
    weighted_vectors = _l2_normalize(vectors[is_nonzero]) * weights[:, None]
    return Clusters(weighted_vectors, weights, word_counts), is_nonzero


def _k_means(points: Clusters, k: int) -> Clusters:
    """Run spherical k-means with leave-one-out centroids.

    Each text is excluded from its own centroid when compared with it, because self-similarity would
    otherwise keep it in any small cluster. Each iteration updates a random half of the texts.
    """
    n = len(points.weight)
    rng = np.random.default_rng(1)
    labels = np.zeros(n, int)
    max_cosines = np.full(n, -1.0)
    for label in range(k):
        sampling_weights = points.weight * (1 - max_cosines) * (max_cosines < 0.999)
        if not sampling_weights.any():
            break
        seed = rng.choice(n, p=sampling_weights / sampling_weights.sum())
        seed_cosines = (
            points.total @ points.total[seed] / (points.weight * points.weight[seed])
        )
        labels[seed_cosines > max_cosines] = label
        max_cosines = np.maximum(max_cosines, seed_cosines)

    for _ in range(_MAX_ITERATIONS if n else 0):
        centroids = points.united(labels).total
        labels = np.unique(labels, return_inverse=True)[1]
        products = points.total @ centroids.T
        squared_norms = (centroids**2).sum(axis=1)
        assigned_products = products[np.arange(n), labels]
        loo_squared_norms = (
            squared_norms[labels] - 2 * assigned_products + points.squares
        ).clip(0.5)
        scores = products / np.sqrt(squared_norms.clip(0.5))
        scores[np.arange(n), labels] = (assigned_products - points.squares) / np.sqrt(
            loo_squared_norms
        )
        if (scores.argmax(axis=1) != labels).mean() <= _CONVERGENCE_TOLERANCE:
            break
        labels = np.where(rng.random(n) < 0.5, scores.argmax(axis=1), labels)
    return points.united(labels)
