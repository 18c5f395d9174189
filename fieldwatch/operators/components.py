"""Connected components of a graph of any size and shape."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.sources.scratch import ScratchTable, scratch_table

# Arrow batches that a task processes at a time: one million edges at the default batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` in the `(a, b)` edges with a `component`, identified by one of its nodes.

    In each pass, tasks contract their local edges into star graphs, and each node picks one of its
    star centres. Only edges between centres carry over to the next pass, so the graph shrinks
    quickly even for long chains. A high-degree node produces one row per chunk rather than one per
    neighbour. Iteration stops once the remaining edges fit in a single chunk.
    """
    assignments = []
    while (stars := _local_star_edges(edges)).metrics["n_chunks"] > 1:
        min_hash_centre = F.min_by("centre", F.struct(F.xxhash64("centre"), "centre"))
        assignments.append(
            stars.rows.groupBy("node").agg(min_hash_centre.alias("component"))
        )
        edges = (
            stars.rows.join(assignments[-1], "node")
            .select(F.col("centre").alias("a"), F.col("component").alias("b"))
            .filter(F.col("a") != F.col("b"))
            .distinct()
        )

    labels = stars.rows.select("node", F.col("centre").alias("component"))
    for assignment in reversed(assignments):
        final_component = F.coalesce("final", "component").alias("component")
        label_mapping = labels.toDF("component", "final")
        labels = assignment.join(label_mapping, "component", "left").select(
            "node", final_component
        )
    return labels


def _local_star_edges(edges: DataFrame) -> ScratchTable:
    """Map each `node` to a `centre`: the lowest-hash node reachable within its chunk of edges."""

    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_batches in batched(batches, _BATCHES_PER_CHUNK):
            chunk = pa.Table.from_batches(chunk_batches)
            endpoints = [
                chunk.select([end, f"{end}_hash"]).rename_columns(["n", "h"])
                for end in "ab"
            ]
            all_endpoints = pa.concat_tables(endpoints, promote_options="default")
            distinct_nodes = all_endpoints.group_by(
                ["h", "n"], use_threads=False
            ).aggregate([])
            nodes = distinct_nodes.sort_by([("h", "ascending"), ("n", "ascending")])[
                "n"
            ]
            a, b = (pc.index_in(chunk[end], nodes).to_numpy() for end in "ab")
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            stars = {
                "node": nodes,
                "centre": nodes.take(root),
                "opens": np.arange(len(root)) == 0,
            }
            yield from pa.table(stars).to_batches()

    hashed_edges = edges.withColumns(
        {"a_hash": F.xxhash64("a"), "b_hash": F.xxhash64("b")}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    stars = hashed_edges.mapInArrow(
        to_stars, f"node {node_type}, centre {node_type}, opens boolean"
    )
    return scratch_table(stars, n_chunks=F.count_if("opens"))
