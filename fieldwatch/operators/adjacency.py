"""Bucketed adjacency lists, written once and reused by iterative graph algorithms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.operators.lookups import skew_join
from fieldwatch.sources.scratch import (
    ScratchTable,
    write_bucketed_table,
    scratch_table,
    sized_table,
)

EDGES_PER_PARTITION = 1000


@dataclass(frozen=True)
class LinkLists:
    """Adjacency lists stored in sorted buckets, so iterations do not shuffle them.

    The lists of high-degree nodes (`hubs`) are salted into several parts across buckets.
    """

    parts: DataFrame
    hubs: ScratchTable

    @classmethod
    def of(
        cls, edges: DataFrame, edges_per_part: int = EDGES_PER_PARTITION
    ) -> "LinkLists":
        """Store (`node`, `target`, `share`) edges in parts of about `edges_per_part` edges."""
        staged_edges = scratch_table(edges)
        n_parts = F.ceil(F.count("*") / edges_per_part).cast("int").alias("n_parts")
        hubs = sized_table(
            staged_edges.rows.groupBy("node").agg(n_parts).filter("n_parts > 1")
        )
        salt = F.pmod(F.hash("target"), F.coalesce("n_parts", F.lit(1))).alias("part")
        adjacency_lists = (
            skew_join(staged_edges.rows, hubs, "node", spread_by="target")
            .groupBy("node", salt)
            .agg(F.collect_list(F.struct("target", "share")).alias("links"))
        )
        parts = write_bucketed_table(adjacency_lists, ["node", "part"])
        staged_edges.drop()
        return cls(parts, hubs)

    def send(self, amounts: DataFrame) -> DataFrame:
        """Send `amount * share` along each edge, given one (`node`, `amount`) row per sender."""
        senders = amounts.withColumn("n_parts", F.lit(1))
        if self.hubs.n_rows:
            hubs = (
                F.broadcast(self.hubs.rows) if self.hubs.is_small() else self.hubs.rows
            )
            senders = amounts.join(hubs, "node", "left")
        salt = F.explode(F.sequence(F.lit(0), F.coalesce("n_parts", F.lit(1)) - 1))
        salted_senders = senders.withColumn("part", salt)
        return _incoming_amounts(
            self.parts.hint("merge").join(salted_senders, ["node", "part"])
        )

    def send_few(self, amounts: DataFrame) -> DataFrame:
        """Like `send`, but without a shuffle. `amounts` must be known to fit in a broadcast."""
        return _incoming_amounts(self.parts.join(F.broadcast(amounts), "node"))


def _incoming_amounts(joined: DataFrame) -> DataFrame:
    edges = joined.select("amount", F.inline("links"))
    return edges.select("target", F.col("amount") * F.col("share")).toDF(
        "node", "amount"
    )
