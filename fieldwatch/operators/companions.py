"""Exact co-membership counts without enumerating the member pairs of large groups.

Examples are authors who share papers and tags that share documents. Small groups are expanded into
pairs, giving at most `SMALL_GROUP_SIZE` rows per membership. Members of exactly the same large
groups are interchangeable and form a cohort. Cohort IDs are split into blocks, and a large group is
stored as one bitmap per block it spans. Each cohort is therefore joined to blocks rather than to
other cohorts: the union of its groups' bitmaps gives its neighbours, and their sum gives the shared
group counts. The unions are sparse when groups barely overlap, so only nonzero bytes are stored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.operators.ranking import top_k_per_group
from fieldwatch.session import register_pickle_by_value, get_shuffle_partitions
from fieldwatch.sources.scratch import materialize, scratch_table, ensure_min_partitions

SMALL_GROUP_SIZE = 32
BLOCK_SIZE = 2048

_TILE_SCHEMA = "block long, cohorts array<long>, starts array<long>, octets binary"

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class CoMemberships:
    """Compact co-membership graph. `n_small` and `n_large` count shared small and large groups.

    `memberships`: `(group, member, size)`, the input with the size of each group.
    `small`: the `memberships` of small groups with more than one member.
    `cohorts`: `(member, cohort)` for the members of large groups.
    `attendance`: `(group, cohort)`, mapping each large group to its cohorts.
    """

    memberships: DataFrame
    small: DataFrame
    cohorts: DataFrame
    attendance: DataFrame
    has_large: bool

    @cached_property
    def pairs(self) -> DataFrame:
        """`(member, other, n_small, n_large)` for pairs sharing a small group, in both orders."""
        pairs = _small_group_pairs(self.small)
        if not self.has_large:
            return pairs.withColumn("n_large", F.lit(0))
        pairs = materialize(pairs)
        group_counts = self.attendance.groupBy("cohort").count()
        member_stats = self.cohorts.join(group_counts, "cohort").select(
            "member", F.struct("count", "cohort")
        )
        # Expand only the side with fewer groups, so a hub's groups are not repeated per neighbour.
        ordered_cohorts = [
            fn("own", "others")["cohort"] for fn in (F.least, F.greatest)
        ]
        large_counts = (
            pairs.join(member_stats.toDF("member", "own"), "member")
            .join(member_stats.toDF("other", "others"), "other")
            .withColumns(dict(zip(["cohort", "busier"], ordered_cohorts)))
            .join(self.attendance, "cohort")
            .join(
                self.attendance.toDF("group", "busier"),
                ["group", "busier"],
                "left_semi",
            )
            .groupBy("member", "other")
            .agg(F.count("*").cast("int").alias("n_large"))
        )
        return pairs.join(large_counts, ["member", "other"], "left").fillna(
            {"n_large": 0}
        )

    def sharing(self, min_shared: int) -> DataFrame:
        """Return `(member, other, n_shared)` where `member < other` and `n_shared >= min_shared`."""
        matching_offsets = F.transform(
            "counts", lambda n, i: F.when(n >= min_shared, i)
        )
        cohort_neighbours = (
            self._tallies.select(
                "*", F.explode(F.array_compact(matching_offsets)).alias("place")
            )
            .select(
                "cohort",
                F.col("block") * BLOCK_SIZE + F.col("place"),
                F.get("counts", "place"),
            )
            .toDF("cohort", "other_cohort", "n_shared")
            .join(self.cohorts.toDF("other", "other_cohort"), "other_cohort")
        )
        return (
            self._with_small_groups(cohort_neighbours)
            .filter(
                (F.col("member") < F.col("other")) & (F.col("n_shared") >= min_shared)
            )
            .groupBy("member", "other")
            .agg(F.max("n_shared").alias("n_shared"))
        )

    def leading_partners(self, ranks: DataFrame) -> DataFrame:
        """Return candidate `(member, other, n_shared)` rows including each member's best neighbour.

        This holds for any score that increases with `n_shared` and decreases with the neighbour's
        `rank` in `(member, rank)`: among neighbours sharing equally many large groups, only the one
        with the smallest rank can be best. A pair may be duplicated with an underestimated count.
        """
        ranked = self.cohorts.join(ranks, "member")
        # Keep two members per cohort, since the first needs the second as its candidate.
        top_members = top_k_per_group(ranked, ["cohort"], ["rank", "member"], 2)
        entry = F.struct("rank", F.col("member").alias("other"), "cohort")
        block_candidates = top_members.filter("place = 1").groupBy(
            _block_index(F.col("cohort")).alias("block")
        )
        block_candidates = block_candidates.agg(
            F.sort_array(F.collect_list(entry)).alias("roster")
        )

        def get_shared_count(candidate: Column) -> Column:
            count = F.get("counts", _block_offset(candidate["cohort"]))
            return F.when(candidate["cohort"] != F.col("cohort"), count).otherwise(0)

        first_match = F.element_at(
            "roster", F.array_position("met", F.col("n_shared")).cast("int")
        )
        cross_cohort = (
            self._tallies.join(block_candidates, "block")
            .withColumn("met", F.transform("roster", get_shared_count))
            .withColumn(
                "n_shared", F.explode(F.array_remove(F.array_distinct("met"), 0))
            )
            .groupBy("cohort", "n_shared")
            .agg(F.min(first_match)["other"].alias("other"))
        )
        group_counts = self.attendance.groupBy("cohort").count()
        within_cohort = top_members.join(group_counts, "cohort").select(
            "cohort", "count", "member"
        )
        return self._with_small_groups(cross_cohort.union(within_cohort))

    def sum_over_met(self, values: DataFrame) -> DataFrame:
        """Sum `(cohort, value)` rows over each `cohort` and its neighbours into a `total`."""
        entries = F.collect_list(
            F.struct(_block_offset(F.col("cohort")).alias("place"), "value")
        )
        vectors = (
            values.groupBy("cohort")
            .agg(F.sum("value").cast("double").alias("value"))
            .groupBy(_block_index(F.col("cohort")).alias("block"))
            .agg(entries.alias("entries"))
        )
        # Broadcasting the tiles would run every multiplication in the one task holding the vectors.
        tiles = self._tiles.join(vectors.hint("shuffle_hash"), "block")
        partial_sums = tiles.mapInArrow(_multiply_tiles, "cohort long, total double")
        return partial_sums.groupBy("cohort").agg(F.sum("total").alias("total"))

    def _with_small_groups(self, cohort_neighbours: DataFrame) -> DataFrame:
        large_pairs = cohort_neighbours.join(self.cohorts, "cohort")
        small_pairs = self.pairs.select(
            "member", "other", F.col("n_small") + F.col("n_large")
        )
        all_pairs = large_pairs.select("member", "other", "n_shared").union(small_pairs)
        return all_pairs.filter("member != other")

    def _meetings(self) -> DataFrame:
        """Return `(cohort, block, bits)` for every bitmap of each cohort's groups."""
        offset = _block_offset(F.col("cohort"))
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), offset % 64)
        word_index = F.shiftright(offset, 6)
        words = [
            F.when(word_index == i, bit_mask).otherwise(0)
            for i in range(BLOCK_SIZE // 64)
        ]
        bitmaps = self.attendance.groupBy(
            "group", _block_index(F.col("cohort")).alias("block")
        )
        bitmaps = bitmaps.agg(F.array(*map(F.bit_or, words)).alias("bits"))
        group_cohorts = (
            ensure_min_partitions(self.attendance)
            if self.has_large
            else self.attendance
        )
        return group_cohorts.join(self._kept(bitmaps), "group").drop("group")

    @cached_property
    def _tallies(self) -> DataFrame:
        """`(cohort, block, counts)`: number of large groups shared with each cohort in a block."""
        by_block = self._meetings().groupBy("cohort", "block")
        shared_counts = by_block.applyInArrow(
            _count_shared_groups, "cohort long, block long, counts array<int>"
        )
        return self._kept(shared_counts)

    @cached_property
    def _tiles(self) -> DataFrame:
        """Sparse adjacency tiles per `block`. `starts` holds each cohort's offset into `octets`."""
        bitmap_union = F.array(
            *[F.bit_or(F.get("bits", i)) for i in range(BLOCK_SIZE // 64)]
        ).alias("bits")
        neighbour_bitmaps = (
            self._meetings().groupBy("cohort", "block").agg(bitmap_union)
        )
        by_block = neighbour_bitmaps.repartition(
            get_shuffle_partitions(neighbour_bitmaps.sparkSession), "block"
        )
        tiles = by_block.sortWithinPartitions("block", "cohort").mapInArrow(
            _pack_tiles, _TILE_SCHEMA
        )
        return self._kept(tiles)

    def _kept(self, large_group_df: DataFrame) -> DataFrame:
        return _materialize_if_nonempty(self.has_large, large_group_df)


def companions(
    memberships: DataFrame, small_group: int = SMALL_GROUP_SIZE
) -> CoMemberships:
    """Build `CoMemberships` from distinct `(group, member)` rows."""
    is_large = F.col("size") > small_group
    group_sizes = materialize(
        memberships.groupBy("group").agg(F.count("*").alias("size"))
    )
    with_sizes = scratch_table(
        memberships.join(group_sizes, "group"), n_large=F.count_if(is_large)
    )
    large = with_sizes.rows.filter(is_large)
    has_large = with_sizes.metrics["n_large"] > 0

    # Compute a 128-bit fingerprint of each member's groups. XOR avoids sorting or collecting them.
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(n), "group")).alias(f"half{n}") for n in range(2)
    ]
    largest_group = F.max(F.struct("size", "group")).alias("largest")
    signatures = large.groupBy("member").agg(largest_group, *hash_halves)
    # Assign cohort IDs in order of largest group, so each group's cohorts span few blocks.
    signature_cols = signatures.columns[1:]
    cohort_ids = signatures.select(*signature_cols).distinct().orderBy(*signature_cols)
    cohort_ids = _materialize_if_nonempty(
        has_large, cohort_ids.withColumn("cohort", F.monotonically_increasing_id())
    )
    cohorts = _materialize_if_nonempty(
        has_large,
        signatures.join(cohort_ids, signature_cols).select("member", "cohort"),
    )
    group_cohorts = large.join(cohorts, "member").select("group", "cohort").distinct()
    small = with_sizes.rows.filter(F.col("size").between(2, small_group))
    return CoMemberships(
        with_sizes.rows,
        small,
        cohorts,
        _materialize_if_nonempty(has_large, group_cohorts),
        has_large,
    )


def _materialize_if_nonempty(has_rows: bool, df: DataFrame) -> DataFrame:
    """Materialize `df`, or return `limit(0)` if it is known to be empty so Spark prunes its joins."""
    return materialize(df) if has_rows else df.limit(0)


def _block_index(cohort: Column) -> Column:
    return F.shiftright(cohort, BLOCK_SIZE.bit_length() - 1)


def _block_offset(cohort: Column) -> Column:
    return (cohort % BLOCK_SIZE).cast("int")


def _small_group_pairs(memberships: DataFrame) -> DataFrame:
    return (
        memberships.groupBy("group")
        .agg(F.collect_list("member").alias("members"))
        .withColumn("member", F.explode("members"))
        .withColumn("other", F.explode("members"))
        .filter(F.col("member") != F.col("other"))
        .groupBy("member", "other")
        .agg(F.count("*").alias("n_small"))
    )


def _unpack_bitmaps(bitmaps: pa.ListArray) -> np.ndarray:
    words = bitmaps.flatten().to_numpy().astype("<i8")
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(
        -1, BLOCK_SIZE
    )


def _count_shared_groups(
    key: tuple[pa.Scalar, ...], rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = sum(
        _unpack_bitmaps(batch["bits"]).sum(axis=0, dtype=np.int32) for batch in rows
    )
    yield pa.record_batch({"cohort": [key[0]], "block": [key[1]], "counts": [counts]})


def _pack_tiles(stripes: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each nonzero byte of a bitmap as two bytes: its offset and its value."""
    for batch in stripes:
        blocks = np.unique(
            batch["block"].to_numpy(), return_index=True, return_counts=True
        )
        for block, first_row, n_cohorts in zip(*blocks):
            tile = batch.slice(first_row, n_cohorts)
            words = tile["bits"].flatten().to_numpy().astype("<i8")
            bitmaps = words.view(np.uint8).reshape(n_cohorts, -1)
            row_indices, byte_offsets = np.nonzero(bitmaps)
            octets = (
                (byte_offsets << 8 | bitmaps[row_indices, byte_offsets])
                .astype("<u2")
                .tobytes()
            )
            starts = np.searchsorted(row_indices, np.arange(n_cohorts))
            list_cols = {"cohorts": [tile["cohort"].to_numpy()], "starts": [starts]}
            yield pa.record_batch({"block": [block], **list_cols, "octets": [octets]})


def _multiply_tiles(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Multiply each tile by its block's vector, using a lookup table of sums per offset and byte."""
    byte_bits = np.arange(256) >> np.arange(8)[:, None] & 1
    for batch in tiles:
        for tile in batch.to_struct_array():
            offsets, values = tile["entries"].values.flatten()
            vector = np.bincount(offsets.to_numpy(), values.to_numpy(), BLOCK_SIZE)
            byte_sums = (vector.reshape(-1, 8) @ byte_bits).take(
                np.frombuffer(tile["octets"].as_py(), "<u2")
            )
            totals = np.add.reduceat(byte_sums, tile["starts"].values.to_numpy())
            yield pa.record_batch({"cohort": tile["cohorts"].values, "total": totals})
