"""Many-to-one lookup joins that handle skewed join keys by broadcasting or salting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.session import get_shuffle_partitions
from fieldwatch.sources.scratch import ScratchTable, materialize, sized_table

ROWS_PER_SALT = 200_000
MAX_HOT_KEYS = 100_000


def skew_join(
    rows: DataFrame,
    table: DataFrame | ScratchTable,
    key: str,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `rows` on `key` to the lookup `table`, which has one row per key.

    A small table is broadcast. Otherwise `rows` is salted by `spread_by` and each lookup row is
    replicated once per salt in use: once for a rare key, and once per task for a hot key. Salting
    computes `rows` twice, so prefer `skew_join_with_counts` when that is expensive.
    """
    lookup = table if isinstance(table, ScratchTable) else sized_table(table)
    if lookup.is_small():
        return rows.join(F.broadcast(lookup.rows), key, how)
    salt = F.pmod(
        F.xxhash64(spread_by), F.lit(get_shuffle_partitions(rows.sparkSession))
    )
    salted_df = rows.withColumn("_salt", salt)
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup.rows, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def skew_join_with_counts(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Run an inner `skew_join` that computes `rows` once, finding hot keys from `table.n_uses`.

    `n_uses` only needs to approximate the row count per key. The hashes of the `MAX_HOT_KEYS`
    hottest keys are broadcast, and only their rows are salted.
    """
    lookup = sized_table(table, most_uses=F.max("n_uses"))
    lookup_df = lookup.rows.drop("n_uses")
    if lookup.is_small():
        return rows.join(F.broadcast(lookup_df), key)
    if (lookup.metrics["most_uses"] or 0) <= ROWS_PER_SALT:
        return rows.join(lookup_df, key)
    n_salts = F.least(
        F.max("n_uses") / ROWS_PER_SALT,
        F.lit(get_shuffle_partitions(rows.sparkSession)),
    )
    hot_keys_df = materialize(
        lookup.rows.filter(F.col("n_uses") > ROWS_PER_SALT)
        .groupBy(F.xxhash64(key).alias("_hash"))
        .agg(F.ceil(n_salts).alias("_n_salts"))
        .orderBy(F.desc("_n_salts"))
        .limit(MAX_HOT_KEYS)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_hash", F.xxhash64(key))
        return hashed_df.join(F.broadcast(hot_keys_df), "_hash", "left").fillna(
            {"_n_salts": 1}
        )

    salted_df = with_salt_count(rows).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), "_n_salts")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_n_salts") - 1))
    replicated_df = with_salt_count(lookup_df).select(
        *lookup_df.columns, all_salts.alias("_salt")
    )
    return (
        salted_df.select(*rows.columns, "_salt")
        .join(replicated_df, [key, "_salt"])
        .drop("_salt")
    )
