"""Extract the distinct words or other tokens across all text versions of each document.

Deduplicating exploded tokens would shuffle many times the size of the input text. Most documents
have a single distinct text, so their tokens are deduplicated within the row. Only the tokens of
revised documents are shuffled, and they are never collected into one row, so a document may have
any number of versions.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.text import join_with_spaces
from fieldwatch.functions.values import ColumnOrName
from fieldwatch.sources.scratch import materialize, scratch_table, ensure_min_partitions

N_HASH_BUCKETS = 2**20


def title_and_body() -> Column:
    return join_with_spaces("title", "body_text")


def is_revised(*columns: ColumnOrName) -> Column:
    """Return an aggregate that is true if the rows of a group differ in any of the columns."""
    row_hash = F.xxhash64(F.to_json(F.struct(*columns)))
    return (F.min(row_hash) != F.max(row_hash)).alias("is_revised")


def distinct_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows and set `is_revised` on those whose key has more than one distinct row."""
    revised_keys = scratch_table(
        df.groupBy(*keys).agg(is_revised(*df.columns)).filter("is_revised")
    )
    flagged_df = (
        df.distinct()
        .join(revised_keys.rows, list(keys), "left")
        .fillna({"is_revised": False})
    )
    materialized_df = materialize(flagged_df)
    revised_keys.drop()
    return ensure_min_partitions(materialized_df)


def explode_distinct(
    versions_df: DataFrame, keys: Sequence[str], tokens: Column, alias: str
) -> DataFrame:
    """Explode `tokens` in the output of `distinct_versions` to one row per key and distinct token."""
    token = F.explode(F.array_distinct(tokens)).alias(alias)
    revised_df = versions_df.filter("is_revised").select(*keys, token).distinct()
    return (
        versions_df.filter(~F.col("is_revised"))
        .select(*keys, token)
        .unionByName(revised_df)
    )


def hash_to_buckets(tokens: ColumnOrName) -> Column:
    """Hash each token to a bucket index below `N_HASH_BUCKETS`."""
    return F.transform(
        tokens, lambda token: F.hash(token).bitwiseAND(N_HASH_BUCKETS - 1)
    )


def collect_hash_buckets(
    versions_df: DataFrame, keys: Sequence[str], tokens: ColumnOrName
) -> DataFrame:
    """Collect each key's distinct hash buckets from `distinct_versions` into a bounded `slots` array."""
    hashed_df = versions_df.select(
        *keys, "is_revised", F.array_distinct(hash_to_buckets(tokens)).alias("slots")
    )
    revised_df = (
        hashed_df.filter("is_revised")
        .select(*keys, F.explode_outer("slots").alias("slot"))
        .groupBy(*keys)
        .agg(F.collect_set("slot"))
    )
    return hashed_df.filter(~F.col("is_revised")).drop("is_revised").union(revised_df)


def count_hash_buckets(df: DataFrame) -> np.ndarray:
    """Count the occurrences of each of the `N_HASH_BUCKETS` buckets in the `slots` column."""
    totals = (
        df.select(F.explode("slots").alias("slot")).groupBy("slot").count().toArrow()
    )
    counts = np.zeros(N_HASH_BUCKETS, np.float32)
    counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    return counts
