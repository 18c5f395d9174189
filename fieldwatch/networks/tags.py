"""Tag co-occurrence and frequent itemset mining."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.text import distinct_labels
from fieldwatch.operators.companions import companions
from fieldwatch.operators.documents import rows_with_source_id, raw_rows_with_id
from fieldwatch.session import get_shuffle_partitions
from fieldwatch.sources.scratch import (
    broadcast_if_small,
    frees_scratch,
    materialize,
    scratch_table,
)

MIN_SHARED = 3


def repo_tags(raw_repos: DataFrame) -> DataFrame:
    """Return distinct `(id, tag)` rows for every tag a repository has ever had."""
    tag = F.explode(distinct_labels("topics")).alias("tag")
    return raw_rows_with_id(raw_repos).select("id", tag).distinct()


@frees_scratch
def cooccurrence(documents: DataFrame, min_docs: int = MIN_SHARED) -> DataFrame:
    """Return tag pairs that co-occur in at least `min_docs` documents of a source, with their lift.

    A lift of 1 means the tags are independent. Tags too rare to qualify are filtered out first.
    """
    doc_tags = materialize(
        rows_with_source_id(documents)
        .select("source", "doc_id", F.explode(distinct_labels("tags")).alias("tag"))
        .distinct()
    )
    source_totals = broadcast_if_small(
        doc_tags.groupBy("source").agg(F.count_distinct("doc_id").alias("n_tagged"))
    )
    tag_counts = materialize(
        doc_tags.groupBy("source", "tag").count().filter(F.col("count") >= min_docs)
    )
    memberships = doc_tags.join(tag_counts, ["source", "tag"]).select(
        F.struct("source", "doc_id").alias("group"),
        F.struct("source", "tag", "count").alias("member"),
    )
    pairs = (
        companions(memberships)
        .sharing(min_docs)
        .select(
            "member.source",
            F.col("member.tag").alias("tag_a"),
            F.col("other.tag").alias("tag_b"),
            F.col("n_shared").alias("n_both"),
            F.col("member.count").alias("n_a"),
            F.col("other.count").alias("n_b"),
        )
    )
    observed = F.col("n_both").cast("double") * F.col("n_tagged")
    lift = observed / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.join(source_totals, "source").select(
        *pairs.columns, lift.alias("lift")
    )


@frees_scratch
def frequent_sets(
    raw_repos: DataFrame, one_in: int = 200, min_repos: int = MIN_SHARED
) -> DataFrame:
    """Return all frequent itemsets of two or more tags.

    An itemset must occur in at least `1 / one_in` of tagged repositories and in at least
    `min_repos` of them. Only individually frequent tags are collected into baskets; there are at
    most `one_in` times the average number of tags per repository of these.
    """
    tags = materialize(repo_tags(raw_repos))
    n_tagged = tags.select("id").distinct().count()
    min_count = max(min_repos, math.ceil(n_tagged / one_in))
    frequent_tags = materialize(
        tags.groupBy("tag").count().filter(F.col("count") >= min_count)
    )
    baskets = scratch_table(
        tags.join(frequent_tags, "tag", "left_semi")
        .groupBy("id")
        .agg(F.collect_list("tag").alias("items"))
        .filter(F.size("items") >= 2)
    )
    # Subtract 0.5 so floating-point error cannot round the minimum count up by one.
    min_support = (min_count - 0.5) / max(baskets.n_rows, min_count)
    n_partitions = get_shuffle_partitions(raw_repos.sparkSession)
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=n_partitions)
        .fit(baskets.rows)
        .freqItemsets
    )
    return itemsets.filter(
        (F.size("items") >= 2) & (F.col("freq") >= min_count)
    ).select(
        F.sort_array("items").alias("tags"),
        F.col("freq").alias("n_repos"),
        (F.col("freq") / n_tagged).alias("support"),
    )
