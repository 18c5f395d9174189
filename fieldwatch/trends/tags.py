"""Monthly rankings of paper categories and repository tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.text import distinct_labels
from fieldwatch.functions.times import month_start
from fieldwatch.operators.documents import rows_with_timestamp
from fieldwatch.operators.ranking import top_k_per_group
from fieldwatch.sources.scratch import broadcast_if_small, materialize

_RANKING_KEYS = ["source", "month_start"]


def rank_monthly_tags(documents: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` tags per source and month, with their previous month's rank and count.

    The previous rank may fall outside the top `k`. To avoid sorting all tags in a single task, it
    is computed by counting the tags that outranked each top tag in the previous month.
    """
    month = month_start("published_at").alias("month_start")
    counts = materialize(
        rows_with_timestamp(documents)
        .select(
            "source", month, "doc_id", F.explode(distinct_labels("tags")).alias("tag")
        )
        .groupBy(*_RANKING_KEYS, "tag")
        .agg(F.count_distinct("doc_id").alias("n_docs"))
    )
    previous_counts = counts.withColumn("month_start", F.add_months("month_start", 1))
    top_tags = materialize(
        top_k_per_group(counts, _RANKING_KEYS, [F.desc("n_docs"), "tag"], k)
        .join(
            previous_counts.withColumnRenamed("n_docs", "previous_n_docs"),
            [*_RANKING_KEYS, "tag"],
            "left",
        )
        .fillna({"previous_n_docs": 0})
    )
    comparison_tags = previous_counts.withColumnsRenamed(
        {"tag": "rival", "n_docs": "rival_docs"}
    )
    previous_count = F.col("previous_n_docs")
    comparison_count = F.col("rival_docs")
    ranked_higher = (comparison_count > previous_count) | (
        (comparison_count == previous_count) & (F.col("rival") < F.col("tag"))
    )
    previous_ranks = (
        comparison_tags.join(
            broadcast_if_small(top_tags.filter(previous_count > 0)), _RANKING_KEYS
        )
        .groupBy(*_RANKING_KEYS, "tag")
        .agg((F.count_if(ranked_higher) + 1).cast("int").alias("previous_place"))
    )
    return top_tags.join(previous_ranks, [*_RANKING_KEYS, "tag"], "left").select(
        *_RANKING_KEYS, "place", "tag", "n_docs", "previous_place", "previous_n_docs"
    )
