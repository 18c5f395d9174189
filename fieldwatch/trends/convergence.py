"""Topic co-occurrence over time, an early indicator of new subfields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.times import quarter_start
from fieldwatch.operators.documents import rows_with_timestamp
from fieldwatch.operators.topics import matched_topics
from fieldwatch.sources.scratch import materialize
from fieldwatch.vocabulary import Vocabulary


def compute_topic_cooccurrence(
    documents: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compute the co-occurrence count and lift of each topic pair per quarter of first publication.

    A lift of 1 means the topics are independent. Documents are pre-aggregated by topic set, so
    pairs are generated once per set and their number is bounded by the vocabulary.
    """
    n_docs = F.sum("n_docs")
    topic_sets = materialize(
        rows_with_timestamp(documents)
        .select(
            "doc_id",
            "published_at",
            F.explode_outer(matched_topics(vocabulary)).alias("topic"),
        )
        .groupBy("doc_id")
        .agg(
            quarter_start(F.min("published_at")).alias("quarter_start"),
            F.sort_array(F.collect_set("topic")).alias("topics"),
        )
        .groupBy("quarter_start", "topics")
        .agg(F.count("*").alias("n_docs"))
    )
    exploded_topics = topic_sets.withColumn("topic_a", F.explode("topics"))
    quarter_totals = topic_sets.groupBy("quarter_start").agg(n_docs.alias("n_all"))
    topic_counts = exploded_topics.groupBy("quarter_start", "topic_a").agg(
        n_docs.alias("n_a")
    )
    pair_counts = (
        exploded_topics.withColumn("topic_b", F.explode("topics"))
        .filter(F.col("topic_a") < F.col("topic_b"))
        .groupBy("quarter_start", "topic_a", "topic_b")
        .agg(n_docs.alias("n_both"))
    )
    lift = (F.col("n_both") / F.col("n_a")) / (F.col("n_b") / F.col("n_all"))
    return (
        pair_counts.join(topic_counts, ["quarter_start", "topic_a"])
        .join(
            topic_counts.toDF("quarter_start", "topic_b", "n_b"),
            ["quarter_start", "topic_b"],
        )
        .join(quarter_totals, "quarter_start")
        .select(*pair_counts.columns, "n_a", "n_b", lift.alias("lift"))
    )
