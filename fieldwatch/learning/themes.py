"""Theme discovery by clustering documents on all versions of their titles and bodies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.addresses import strip_urls
from fieldwatch.functions.text import words
from fieldwatch.learning.clustering import TEXTS_PER_PARTITION, cluster
from fieldwatch.operators.documents import rows_with_source_id
from fieldwatch.operators.ranking import collect_in_rank_order, top_k_per_group
from fieldwatch.operators.words import (
    collect_hash_buckets,
    explode_distinct,
    title_and_body,
    distinct_versions,
)
from fieldwatch.sources.scratch import broadcast_if_small, frees_scratch, scratch_table

_MICRO_CLUSTERS_PER_THEME = 3


@frees_scratch
def discover(
    documents: DataFrame,
    n_themes: int = 20,
    n_words: int = 10,
    part_texts: int = TEXTS_PER_PARTITION,
) -> DataFrame:
    """Assign each document a `theme`, along with the `theme_words` that describe it.

    The last theme ID is reserved for documents that share no informative word with any other.
    """
    texts = get_distinct_texts(rows_with_source_id(documents))
    features = scratch_table(hash_word_features(texts).withColumn("group", F.lit(0)))
    n_clusters = n_themes - 1
    _, assignments = cluster(
        features,
        _MICRO_CLUSTERS_PER_THEME * n_clusters,
        lambda clusters: clusters.merged_to(n_clusters),
        part_texts,
    )
    members = assignments.select(
        "doc_id", F.coalesce("cluster", F.lit(n_clusters)).alias("theme")
    )
    descriptions = describe(texts, members, features.n_rows, n_words).drop("n_docs")
    # Safe to broadcast: there are at most `n_themes` descriptions.
    return members.join(F.broadcast(descriptions), "theme").select(
        "doc_id", *descriptions.columns
    )


def get_distinct_texts(documents: DataFrame) -> DataFrame:
    """Return the distinct versions of each document's `text`, with URLs removed."""
    text = strip_urls(title_and_body()).alias("text")
    return distinct_versions(
        documents.select("doc_id", "title", "body_text"), ["doc_id"]
    ).select("doc_id", "is_revised", text)


def hash_word_features(texts: DataFrame) -> DataFrame:
    return collect_hash_buckets(texts, ["doc_id"], words("text"))


def describe(
    texts: DataFrame, members: DataFrame, n_total_docs: int, k: int
) -> DataFrame:
    """Return each `theme` in `members` with its `n_docs` and its `k` most distinctive words.

    A word's score is its document count within the theme, times the log of its lift: its document
    frequency in the theme relative to that across all `n_total_docs` documents.
    """
    theme_sizes = broadcast_if_small(
        members.groupBy("theme").agg(F.count("*").alias("n_docs"))
    )
    corpus_frequency = F.sum("count").over(Window.partitionBy("word")) / n_total_docs
    score = F.col("count") * F.log(F.col("count") / F.col("n_docs") / F.col("overall"))
    word_scores = (
        explode_distinct(
            texts.join(members, "doc_id"), ["theme", "doc_id"], words("text"), "word"
        )
        .groupBy("theme", "word")
        .count()
        .withColumn("overall", corpus_frequency)
        .join(theme_sizes, "theme")
        .select("theme", "word", score.alias("merit"))
    )
    top_words = (
        top_k_per_group(word_scores, ["theme"], [F.desc("merit"), "word"], k)
        .groupBy("theme")
        .agg(collect_in_rank_order("word").alias("theme_words"))
    )
    descriptions = theme_sizes.join(top_words, "theme", "left")
    return descriptions.withColumn("theme_words", F.coalesce("theme_words", F.array()))
