"""Detection of emerging and frequent bigrams, without a predefined keyword list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.text import word_bigrams
from fieldwatch.functions.times import add_days, quarter_start
from fieldwatch.operators.documents import TEXT_COLUMNS, rows_with_timestamp
from fieldwatch.operators.ranking import max_timestamp_literal, top_k
from fieldwatch.operators.words import explode_distinct, distinct_versions
from fieldwatch.sources.scratch import materialize

MIN_RECENT_DOCS = 2
# Smoothing term added to the earlier document count, so two chance mentions cannot rank first.
SCORE_DAMPING = 10

MIN_WORD_LENGTH = 3
MIN_OCCURRENCES = 3
MIN_SHARE = 0.001
# A sketch of this size overcounts by at most 0.022% of all occurrences, and never undercounts.
_MAX_TRACKED_TERMS = 10_000
_SKETCH_MERGE_PARTITIONS = 256


def extract_bigrams() -> Column:
    return F.concat(word_bigrams("title"), word_bigrams("body_text"))


def emerging(documents: DataFrame, recent_days: int = 28, k: int = 100) -> DataFrame:
    """Return the top `k` phrases by the smoothed ratio of recent to earlier document counts."""
    as_of = max_timestamp_literal(documents)
    published_at = F.col("published_at")
    is_recent = (published_at > add_days(as_of, -recent_days)).alias("is_recent")
    published_docs = (
        rows_with_timestamp(documents)
        .filter(published_at <= as_of)
        .select("doc_id", is_recent, *TEXT_COLUMNS)
    )
    texts = distinct_versions(published_docs, ["doc_id", "is_recent"])

    def count_documents_per_phrase(
        period_filter: Column, count_column: str
    ) -> DataFrame:
        doc_phrases = explode_distinct(
            texts.filter(period_filter), ["doc_id"], extract_bigrams(), "phrase"
        )
        return doc_phrases.groupBy("phrase").agg(F.count("*").alias(count_column))

    recent_counts = count_documents_per_phrase(F.col("is_recent"), "n_recent")
    candidates = materialize(recent_counts.filter(F.col("n_recent") >= MIN_RECENT_DOCS))
    earlier_counts = count_documents_per_phrase(~F.col("is_recent"), "n_earlier")
    # When the candidate set is small, Spark pushes this semi join below the aggregation.
    earlier_counts = earlier_counts.join(candidates, "phrase", "left_semi")
    scored = (
        candidates.join(earlier_counts, "phrase", "left")
        .fillna(0)
        .withColumn("score", F.col("n_recent") / (F.col("n_earlier") + SCORE_DAMPING))
    )
    return top_k(scored, [F.desc("score"), "phrase"], k)


def estimate_frequent_terms(documents: DataFrame) -> DataFrame:
    """Estimate the terms that make up at least `MIN_SHARE` of occurrences per source and quarter.

    Each task aggregates into fixed-size frequent-items sketches, so individual terms are never
    shuffled. A quarter's sketches are merged in two stages, as they would overload a single task.
    """
    term = F.col("term")
    space_position = F.instr("term", " ")
    shorter_word_length = F.least(space_position - 1, F.length(term) - space_position)
    merge_bucket = F.pmod(
        F.spark_partition_id(), F.lit(_SKETCH_MERGE_PARTITIONS)
    ).alias("merger")
    sketch_size = F.lit(_MAX_TRACKED_TERMS)
    sketches = (
        documents.filter(F.col("published_at").isNotNull())
        .select("*", quarter_start("published_at").alias("quarter_start"), merge_bucket)
        .withColumn("term", F.explode(extract_bigrams()))
        .filter(shorter_word_length >= MIN_WORD_LENGTH)
        .groupBy("source", "quarter_start", "merger")
        .agg(
            F.call_function("approx_top_k_accumulate", term, sketch_size).alias(
                "sketch"
            ),
            F.count("*").alias("n_total"),
        )
        .groupBy("source", "quarter_start")
        .agg(
            F.call_function("approx_top_k_combine", F.col("sketch"), sketch_size).alias(
                "sketch"
            ),
            F.sum("n_total").alias("n_total"),
        )
    )
    estimates = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), sketch_size)
    )
    threshold = F.greatest(
        F.lit(MIN_OCCURRENCES), F.floor(MIN_SHARE * F.col("n_total"))
    )
    return sketches.select(
        "source", "quarter_start", estimates.alias("term", "n_estimate"), "n_total"
    ).filter(F.col("n_estimate") >= threshold)
