"""Paper novelty: the phrases that each paper introduces and how often later papers reuse them.

Common phrases appear in most papers and are hot keys, so occurrences are aggregated rather than
joined or sorted. The same aggregation records the first paper to use each phrase. A second lookup
is needed only when several papers tie for first use.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.addresses import strip_version
from fieldwatch.operators.documents import TEXT_COLUMNS, rows_with_timestamp
from fieldwatch.operators.lookups import skew_join_with_counts
from fieldwatch.operators.words import is_revised, explode_distinct
from fieldwatch.schemas import PAPERS_SOURCE
from fieldwatch.sources.scratch import (
    broadcast_if_small,
    frees_scratch,
    materialize,
    scratch_table,
    ensure_min_partitions,
)
from fieldwatch.trends.phrases import extract_bigrams


@frees_scratch
def of_papers(documents: DataFrame) -> DataFrame:
    """Count each paper's phrases, those found in no earlier paper, and their reuse by later papers.

    Versions of a paper are merged, using the union of their phrases and the earliest publication
    time. Papers with the same publication time can all introduce a phrase, and do not count as
    reusing it from each other.
    """
    paper_versions = rows_with_timestamp(documents).filter(
        F.col("source") == PAPERS_SOURCE
    )
    paper_versions = paper_versions.withColumn("paper_id", strip_version("source_id"))
    papers = materialize(
        paper_versions.groupBy("paper_id")
        .agg(F.min("published_at").alias("published_at"), is_revised(*TEXT_COLUMNS))
        .withColumn("number", F.monotonically_increasing_id())
    )
    texts = (
        paper_versions.select("paper_id", *TEXT_COLUMNS)
        .distinct()
        .join(papers, "paper_id")
    )
    texts = ensure_min_partitions(materialize(texts))

    n_later = F.col("n_later")
    phrase_rows = (
        _explode_distinct_phrases(texts)
        .select("number")
        .unionByName(_find_novel_phrases(texts), allowMissingColumns=True)
    )
    counts = phrase_rows.groupBy("number").agg(
        F.count_if(n_later.isNull()).alias("n_phrases"),
        F.count(n_later).alias("n_new"),
        F.count_if(n_later > 0).alias("n_taken_up"),
        F.sum(n_later).alias("n_reuses"),
    )
    novelty = F.try_divide("n_new", "n_phrases").alias("novelty")
    scored = papers.join(counts, "number", "left").fillna(0)
    return scored.select(
        "paper_id",
        "published_at",
        "n_phrases",
        "n_new",
        novelty,
        "n_taken_up",
        "n_reuses",
    )


def _explode_distinct_phrases(texts: DataFrame) -> DataFrame:
    return explode_distinct(
        texts, ["number", "published_at"], extract_bigrams(), "phrase"
    )


def _find_novel_phrases(texts: DataFrame) -> DataFrame:
    """Return the paper's `number` and the reuse count `n_later` for each phrase it introduces."""
    first_uses = scratch_table(
        _explode_distinct_phrases(texts)
        .groupBy("phrase", "published_at")
        .agg(F.count("*").alias("n"), F.min("number").alias("number"))
        .groupBy("phrase")
        .agg(
            F.min("published_at").alias("first_at"),
            F.min_by("number", "published_at").alias("number"),
            F.min_by("n", "published_at").alias("n_first"),
            F.sum("n").alias("n_uses"),
        )
        .withColumn("n_later", F.col("n_uses") - F.col("n_first"))
        .withColumn("phrase", F.when(F.col("n_first") > 1, F.col("phrase"))),
        n_tied=F.count("phrase"),
    )
    unique_first_uses = first_uses.rows.filter("n_first = 1").select(
        "number", "n_later"
    )
    if not first_uses.metrics["n_tied"]:
        return unique_first_uses
    tied_phrases = first_uses.rows.filter("n_first > 1").drop("number", "n_first")
    tied_timestamps = broadcast_if_small(
        tied_phrases.select(F.col("first_at").alias("published_at")).distinct()
    )
    candidate_uses = _explode_distinct_phrases(
        texts.join(tied_timestamps, "published_at", "left_semi")
    )
    tied_phrase_uses = skew_join_with_counts(
        candidate_uses, tied_phrases, "phrase", spread_by="number"
    )
    return unique_first_uses.union(
        tied_phrase_uses.filter("published_at = first_at").select("number", "n_later")
    )
