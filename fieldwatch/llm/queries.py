"""Queries that run each training-data operator on a full table and return a comparable report."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwatch.llm import (
    bpe,
    credentials,
    decontamination,
    exact,
    language,
    lexical_search,
    licenses,
    simhash,
    substrings,
    templates,
    toxicity,
    urls,
)
from fieldwatch.llm.tables import load, load_if_present

TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)

# Notices whose word positions are included in the license report.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary from `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    directory = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return bpe.Vocabulary.from_file(directory / TOKENIZER_FILE)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    return simhash.near_copy_groups(load(spark, tables_dir, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "group_size",
        "kept",
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many words of each document overlap a benchmark passage, and which items match."""
    docs, benchmark = (
        load(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        load(spark, tables_dir, "documents"), default_vocabulary()
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return credentials.find_secrets(load(spark, tables_dir, "documents")).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in credentials.STRONG_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*credentials.STRONG_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    docs = load(spark, tables_dir, "documents")
    held_out = _in_fold(0, 5)
    labels = (
        load(spark, tables_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    )
    model = toxicity.fit(docs, labels)
    return toxicity.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the licenses detected in each document and a `score` for how restrictive they are."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES)
    )
    return licenses.find_licenses(load(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size(base_notices).alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        _join_distinct(base_notices["label"]).alias("base_labels"),
        _join_distinct(F.concat(base_notices["label"], "labels")).alias("labels"),
        "score",
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the main content of each web page as plain text, with its length."""
    extracted = templates.extract_main_text(load(spark, tables_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`, falling back to its host's links.

    An optional `host_seeds` table in `tables_dir` lists trusted and blocked hosts.
    """
    seeds = load_if_present(spark, tables_dir, "host_seeds")
    return urls.classify_pages(load(spark, tables_dir, "pages"), URL_RULES, seeds)


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = load(spark, tables_dir, "documents")
    held_out = _in_fold(2, 4)
    model = language.fit(docs.filter(~held_out))
    return language.predict_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return exact.exact_copy_groups(load(spark, tables_dir, "documents")).drop(
        "row_hash"
    )


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    docs, benchmark = (
        load(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return lexical_search.rank_documents(docs, benchmark)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage, and hash the remaining text."""
    return substrings.remove_repeats(load(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """Return each document's longest run, with digests of all runs and the collapsed text.

    Takes the output of `collapse_runs`. Ties go to the first run. If a document has no runs, the
    four longest-run columns are null.
    """
    max_length = F.array_max("runs.length")
    longest = F.get(
        "runs", (F.array_position("runs.length", max_length) - 1).cast("int")
    )
    lines = F.transform(
        "runs",
        lambda r: F.format_string("%s,%s,%s\n", r["start"], r["length"], r["period"]),
    )
    return collapsed.withColumn("longest", longest).select(
        "doc_id",
        _array_size("runs").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership by the id's CRC-32, so any tool can reproduce the split.

    Null ids belong to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _array_size(items: Column | str) -> Column:
    return F.size(items).cast("long")


def _join_distinct(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
