"""From raw documents to token ids: language filter, deduplication, decontamination, encoding.

Each stage takes a session, the previous stage's output, and the input table directory. All but the
last return a subset of their input rows unchanged, preserving extra columns of any name. Every
stage processes texts of any length without truncation and accepts an empty DataFrame.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwatch.llm import bpe, decontamination, exact, language, simhash
from fieldwatch.llm.queries import default_vocabulary
from fieldwatch.llm.tables import load
from fieldwatch.session import start_session
from fieldwatch.sources.scratch import scratch_table
from fieldwatch.sources.tables import replace_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the corpus and drop texts it cannot confidently classify.

    Texts that are null or contain no letters are dropped. Rows without `lang` are excluded from
    training but still classified. Duplicate rows are either all kept or all dropped.
    """
    return language.drop_unidentified(docs, language.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, treating null as empty.

    Keeps the longest text, then the smallest id (nulls last). Ties between rows with the same id
    and text are broken by the smallest hash of all columns.
    """
    return exact.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicate SimHash fingerprints.

    Keeps the smallest id (nulls last), breaking ties by row hash. Texts without words, including
    null texts, form a single cluster.
    """
    return simhash.drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark table in `sf_dir`.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.decontaminate(docs, load(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `packed_ids`, and SHA-256 hashes of the ids and decoded text.

    Emits one row per input row, including duplicates and rows without an id. A null text has no
    tokens.
    """
    return bpe.encode_and_decode(docs, default_vocabulary()).select(
        "doc_id",
        "n_tokens",
        "packed_ids",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`, materializing each result to shared storage."""
    docs = load(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        stage_table = scratch_table(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.drop()
        docs = stage_table.rows
        previous_table = stage_table
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the table of tokens to write; an existing one is replaced"
    )
    given = parser.parse_args()
    n_documents = replace_table(run(start_session(), given.tables_dir), given.output)
    print(f"wrote the tokens of {n_documents} documents to {given.output}")
