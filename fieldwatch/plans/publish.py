"""Publish the document table and the tables derived from it.

Each job scans its input once. Row counts are collected during the write and then validated against
the stored table.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from fieldwatch.operators import documents, reports, subsets, topics
from fieldwatch.schemas import DOCUMENTS, RAW_PAPERS, RAW_REPOS, SOURCES
from fieldwatch.sources.tables import read_table, replace_table
from fieldwatch.vocabulary import BUILT_IN_TOPICS, Vocabulary

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """A document table read back after writing, with per-source counts and a five-row preview."""

    table: DataFrame
    per_source: dict[str, int]
    preview: list[Row]

    @property
    def n_rows(self) -> int:
        return sum(self.per_source.values())


def _observe_source_counts(df: DataFrame, counts: Observation) -> DataFrame:
    return df.observe(
        counts, *[F.count_if(F.col("source") == s).alias(s) for s in SOURCES]
    )


def publish(df: DataFrame, path: str) -> PublishResult:
    """Overwrite the document table at `path`, read it back, and raise on a row count mismatch."""
    observation = Observation()
    n_written = replace_table(_observe_source_counts(df, observation), path)
    log.info("wrote %d rows to %s: %s", n_written, path, observation.get)

    stored_df = read_table(df.sparkSession, path)
    # Leave the preview unsorted so that it reads one file instead of scanning the whole table.
    preview = stored_df.select(*reports.PREVIEW_COLUMNS).take(reports.PREVIEW_ROWS)
    result = PublishResult(
        stored_df, dict(reports.per_source(stored_df).collect()), preview
    )
    if result.n_rows != n_written:
        raise RuntimeError(
            f"{path} holds {result.n_rows} rows, but {n_written} were written"
        )
    log.info("read back %d rows: %s", result.n_rows, result.per_source)
    for row in result.preview:
        log.info("%s", row)
    return result


def replace_and_count(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the document table at `path` and return its row and document counts per source."""
    replace_table(df, path)
    return reports.count_by_source(read_table(df.sparkSession, path))


def build(
    spark: SparkSession, papers_path: str, repos_path: str, output_path: str
) -> PublishResult:
    """Conform and clean both raw tables, and publish them as the document table."""
    conformed_df = documents.from_raw(
        read_table(spark, papers_path, RAW_PAPERS),
        read_table(spark, repos_path, RAW_REPOS),
    )
    input_counts = Observation()
    result = publish(
        documents.clean(_observe_source_counts(conformed_df, input_counts)), output_path
    )
    log.info("rows before cleaning: %s; after: %s", input_counts.get, result.per_source)
    return result


def publish_subset(
    spark: SparkSession, documents_path: str, output_path: str, keywords: Sequence[str]
) -> PublishResult:
    """Publish the documents that contain any of the keywords as a separate table."""
    documents_df = read_table(spark, documents_path, DOCUMENTS)
    return publish(subsets.subset(documents_df, keywords), output_path)


def publish_tagged(
    spark: SparkSession,
    documents_path: str,
    output_path: str,
    vocabulary: Vocabulary = BUILT_IN_TOPICS,
) -> PublishResult:
    """Publish all documents with their topic flags and tags."""
    documents_df = read_table(spark, documents_path, DOCUMENTS)
    return publish(topics.tag(documents_df, vocabulary), output_path)


def publish_subsets(
    spark: SparkSession, documents_path: str, output_path: str, lists: Vocabulary
) -> DataFrame:
    """Publish one `subset=<name>` partition per keyword list and return the whole table."""
    subsets_df = subsets.named_subsets(
        read_table(spark, documents_path, DOCUMENTS), lists
    )
    replace_table(subsets_df, output_path, partition_by=["subset"])
    # Partition paths cannot encode an empty string, so a list named '' is read back as null.
    stored_df = (
        spark.read.schema(subsets_df.schema).parquet(output_path).fillna({"subset": ""})
    )

    counts: dict[str, dict[str, int]] = {name: {} for name in lists}
    for name, source, n_rows in stored_df.groupBy("subset", "source").count().collect():
        counts[name][source] = n_rows
    for name, per_source in counts.items():
        log.info(
            "subset %s holds %d rows: %s", name, sum(per_source.values()), per_source
        )
    return stored_df.select(*subsets_df.columns)
