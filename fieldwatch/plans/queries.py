"""Named queries that run a job against a scratch folder and return its output.

They preview what a job would publish without modifying any live table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldwatch.operators import documents
from fieldwatch.plans import ingest, live, maintain, publish, refresh
from fieldwatch.plans.layout import SourceFolder
from fieldwatch.plans.report import publish_report, responses_paths
from fieldwatch.sources.files import export_response_files
from fieldwatch.sources.scratch import create_scratch_folder
from fieldwatch.sources.tables import (
    load,
    load_raw_tables,
    read_table,
    replace_table,
    table_path,
)
from fieldwatch.vocabulary import AI_KEYWORDS, FOCUS_KEYWORDS, load_vocabulary


def _publish_scratch_subset(
    spark: SparkSession, tables_dir: str, keywords: Sequence[str]
) -> DataFrame:
    documents_path = table_path(tables_dir, "research_docs")
    return publish.publish_subset(
        spark, documents_path, create_scratch_folder(spark).uri, keywords
    ).table


def ingest_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both sources independently, and report each one's status and counts."""
    return ingest.ingest_sources(
        spark, responses_paths(tables_dir), create_scratch_folder(spark).uri
    )


def build_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the document table from both raw tables."""
    papers_path = table_path(tables_dir, "raw_papers")
    repos_path = table_path(tables_dir, "raw_repos")
    return publish.build(
        spark, papers_path, repos_path, create_scratch_folder(spark).uri
    ).table


def publish_ai_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish and return the documents that mention a general AI keyword."""
    return _publish_scratch_subset(spark, tables_dir, AI_KEYWORDS)


def publish_focus_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish and return the documents about evaluation, safety or agents."""
    return _publish_scratch_subset(spark, tables_dir, FOCUS_KEYWORDS)


def publish_keyword_subsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish and return one keyword subset per topic in the team's vocabulary."""
    documents_path = table_path(tables_dir, "research_docs")
    keyword_lists = load_vocabulary(spark, tables_dir)
    published_df = publish.publish_subsets(
        spark, documents_path, create_scratch_folder(spark).uri, keyword_lists
    )
    return published_df.select("subset", "source", "doc_id", "title", "ingested_at")


def refresh_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every stage from responses to tagged documents and return the counts per stage."""
    return refresh.refresh(
        spark, responses_paths(tables_dir), create_scratch_folder(spark).uri
    )


def upsert_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the documents built from the raw tables into a copy of the document table."""
    copy_path = create_scratch_folder(spark).uri
    quarantine_path = create_scratch_folder(spark).uri
    replace_table(load(spark, tables_dir, "research_docs"), copy_path)
    return maintain.upsert(
        documents.build(*load_raw_tables(spark, tables_dir)), copy_path, quarantine_path
    )


def propagate_document_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the inserts, updates and deletes each monthly batch makes in the four live tables."""
    return live.apply_by_month(
        load(spark, tables_dir, "research_docs"), create_scratch_folder(spark).uri
    )


def publish_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the trend report from the responses and documents, and return its summary."""
    return publish_report(spark, tables_dir, create_scratch_folder(spark).uri)


def backfill_document_months(
    spark: SparkSession,
    tables_dir: str,
    first: date = date(2025, 4, 1),
    last: date = date(2025, 6, 1),
) -> DataFrame:
    """Backfill a range of months in a copy of the document table and return monthly counts."""
    copy_path = create_scratch_folder(spark).uri
    maintain.store_by_month(load(spark, tables_dir, "research_docs"), copy_path)
    return maintain.backfill(
        documents.build(*load_raw_tables(spark, tables_dir)), copy_path, first, last
    )
