"""Streaming ingestion of responses into raw tables and the current document table.

Each job writes to `table` in its output folder and quarantines malformed responses in `malformed`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldwatch.functions.values import digest
from fieldwatch.operators import documents
from fieldwatch.schemas import (
    DOCUMENTS,
    PAPERS_SOURCE,
    RAW_PAPERS,
    RAW_REPOS,
    REPOS_SOURCE,
    RESPONSES,
)
from fieldwatch.sources import responses
from fieldwatch.sources.responses import FAILED, PAPER_FEEDS, REPO_PAGES, ResponseFormat
from fieldwatch.streaming.repeats import deduplicate_stream
from fieldwatch.streaming.sinks import MergedTable, append_batch, start

_REPO_STATE_COLUMNS = [name for name in RAW_REPOS.names if name != "ingested_at"]


def _parse_with_failures(
    stream_df: DataFrame, response_format: ResponseFormat
) -> DataFrame:
    """Parse responses in one pass into raw rows, plus one row with the payload of each failure."""
    is_failed = F.col("status") == FAILED
    records_df = responses.parse(stream_df, response_format).select(
        "payload_id",
        "fetched_at",
        is_failed.alias("failed"),
        F.when(is_failed, F.col("payload")).alias("payload"),
        F.posexplode(F.coalesce("records", F.array(F.lit(None)))).alias(
            "position", "record"
        ),
    )
    return responses.with_times(
        responses.decode(records_df, response_format),
        response_format,
        F.col("fetched_at"),
    )


def _start_ingest(
    parsed_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            malformed_df = batch_df.filter("failed").select("source", *RESPONSES.names)
            append_batch(malformed_df, f"{output_dir}/malformed", batch_id)
            write_batch(batch_df.filter(~F.col("failed")), batch_id)
        finally:
            batch_df.unpersist()

    return start(parsed_df, process_batch, output_dir, trigger_interval)


def append_papers(
    feeds_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the entries of each incoming feed, with the payload id and 1-based entry number."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        entry_no = (F.col("position") + 1).alias("entry_no")
        entries_df = batch_df.select("payload_id", entry_no, *RAW_PAPERS.names)
        append_batch(entries_df, f"{output_dir}/table", batch_id)

    return _start_ingest(
        _parse_with_failures(feeds_df, PAPER_FEEDS),
        write_batch,
        output_dir,
        trigger_interval,
    )


def append_repo_states(
    pages_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each distinct repository state, deduplicating across fetches."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            batch_df.select(*_REPO_STATE_COLUMNS), f"{output_dir}/table", batch_id
        )

    dedup_key = F.when(F.col("failed"), digest("payload_id")).otherwise(
        digest(*_REPO_STATE_COLUMNS)
    )
    parsed_df = _parse_with_failures(pages_df, REPO_PAGES).withColumn(
        "identity", dedup_key
    )
    return _start_ingest(
        deduplicate_stream(parsed_df, ["identity"]),
        write_batch,
        output_dir,
        trigger_interval,
    )


def current_documents(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the table that `upsert_document_stream` maintains, with the latest row per document."""
    return MergedTable(spark, output_dir, DOCUMENTS, documents.current)


def upsert_document_stream(
    feeds_df: DataFrame,
    pages_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert documents from both sources into one table; rows without an id go to `nameless`."""
    table = current_documents(feeds_df.sparkSession, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        source = F.col("source")
        documents_df = documents.build(
            batch_df.filter(source == PAPERS_SOURCE),
            batch_df.filter(source == REPOS_SOURCE),
        )
        append_batch(
            documents.rows_without_source_id(documents_df),
            f"{output_dir}/nameless",
            batch_id,
        )
        table.add(documents.rows_with_source_id(documents_df), batch_id)

    parsed_df = _parse_with_failures(feeds_df, PAPER_FEEDS).unionByName(
        _parse_with_failures(pages_df, REPO_PAGES), allowMissingColumns=True
    )
    return _start_ingest(parsed_df, write_batch, output_dir, trigger_interval)
