"""CLI commands. Each public function is a command, and its parameters define the CLI arguments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldwatch import catalog, schemas
from fieldwatch.operators import documents, reports
from fieldwatch.operators.search import TARGETS, get_latest_matches
from fieldwatch.plans import ingest, live, maintain, publish
from fieldwatch.plans.layout import DataFolder
from fieldwatch.plans.refresh import refresh as refresh_stages
from fieldwatch.plans.report import publish_report
from fieldwatch.schemas import PAPERS_SOURCE, REPOS_SOURCE
from fieldwatch.sources.files import export_response_files
from fieldwatch.sources.responses import FAILED, FORMATS, PAPER_FEEDS, REPO_PAGES
from fieldwatch.sources.tables import read_table, replace_table
from fieldwatch.streaming import ingest as live_ingest
from fieldwatch.streaming import links, monitors
from fieldwatch.streaming.inputs import read_file_stream
from fieldwatch.vocabulary import (
    AI_KEYWORDS,
    BUILT_IN_TOPICS,
    FOCUS_KEYWORDS,
    Vocabulary,
    build_vocabulary,
)


def _load_vocabulary(spark: SparkSession, terms: str | None) -> Vocabulary:
    return (
        build_vocabulary(read_table(spark, terms, schemas.TOPIC_TERMS))
        if terms
        else BUILT_IN_TOPICS
    )


def _build_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    table_paths = [DataFolder(data_dir).raw(source).table for source in schemas.SOURCES]
    return documents.build(*[read_table(spark, path) for path in table_paths])


def _exit_if_failed(report: ingest.IngestReport) -> None:
    """Exit non-zero, so a scheduler notices, if a source had malformed responses and no rows."""
    if report.status == FAILED:
        raise SystemExit(
            f"{report.source} yielded no rows; {report.n_failed} malformed responses"
        )


def ingest_papers(
    spark: SparkSession,
    feeds: str,
    output_dir: str,
    query: str | None = None,
    max_results: int | None = None,
) -> None:
    """Parse stored Atom feeds into the raw paper table and archive them."""
    _exit_if_failed(
        ingest.ingest(
            spark, PAPER_FEEDS, feeds, output_dir, query=query, max_results=max_results
        )
    )


def ingest_repos(
    spark: SparkSession,
    pages: str,
    output_dir: str,
    query: str | None = None,
    max_results: int | None = None,
) -> None:
    """Parse stored search responses into the raw repository table and archive them."""
    _exit_if_failed(
        ingest.ingest(
            spark, REPO_PAGES, pages, output_dir, query=query, max_results=max_results
        )
    )


def ingest_all(spark: SparkSession, feeds: str, pages: str, data_dir: str) -> None:
    """Refresh both raw tables. A failed source keeps its table and does not block the other."""
    ingest.ingest_sources(
        spark, {PAPERS_SOURCE: feeds, REPOS_SOURCE: pages}, data_dir
    ).show()


def export_archive(
    spark: SparkSession, source: str, archive: str, output_dir: str
) -> None:
    """Export a source's archive as one file per response."""
    export_response_files(
        read_table(spark, archive, schemas.RESPONSES), output_dir, FORMATS[source]
    )


def build(spark: SparkSession, raw_papers: str, raw_repos: str, output: str) -> None:
    """Build and publish the cleaned document table from both raw tables."""
    publish.build(spark, raw_papers, raw_repos, output)


def publish_ai(spark: SparkSession, table: str, output: str) -> None:
    """Publish the documents that mention a general AI keyword."""
    publish.publish_subset(spark, table, output, AI_KEYWORDS)


def publish_focus(spark: SparkSession, table: str, output: str) -> None:
    """Publish the documents about evaluation, safety or agents."""
    publish.publish_subset(spark, table, output, FOCUS_KEYWORDS)


def publish_subsets(spark: SparkSession, table: str, terms: str, output: str) -> None:
    """Publish one document subset for each keyword list in a terms table."""
    publish.publish_subsets(spark, table, output, _load_vocabulary(spark, terms))


def tag(spark: SparkSession, table: str, output: str, terms: str | None = None) -> None:
    """Publish the documents tagged with the built-in topics, or with those from a terms table."""
    publish.publish_tagged(spark, table, output, _load_vocabulary(spark, terms))


def refresh(spark: SparkSession, feeds: str, pages: str, data_dir: str) -> None:
    """Run every stale pipeline stage, from ingestion through subsets and tagging."""
    refresh_stages(spark, {PAPERS_SOURCE: feeds, REPOS_SOURCE: pages}, data_dir).show()


def upsert(spark: SparkSession, data_dir: str, table: str, set_aside: str) -> None:
    """Upsert documents built from a data folder's raw tables into the current document table."""
    merged = maintain.upsert(_build_documents(spark, data_dir), table, set_aside)
    merged.groupBy("outcome").count().show()


def propagate(spark: SparkSession, batch: str, data_dir: str) -> None:
    """Apply a batch of documents to a data folder's live documents, subsets and tags."""
    for change in live.apply_batch(
        read_table(spark, batch, schemas.DOCUMENTS), data_dir
    ):
        print(change)


def report(spark: SparkSession, tables_dir: str, output_dir: str) -> None:
    """Merge new responses into the documents, and publish trends, new phrases and briefs."""
    publish_report(spark, tables_dir, output_dir).orderBy("source", "place").show(
        1000, truncate=80
    )


def store_by_month(spark: SparkSession, table: str, output: str) -> None:
    """Write a copy of a document table partitioned by source and month to support backfills."""
    maintain.store_by_month(read_table(spark, table, schemas.DOCUMENTS), output)


def backfill(
    spark: SparkSession, data_dir: str, table: str, first: str, last: str
) -> None:
    """Rebuild the months FIRST to LAST (YYYY-MM) of a table from a data folder's raw tables."""
    month_bounds = [date.fromisoformat(f"{month}-01") for month in (first, last)]
    counts = maintain.backfill(_build_documents(spark, data_dir), table, *month_bounds)
    counts.filter("rebuilt").orderBy("source", "month_start").show(1000)


def search(
    spark: SparkSession,
    source: str,
    raw_table: str,
    query: str | None = None,
    max_results: int | None = None,
) -> None:
    """Search a source's raw table and show the most recent matches."""
    matches = get_latest_matches(
        read_table(spark, raw_table), TARGETS[source], query, max_results
    )
    matches.show(max_results or TARGETS[source].default_hits, truncate=False)


def describe(spark: SparkSession, table: str) -> None:
    """Show a table's schema, row count and a five-row preview."""
    df = read_table(spark, table)
    df.printSchema()
    reports.total(df).show()
    df.show(reports.PREVIEW_ROWS, truncate=False)


def validate(spark: SparkSession, table: str) -> None:
    """Check that a stored table has all document columns, and count its rows and documents."""
    counts = reports.count_by_source(read_table(spark, table, schemas.DOCUMENTS))
    counts.orderBy("is_total", "source").show()


def stream_papers(
    spark: SparkSession, feeds: str, output_dir: str, every: str | None = None
) -> None:
    """Append paper entries as feeds arrive."""
    stream = read_file_stream(spark, feeds, schemas.RESPONSES)
    live_ingest.append_papers(stream, output_dir, every).awaitTermination()


def stream_repos(
    spark: SparkSession, pages: str, output_dir: str, every: str | None = None
) -> None:
    """Append new repository states as search responses arrive."""
    stream = read_file_stream(spark, pages, schemas.RESPONSES)
    live_ingest.append_repo_states(stream, output_dir, every).awaitTermination()


def stream_documents(
    spark: SparkSession,
    feeds: str,
    pages: str,
    output_dir: str,
    every: str | None = None,
) -> None:
    """Upsert documents from the paper and repository response streams."""
    streams = [
        read_file_stream(spark, path, schemas.RESPONSES) for path in (feeds, pages)
    ]
    live_ingest.upsert_document_stream(*streams, output_dir, every).awaitTermination()


def stream_alerts(
    spark: SparkSession, table: str, output_dir: str, every: str | None = None
) -> None:
    """Emit one alert for each incoming document about evaluation, safety or agents."""
    stream = read_file_stream(spark, table, schemas.DOCUMENTS)
    monitors.emit_focus_alerts(stream, output_dir, every).awaitTermination()


def stream_topics(
    spark: SparkSession,
    table: str,
    output_dir: str,
    terms: str | None = None,
    every: str | None = None,
) -> None:
    """Count incoming documents per topic in sliding seven-day windows."""
    stream = read_file_stream(spark, table, schemas.DOCUMENTS)
    vocabulary = _load_vocabulary(spark, terms)
    monitors.count_topic_windows(
        stream, vocabulary, output_dir, every
    ).awaitTermination()


def stream_milestones(
    spark: SparkSession, raw_repos: str, output_dir: str, every: str | None = None
) -> None:
    """Track when repositories pass 10, 100, 1,000 and 10,000 stars."""
    stream = read_file_stream(spark, raw_repos, schemas.RAW_REPOS)
    monitors.track_star_milestones(stream, output_dir, every).awaitTermination()


def stream_links(
    spark: SparkSession,
    raw_papers: str,
    raw_repos: str,
    output_dir: str,
    every: str | None = None,
) -> None:
    """Match incoming papers with the repositories they link to."""
    papers = read_file_stream(spark, raw_papers, schemas.RAW_PAPERS)
    repos = read_file_stream(spark, raw_repos, schemas.RAW_REPOS)
    links.match_papers_with_code(papers, repos, output_dir, every).awaitTermination()


def stream_coverage(
    spark: SparkSession,
    raw_papers: str,
    raw_repos: str,
    output_dir: str,
    every: str | None = None,
) -> None:
    """Monitor both sources for ingestion gaps longer than a day."""
    papers = read_file_stream(spark, raw_papers, schemas.RAW_PAPERS)
    repos = read_file_stream(spark, raw_repos, schemas.RAW_REPOS)
    monitors.monitor_fetch_coverage(papers, repos, output_dir, every).awaitTermination()


def query(
    spark: SparkSession, name: str, tables_dir: str, output: str | None = None
) -> None:
    """Run a named query on a directory of tables, and preview the result or write it in full."""
    result = catalog.discover_queries()[name](spark, tables_dir)
    if output is None:
        result.show(50, truncate=80)
    else:
        print(f"wrote {replace_table(result, output)} rows to {output}")
