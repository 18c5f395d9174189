"""Named queries that replay stored tables through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from fieldwatch.sources.scratch import create_scratch_folder
from fieldwatch.streaming import ingest, links, monitors
from fieldwatch.streaming.inputs import replay_as_stream
from fieldwatch.streaming.sinks import read_appended
from fieldwatch.vocabulary import load_vocabulary


def stream_ingest_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the paper entries ingested from the stream of feeds."""
    output_dir = create_scratch_folder(spark).uri
    ingest.append_papers(
        replay_as_stream(spark, tables_dir, "paper_feeds"), output_dir
    ).awaitTermination()
    return read_appended(spark, output_dir)


def stream_ingest_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct repository states ingested from the stream of search responses."""
    output_dir = create_scratch_folder(spark).uri
    pages = replay_as_stream(spark, tables_dir, "repo_pages")
    ingest.append_repo_states(pages, output_dir).awaitTermination()
    return read_appended(spark, output_dir)


def stream_upsert_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the current documents after upserting the paper and repository streams."""
    output_dir = create_scratch_folder(spark).uri
    feeds, pages = (
        replay_as_stream(spark, tables_dir, name)
        for name in ("paper_feeds", "repo_pages")
    )
    ingest.upsert_document_stream(feeds, pages, output_dir).awaitTermination()
    return ingest.current_documents(spark, output_dir).read()


def stream_focus_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one alert for each document about evaluation, safety or agents."""
    output_dir = create_scratch_folder(spark).uri
    documents = replay_as_stream(spark, tables_dir, "research_docs")
    monitors.emit_focus_alerts(documents, output_dir).awaitTermination()
    return read_appended(spark, output_dir)


def stream_topic_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count documents per topic and source in sliding 7-day windows of publication time."""
    output_dir = create_scratch_folder(spark).uri
    documents = replay_as_stream(spark, tables_dir, "research_docs")
    vocabulary = load_vocabulary(spark, tables_dir)
    monitors.count_topic_windows(documents, vocabulary, output_dir).awaitTermination()
    return monitors.get_topic_window_counts_table(spark, output_dir).read()


def stream_star_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return when each repository reached 10, 100, 1,000 and 10,000 stars."""
    output_dir = create_scratch_folder(spark).uri
    repos = replay_as_stream(spark, tables_dir, "raw_repos")
    monitors.track_star_milestones(repos, output_dir).awaitTermination()
    return monitors.get_star_milestones_table(spark, output_dir).read()


def stream_paper_code_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the papers and linked repositories that were ingested within a week of each other."""
    output_dir = create_scratch_folder(spark).uri
    papers, repos = (
        replay_as_stream(spark, tables_dir, name)
        for name in ("raw_papers", "raw_repos")
    )
    links.match_papers_with_code(papers, repos, output_dir).awaitTermination()
    return read_appended(spark, output_dir)


def stream_ingest_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the intervals in which each source was fetched, and the gaps between them."""
    output_dir = create_scratch_folder(spark).uri
    papers, repos = (
        replay_as_stream(spark, tables_dir, name)
        for name in ("raw_papers", "raw_repos")
    )
    monitors.monitor_fetch_coverage(papers, repos, output_dir).awaitTermination()
    return monitors.get_fetch_intervals_table(spark, output_dir).read()
