"""Publish a report of topic trends, emerging phrases and cited briefs from stored responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwatch.briefs.evidence import find_citation_candidates, weekly_evidence
from fieldwatch.briefs.writing import weekly_briefs
from fieldwatch.functions.times import week_start
from fieldwatch.operators import documents
from fieldwatch.operators.ranking import collect_in_rank_order
from fieldwatch.plans.ingest import ingest
from fieldwatch.plans.layout import DataFolder
from fieldwatch.plans.maintain import upsert
from fieldwatch.schemas import DOCUMENTS, PAPERS_SOURCE, REPOS_SOURCE, SOURCES
from fieldwatch.session import run_concurrently
from fieldwatch.sources.responses import FORMATS
from fieldwatch.sources.scratch import materialize
from fieldwatch.sources.tables import (
    load,
    resolve_table_folder,
    read_table,
    replace_table,
    replacing,
    table_path,
)
from fieldwatch.trends.phrases import emerging
from fieldwatch.trends.topics import momentum, compute_weekly_volume
from fieldwatch.vocabulary import Vocabulary, load_vocabulary


def responses_paths(tables_dir: str) -> Mapping[str, str]:
    """Map each source to the path of its responses table under `tables_dir`."""
    table_names = {PAPERS_SOURCE: "paper_feeds", REPOS_SOURCE: "repo_pages"}
    return {
        source: table_path(tables_dir, name) for source, name in table_names.items()
    }


def publish_report(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Ingest responses, upsert them into a copy of the document table, and write the report.

    Returns the `front_page` summary. Every step is idempotent, so an interrupted run can be rerun.
    """
    layout = DataFolder(output_dir)
    paths = responses_paths(tables_dir)
    run_concurrently(
        spark,
        lambda s: ingest(spark, FORMATS[s], paths[s], layout.raw(s).root),
        SOURCES,
    )
    if not resolve_table_folder(spark, layout.current_documents).exists():
        replace_table(
            load(spark, tables_dir, "research_docs"), layout.current_documents
        )
    incoming_df = documents.build(
        *(read_table(spark, layout.raw(source).table) for source in SOURCES)
    )
    merged_df = upsert(incoming_df, layout.current_documents, layout.nameless_documents)
    write_report(
        merged_df.select(*DOCUMENTS.names),
        load_vocabulary(spark, tables_dir),
        layout.report,
    )
    return front_page(spark, layout.report)


def write_report(documents_df: DataFrame, vocabulary: Vocabulary, path: str) -> None:
    """Write all report tables to a staging folder, then swap it in for the folder at `path`."""
    source_stats_df = _collect_source_stats(documents_df)
    candidates_df = materialize(find_citation_candidates(documents_df, vocabulary))
    # Briefs derive the source from `doc_id`, so reuse the candidates only if every `source` agrees.
    brief_candidates_df = (
        candidates_df if source_stats_df.filter("has_misfiled").isEmpty() else None
    )
    last_full_week = F.date_sub(week_start(F.max("ingested_at")), 7).alias("week_start")
    n_documents = F.coalesce(F.sum("n_documents"), F.lit(0)).alias("n_documents")
    table_builders = {
        "topic_weekly_trend": lambda: compute_weekly_volume(documents_df, vocabulary),
        "topic_momentum": lambda: momentum(
            documents_df, vocabulary, sources=source_stats_df
        ),
        "emerging_phrases": lambda: emerging(documents_df),
        "weekly_brief_evidence": lambda: weekly_evidence(
            documents_df, vocabulary, eligible=candidates_df
        ),
        "research_brief_text": lambda: weekly_briefs(
            documents_df, vocabulary, eligible=brief_candidates_df
        ),
        "edition": lambda: source_stats_df.agg(last_full_week, n_documents),
    }
    spark = documents_df.sparkSession
    with replacing(spark, path) as staging:
        run_concurrently(
            spark,
            lambda name: table_builders[name]().write.parquet((staging / name).uri),
            table_builders,
        )


def _collect_source_stats(documents_df: DataFrame) -> DataFrame:
    """Collect each source's latest ingestion time, row count and source/`doc_id` mismatch flag."""
    derived_source_df = documents.with_source_from_doc_id(
        documents_df.withColumn("filed_under", F.col("source"))
    )
    stats_df = derived_source_df.groupBy("filed_under").agg(
        F.max("ingested_at").alias("ingested_at"),
        F.count("*").alias("n_documents"),
        F.bool_or(~F.col("source").eqNullSafe(F.col("filed_under"))).alias(
            "has_misfiled"
        ),
    )
    arrow_table = stats_df.withColumnRenamed("filed_under", "source").toArrow()
    return documents_df.sparkSession.createDataFrame(arrow_table)


def front_page(spark: SparkSession, path: str) -> DataFrame:
    """Summarize a report: each topic's momentum, plus its last full week's volume and citations."""
    report_folder = resolve_table_folder(spark, path)
    join_keys = ["source", "topic"]

    def read_report_table(name: str) -> DataFrame:
        return spark.read.parquet((report_folder / name).uri)

    report_week = F.lit(read_report_table("edition").first().week_start).cast("date")
    volumes_df = read_report_table("topic_weekly_trend").filter(
        F.col("week_start") == report_week
    )
    evidence_df = read_report_table("weekly_brief_evidence").filter(
        F.col("week_start") == report_week
    )
    return (
        read_report_table("topic_momentum")
        .join(volumes_df.select(*join_keys, "n_docs", "share"), join_keys, "left")
        .join(
            evidence_df.groupBy(*join_keys).agg(
                collect_in_rank_order("doc_id").alias("cited")
            ),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            *("n_recent", "n_prior", "momentum", "place"),
            report_week.alias("week_start"),
            F.coalesce("n_docs", F.lit(0)).alias("n_docs"),
            "share",
            F.coalesce("cited", F.array()).alias("cited"),
        )
    )
