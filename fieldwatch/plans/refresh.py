"""Resumable pipeline that runs every stage from stored responses to tagged documents.

Each completed stage writes a marker file to its table with a fingerprint of its input files and
settings. Later runs skip stages whose fingerprint still matches, so the pipeline resumes after an
interruption and rebuilds when its input changes.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwatch.operators.documents import union_all
from fieldwatch.plans import publish
from fieldwatch.plans.ingest import ingest
from fieldwatch.plans.layout import DataFolder
from fieldwatch.schemas import SOURCES
from fieldwatch.session import run_concurrently
from fieldwatch.sources.responses import FORMATS
from fieldwatch.sources.tables import (
    create_literal_df,
    resolve_table_folder,
    read_table,
)
from fieldwatch.vocabulary import AI_KEYWORDS, BUILT_IN_TOPICS, FOCUS_KEYWORDS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Stage:
    inputs: Sequence[str]
    output: str
    job: Callable[[], object]
    settings: object = None


def refresh(
    spark: SparkSession, responses_paths: Mapping[str, str], data_dir: str
) -> DataFrame:
    """Bring all tables under `data_dir` up to date, and return their `stage_counts`."""
    layout = DataFolder(data_dir)
    raw_paths = [layout.raw(source).table for source in SOURCES]

    def make_ingest_stage(source: str) -> _Stage:
        path = responses_paths[source]
        output = layout.raw(source)
        job = partial(ingest, spark, FORMATS[source], path, output.root)
        return _Stage([path], output.table, job)

    def make_derived_stage(
        job: Callable[..., object], output_path: str, keywords: object
    ) -> _Stage:
        bound_job = partial(job, spark, layout.documents, output_path, keywords)
        return _Stage([layout.documents], output_path, bound_job, keywords)

    build_job = partial(publish.build, spark, *raw_paths, layout.documents)
    derived_stages = [
        make_derived_stage(publish.publish_subset, layout.ai_documents, AI_KEYWORDS),
        make_derived_stage(
            publish.publish_subset, layout.focus_documents, FOCUS_KEYWORDS
        ),
        make_derived_stage(
            publish.publish_tagged, layout.tagged_documents, BUILT_IN_TOPICS
        ),
    ]
    run_if_stale = partial(_mark_complete, spark)
    run_concurrently(spark, run_if_stale, map(make_ingest_stage, SOURCES))
    run_if_stale(_Stage(raw_paths, layout.documents, build_job))
    run_concurrently(spark, run_if_stale, derived_stages)
    return stage_counts(spark, data_dir)


def _mark_complete(spark: SparkSession, stage: _Stage) -> None:
    marker = f"_built_from_{_fingerprint(spark, stage)}"
    if (resolve_table_folder(spark, stage.output) / marker).exists():
        log.info("%s is up to date", stage.output)
        return
    stage.job()
    (resolve_table_folder(spark, stage.output) / marker).touch()


def _fingerprint(spark: SparkSession, stage: _Stage) -> str:
    """Hash the stage's settings and its input files' paths, sizes and modification times."""
    paths = [resolve_table_folder(spark, path).uri for path in stage.inputs]
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    file_hash = F.xxhash64(
        "path", "length", "modificationTime", F.lit(repr(stage.settings))
    )
    return files_df.agg(F.hex(F.coalesce(F.bit_xor(file_hash), F.lit(0)))).first()[0]


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows and distinct ids per stage and source, filling empty groups with zero."""
    layout = DataFolder(data_dir)
    read = partial(read_table, spark)
    raw_dfs = [
        read(layout.raw(source).table).select("source", "id") for source in SOURCES
    ]
    stage_dfs = {
        "raw": union_all(*raw_dfs).withColumnRenamed("id", "doc_id"),
        "documents": read(layout.documents),
        "ai": read(layout.ai_documents),
        "focus": read(layout.focus_documents),
        "tagged": read(layout.tagged_documents).filter(F.size("topic_tags") > 0),
    }
    combined_df = union_all(
        *[
            df.select(F.lit(name).alias("stage"), "source", "doc_id")
            for name, df in stage_dfs.items()
        ]
    )
    counts_df = combined_df.groupBy("stage", "source").agg(
        F.count("*").alias("n_rows"), F.count_distinct("doc_id").alias("n_ids")
    )
    all_keys = [
        {"stage": stage, "source": source} for stage in stage_dfs for source in SOURCES
    ]
    all_keys_df = create_literal_df(spark, all_keys, "stage string, source string")
    return all_keys_df.join(counts_df, ["stage", "source"], "left").fillna(0)
