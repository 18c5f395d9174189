"""Incrementally update the document table, both subsets and the tagged documents.

The four tables are partitions of one physical table. Each `documents` row lists the tables it
belongs to, so a batch is compared with that partition only, and keyword matching runs only on
changed documents. Inserts, updates and deletes are written as a single delta, so readers see each
batch applied atomically across all four tables.
"""

import logging
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from fieldwatch.functions.times import month_start
from fieldwatch.operators.documents import rows_with_source_id
from fieldwatch.operators.subsets import in_subset
from fieldwatch.operators.topics import matched_topics
from fieldwatch.plans.layout import DataFolder
from fieldwatch.plans.maintain import precedence_key
from fieldwatch.schemas import DOCUMENTS
from fieldwatch.sources import tables
from fieldwatch.sources.scratch import create_scratch_folder, sized_table
from fieldwatch.vocabulary import AI_KEYWORDS, BUILT_IN_TOPICS, FOCUS_KEYWORDS

log = logging.getLogger(__name__)

TABLES = ("documents", "ai", "focus", "tagged")
MAX_AMENDED_SHARE = 0.5

_TOPIC_TAGS_FIELD = StructField("topic_tags", ArrayType(StringType()))
_MEMBER_OF_FIELD = StructField("member_of", ArrayType(StringType()))
_STORED_SCHEMA = StructType(
    [
        *DOCUMENTS,
        _TOPIC_TAGS_FIELD,
        _MEMBER_OF_FIELD,
        StructField("table_name", StringType()),
    ]
)
_REPORT_SCHEMA = """
    batch_start date, table_name string, n_added long, n_removed long, n_changed long, n_rows long
"""


class ChangeCounts(NamedTuple):
    """Number of documents inserted, deleted and updated in one table."""

    table_name: str
    n_added: int
    n_removed: int
    n_changed: int


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `TABLES` as of the last committed batch. `tagged` also includes `topic_tags`."""
    if name not in TABLES:
        raise ValueError(f"{name!r} is none of {TABLES}")
    stored_df = tables.read_merged_table(
        spark, DataFolder(data_dir).live_tables, _STORED_SCHEMA
    )
    columns = DOCUMENTS.names + ["topic_tags"] * (name == "tagged")
    return stored_df.filter(F.col("table_name") == name).select(*columns)


def apply_batch(batch_df: DataFrame, data_dir: str) -> list[ChangeCounts]:
    """Upsert documents into the live tables under `data_dir` and return change counts per table.

    The latest row of each document is kept, and rows without a `source_id` are ignored. This is
    idempotent: an interrupted batch can be retried, and replaying a batch changes nothing.
    """
    spark = batch_df.sparkSession
    path = DataFolder(data_dir).live_tables
    tables.resolve_table_folder(spark, path).create()
    if tables.get_delta_size_ratio(spark, path) >= MAX_AMENDED_SHARE:
        tables.replace_upsertable_table(
            tables.read_merged_table(spark, path, _STORED_SCHEMA), path, ["table_name"]
        )

    incoming_df = rows_with_source_id(batch_df).select(*DOCUMENTS.names)
    ids_table = sized_table(incoming_df.select("doc_id").distinct())
    ids_df = F.broadcast(ids_table.rows) if ids_table.is_small() else ids_table.rows
    stored_df = tables.read_merged_table(spark, path, _STORED_SCHEMA).filter(
        F.col("table_name") == "documents"
    )
    changeset_df = _build_changeset(
        stored_df.join(ids_df, "doc_id", "left_semi"), incoming_df
    )
    counts_expr = F.expr(f"array({', '.join(map(_change_counts_sql, TABLES))})").alias(
        "counts"
    )
    observation = Observation()
    observed_df = changeset_df.observe(observation, counts_expr).drop("was_in")
    tables.upsert_rows(observed_df, path, "table_name", "doc_id")
    ids_table.drop()
    changes = [
        ChangeCounts(name, *counts)
        for name, counts in zip(TABLES, observation.get["counts"])
    ]
    log.info("applied a batch to %s: %s", path, changes)
    return changes


def apply_by_month(documents_df: DataFrame, data_dir: str) -> DataFrame:
    """Load a new data folder in one batch per UTC ingestion month and return per-batch counts."""
    spark = documents_df.sparkSession
    batches_folder = create_scratch_folder(documents_df.sparkSession)
    with_month_df = rows_with_source_id(documents_df).withColumn(
        "month", month_start("ingested_at")
    )
    with_month_df.write.partitionBy("month").parquet(batches_folder.uri)
    report_rows, row_counts = [], Counter()
    for partition in (
        name for name in batches_folder.child_names() if name.startswith("month=")
    ):
        batch_df = spark.read.schema(DOCUMENTS).parquet(
            (batches_folder / partition).uri
        )
        for change in apply_batch(batch_df, data_dir):
            row_counts[change.table_name] += change.n_added - change.n_removed
            batch_stats = {
                "batch_start": partition.partition("=")[2],
                "n_rows": row_counts[change.table_name],
            }
            report_rows.append(change._asdict() | batch_stats)
    batches_folder.remove()
    return tables.create_literal_df(spark, report_rows, _REPORT_SCHEMA)


def _build_changeset(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return one row per new or updated document and table it belongs or used to belong to."""
    # Rerun keyword matching for rows that were stored without `member_of`.
    member_of = F.coalesce(
        "member_of", _table_memberships(matched_topics(BUILT_IN_TOPICS))
    )
    combined_df = stored_df.withColumn("member_of", member_of).unionByName(
        incoming_df, allowMissingColumns=True
    )
    previous_tables = F.flatten(F.collect_set("member_of"))
    changed_df = (
        combined_df.withColumn("is_stored", F.isnotnull("table_name"))
        .groupBy("doc_id")
        .agg(F.max(precedence_key()).alias("winner"), previous_tables.alias("before"))
        .select("doc_id", "winner.*", "before")
        .filter(~F.col("is_stored"))
        .withColumn("topic_tags", matched_topics(BUILT_IN_TOPICS))
        .withColumn("after", _table_memberships(F.col("topic_tags")))
    )
    table_name = F.col("table_name")
    return changed_df.withColumn(
        "table_name", F.explode(F.array_union("before", "after"))
    ).select(
        *DOCUMENTS.names,
        F.when(table_name == "tagged", F.col("topic_tags")).alias("topic_tags"),
        F.when(table_name == "documents", F.col("after")).alias("member_of"),
        table_name,
        F.array_contains("before", table_name).alias("was_in"),
        (~F.array_contains("after", table_name)).alias(tables.TOMBSTONE_COLUMN),
    )


def _table_memberships(topic_tags: Column) -> Column:
    conditions = (
        F.lit(True),
        in_subset(AI_KEYWORDS),
        in_subset(FOCUS_KEYWORDS),
        F.size(topic_tags) > 0,
    )
    return F.array_compact(
        F.array(
            [F.when(condition, name) for name, condition in zip(TABLES, conditions)]
        )
    )


def _change_counts_sql(name: str) -> str:
    conditions = (
        "NOT was_in",
        tables.TOMBSTONE_COLUMN,
        f"was_in AND NOT {tables.TOMBSTONE_COLUMN}",
    )
    count_exprs = (
        f"count_if(table_name = '{name}' AND {condition})" for condition in conditions
    )
    return f"array({', '.join(count_exprs)})"
