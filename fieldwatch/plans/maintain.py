"""Upserts and backfills that update a stored document table without a full rebuild."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from fieldwatch.functions.times import month_start
from fieldwatch.operators.documents import (
    RECENCY_COLUMNS,
    rows_with_source_id,
    rows_without_source_id,
)
from fieldwatch.schemas import DOCUMENTS
from fieldwatch.sources.scratch import broadcast_if_small, frees_scratch
from fieldwatch.sources.tables import (
    upsert_rows,
    get_delta_size_ratio,
    resolve_table_folder,
    read_table,
    replace_upsertable_table,
    replace_partitions,
    replace_table,
)

log = logging.getLogger(__name__)

MAX_AMENDED_SHARE = 0.25

_PARTITION_COLUMNS = ("source", "month_start")
_PARTITIONED_SCHEMA = StructType([*DOCUMENTS, StructField("month_start", DateType())])


def precedence_key() -> Column:
    """Return the row without `doc_id` as a struct ordered by recency. Stored rows win full ties."""
    tie_breakers = [
        name for name in DOCUMENTS.names if name not in (*RECENCY_COLUMNS, "doc_id")
    ]
    return F.struct(*RECENCY_COLUMNS, *tie_breakers, "is_stored")


def merge(stored_df: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest row of each document across both inputs, with its merge `outcome`.

    The outcome is `inserted`, `updated` or `kept`. A single aggregation replaces a join, so each
    task keeps only its latest row per document, regardless of the number of duplicates.
    """
    combined_df = stored_df.withColumn("is_stored", F.lit(True)).unionByName(
        incoming.withColumn("is_stored", F.lit(False))
    )
    merged_df = combined_df.groupBy("doc_id").agg(
        F.max(precedence_key()).alias("winner"), F.max("is_stored").alias("was_known")
    )
    outcome = F.when(F.col("is_stored"), "kept").when(F.col("was_known"), "updated")
    return merged_df.select("doc_id", "was_known", "winner.*").select(
        *DOCUMENTS.names, outcome.otherwise("inserted").alias("outcome")
    )


def upsert(incoming: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Upsert documents into the table at `table_path` and return it with each row's outcome.

    An upsert scans the table once and writes only the changed rows, as a delta. The table is fully
    rewritten on the first upsert, which deduplicates it by `doc_id`, and compacted whenever the
    delta size ratio reaches `MAX_AMENDED_SHARE`. The stored `outcome` reflects a row's last write.

    Rows without a `source_id` cannot be merged. They are deduplicated and appended to the table at
    `quarantine_path` first, so an interrupted run loses none and a rerun adds no duplicates.
    """
    spark = incoming.sparkSession
    table_exists = resolve_table_folder(spark, table_path).exists()
    table_df = (
        read_table(spark, table_path)
        if table_exists
        else incoming.select(*DOCUMENTS.names).limit(0)
    )
    stored_df = table_df.select(*DOCUMENTS.names)
    if (
        "outcome" not in table_df.columns
        or get_delta_size_ratio(spark, table_path) >= MAX_AMENDED_SHARE
    ):
        _quarantine_rows_without_id(stored_df.unionByName(incoming), quarantine_path)
        n_documents = replace_upsertable_table(
            merge(rows_with_source_id(stored_df), rows_with_source_id(incoming)),
            table_path,
        )
        log.info("%s was rewritten with %d documents", table_path, n_documents)
        return read_table(spark, table_path)

    _quarantine_rows_without_id(incoming, quarantine_path)
    changed_df = _rows_to_upsert(stored_df, rows_with_source_id(incoming))
    if n_changed := changed_df.count():
        upsert_rows(changed_df, table_path, "doc_id")
    log.info("%d documents of %s were inserted or updated", n_changed, table_path)
    unchanged_df = stored_df.join(changed_df, "doc_id", "left_anti").withColumn(
        "outcome", F.lit("kept")
    )
    return changed_df.unionByName(unchanged_df)


def _quarantine_rows_without_id(documents: DataFrame, path: str) -> None:
    folder = resolve_table_folder(documents.sparkSession, path)
    folder.create()
    quarantined_df = documents.sparkSession.read.schema(DOCUMENTS).parquet(folder.uri)
    missing_id_df = rows_without_source_id(documents).select(*DOCUMENTS.names)
    missing_id_df.subtract(quarantined_df).write.parquet(folder.uri, "append")


@frees_scratch
def _rows_to_upsert(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows that `merge` inserts or updates. `current` must be unique by `doc_id`."""
    incoming_ids_df = broadcast_if_small(incoming.select("doc_id").distinct())
    return merge(current.join(incoming_ids_df, "doc_id", "left_semi"), incoming).filter(
        "outcome != 'kept'"
    )


def _with_month(documents: DataFrame) -> DataFrame:
    return documents.withColumn("month_start", month_start("ingested_at"))


def store_by_month(documents: DataFrame, table_path: str) -> None:
    """Write documents partitioned by source and UTC ingestion month."""
    replace_table(_with_month(documents), table_path, partition_by=_PARTITION_COLUMNS)


def read_by_month(spark: SparkSession, table_path: str) -> DataFrame:
    return (
        spark.read.schema(_PARTITIONED_SCHEMA)
        .parquet(table_path)
        .select(*_PARTITIONED_SCHEMA.names)
    )


def backfill(
    rebuilt_df: DataFrame, table_path: str, first: date, last: date
) -> DataFrame:
    """Overwrite the months from `first` through `last` in a table written by `store_by_month`.

    Each month is replaced with its rows from `rebuilt_df`, or cleared if there are none. Other
    partitions are left untouched. Returns the stored row and document counts per source and month.
    """
    month_indexes = range(
        first.year * 12 + first.month - 1, last.year * 12 + last.month + 1
    )
    if len(month_indexes) < 2:
        raise ValueError(f"the range from {first} to {last} holds no month")
    *months, next_month = [
        date(index // 12, index % 12 + 1, 1) for index in month_indexes
    ]
    start, end = (
        F.lit(f"{day}T00:00:00Z").cast("timestamp") for day in (months[0], next_month)
    )

    in_range_df = rebuilt_df.filter(
        (F.col("ingested_at") >= start) & (F.col("ingested_at") < end)
    )
    replace_partitions(
        _with_month(in_range_df),
        table_path,
        _PARTITION_COLUMNS,
        [str(m) for m in months],
    )

    was_rebuilt = F.col("month_start").between(months[0], months[-1]).alias("rebuilt")
    return (
        read_by_month(rebuilt_df.sparkSession, table_path)
        .groupBy(*_PARTITION_COLUMNS, was_rebuilt)
        .agg(
            F.count("*").alias("n_rows"), F.count_distinct("doc_id").alias("n_doc_ids")
        )
    )
