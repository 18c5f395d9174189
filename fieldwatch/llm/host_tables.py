"""Apply a Python function to parsed pages with access to each host's token table.

A join would duplicate a host's table for every page. Instead, each task receives it once: by
broadcast if the tables are small in total, and otherwise as a single row sorted before the pages.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from fieldwatch.llm.batches import to_bytes_list
from fieldwatch.session import get_shuffle_partitions
from fieldwatch.sources.scratch import ScratchTable

_PAGE_BATCH_SIZE = 200
_HOST_CACHE_SIZE = 256
_PAGES_PER_SALT = 1000


def map_pages(
    rows: DataFrame,
    host_tables: ScratchTable,
    entry_type: type,
    func: Callable,
    return_type: str,
) -> DataFrame:
    """Replace each row's `page` struct with a `result` column computed by `func(page, tokens)`.

    `host_tables` has one row per `host`, whose `tokens` map keys to the fields of `entry_type`.
    Both arguments to `func` are dictionaries; the second is empty if the host has no table.
    """
    passthrough_schema = rows.drop("page").schema
    result_field = StructField("result", DataType.fromDDL(return_type))
    arrow_type = to_arrow_type(result_field.dataType)
    broadcast_tables = None
    if host_tables.is_small():
        broadcast_tables = rows.sparkSession.sparkContext.broadcast(
            host_tables.rows.toArrow()
        )
    else:
        rows = colocate_with_host_tables(rows, host_tables.rows)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens_by_host = (
            _index_by_host(broadcast_tables.value) if broadcast_tables else {}
        )
        get_tokens = lru_cache(_HOST_CACHE_SIZE)(
            lambda host: _tokens_to_dict(tokens_by_host.get(host), entry_type)
        )
        for batch in _split_batches(batches):
            is_page, results = batch["page"].is_valid(), []
            pages = batch.filter(is_page)
            records = _iter_records(pages["page"])
            for i, (host, has_page) in enumerate(
                zip(to_bytes_list(batch["host"]), is_page.to_pylist())
            ):
                if has_page:
                    results.append(func(next(records), get_tokens(host)))
                else:
                    tokens_by_host = {host: batch["tokens"][i]}
            yield pages.select(passthrough_schema.names).append_column(
                "result", pa.array(results, arrow_type)
            )

    return rows.mapInArrow(
        process_partition, StructType([*passthrough_schema, result_field])
    )


def colocate_with_host_tables(rows: DataFrame, host_tables: DataFrame) -> DataFrame:
    """Co-partition rows and host tables, sorting each table first. Only skewed hosts are salted."""
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    n_salts = F.least(
        F.ceil(F.count("*") / _PAGES_PER_SALT), F.lit(n_partitions)
    ).alias("n_salts")
    # Hosts beyond the limit each hold under 1% of a partition's rows, so they need no salting.
    skewed_hosts = (
        rows.groupBy(F.xxhash64("host").alias("host_hash"))
        .agg(n_salts)
        .where("n_salts > 1")
        .orderBy(F.desc("n_salts"), "host_hash")
        .limit(100 * n_partitions)
    )

    def add_salt_counts(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("host_hash", F.xxhash64("host"))
        return hashed_df.join(F.broadcast(skewed_hosts), "host_hash", "left").fillna(
            {"n_salts": 1}
        )

    page_salt = F.pmod(F.xxhash64("page_id", "page.keys"), "n_salts").alias("salt")
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt")
    replicated_tables = add_salt_counts(host_tables).select(
        "host", "tokens", exploded_salts
    )
    return (
        add_salt_counts(rows)
        .select(*rows.columns, page_salt)
        .unionByName(replicated_tables, allowMissingColumns=True)
        .repartition(n_partitions, "host", "salt")
        .sortWithinPartitions("host", F.isnull("tokens"))
        .drop("salt")
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _PAGE_BATCH_SIZE)
            for start in range(0, len(batch), _PAGE_BATCH_SIZE)
        )


def _index_by_host(host_tables: pa.Table) -> dict[bytes, pa.MapScalar]:
    return dict(zip(to_bytes_list(host_tables["host"]), host_tables["tokens"]))


def _tokens_to_dict(tokens: pa.MapScalar | None, entry_type: type) -> dict:
    if tokens is None:
        return {}
    keys, values = tokens.values.flatten()
    return dict(
        zip(
            _to_python_list(keys),
            map(entry_type, *map(_to_python_list, values.flatten())),
        )
    )


def _iter_records(structs: pa.StructArray) -> Iterator[dict]:
    names = [field.name for field in structs.type]
    return (
        dict(zip(names, values))
        for values in zip(*map(_to_python_list, structs.flatten()))
    )


def _to_python_list(column: pa.Array) -> list:
    """Convert a null-free column to a Python list, several times faster than `to_pylist`."""
    if pa.types.is_list(column.type):
        items = _to_python_list(column.flatten())
        offsets = column.offsets.to_numpy()
        return [
            items[start:end] for start, end in pairwise((offsets - offsets[0]).tolist())
        ]
    return column.to_numpy(zero_copy_only=False).tolist()
