"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

A written table cuts lineage and outlives lost executors, as a checkpoint does. It also has a true
size and separate columns, so later joins are planned on facts and read only what they need.
"""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps
from pathlib import Path
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from fieldwatch.session import default_settings, get_shuffle_partitions
from fieldwatch.sources.folders import Folder, OwnFolder

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 16 * 1024**2

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_RUN_FOLDER = f"fieldwatch-{uuid.uuid4().hex}"
_CREATE_LOCK = Lock()
_STEP_SCRATCH_FOLDERS: ContextVar[list[OwnFolder]] = ContextVar(
    "scratch folders of the running step"
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{Path(tempfile.gettempdir()).resolve()}"


def create_scratch_folder(spark: SparkSession) -> OwnFolder:
    """Return a new path on shared storage that is deleted when the application exits."""
    scratch_root = Folder(spark, _get_scratch_root(spark))
    with _CREATE_LOCK:
        if not (scratch_root / _RUN_FOLDER).exists():
            scratch_root.claim(_RUN_FOLDER).create_until_exit()
    return scratch_root.claim(f"{_RUN_FOLDER}/{uuid.uuid4().hex}")


@dataclass(frozen=True)
class ScratchTable:
    """A DataFrame materialized to shared storage, with the metrics observed during the write."""

    rows: DataFrame
    metrics: dict[str, Any]
    folder: OwnFolder

    @property
    def n_rows(self) -> int:
        return self.metrics["n_rows"]

    def is_small(self) -> bool:
        """Return whether the row count and estimated in-memory size are within broadcast limits.

        File size is a poor estimate because repeated values compress very well.
        """
        return (
            self.n_rows <= MAX_BROADCAST_ROWS and self._n_bytes() <= MAX_BROADCAST_BYTES
        )

    def _n_bytes(self) -> int:
        if "n_bytes" not in self.metrics:
            row_bytes = _estimate_row_bytes(self.rows)
            is_fixed_width = isinstance(row_bytes, int)
            total_bytes = (
                row_bytes * self.n_rows
                if is_fixed_width
                else self.rows.agg(F.sum(row_bytes)).first()[0]
            )
            self.metrics["n_bytes"] = total_bytes
        return self.metrics["n_bytes"] or 0

    def drop(self) -> None:
        """Delete the table's files early. `rows` cannot be read afterwards."""
        self.folder.remove()


def scratch_table(frame: DataFrame, **metrics: Column) -> ScratchTable:
    """Materialize `frame`, observing its row count and any extra `metrics` during the write."""
    spark = frame.sparkSession
    folder = create_scratch_folder(spark)
    _STEP_SCRATCH_FOLDERS.get([]).append(folder)
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    frame.observe(
        observation, F.count("*").alias("n_rows"), *metric_exprs
    ).write.parquet(folder.uri)
    materialized_df = spark.read.schema(frame.schema).parquet(folder.uri)
    return ScratchTable(materialized_df, observation.get, folder)


def sized_table(frame: DataFrame, **metrics: Column) -> ScratchTable:
    """Like `scratch_table`, but estimate in-memory size during the write for broadcast checks."""
    return scratch_table(
        frame, n_bytes=F.sum(F.lit(_estimate_row_bytes(frame))), **metrics
    )


def _estimate_row_bytes(frame: DataFrame) -> Column | int:
    quoted_names = ["`" + name.replace("`", "``") + "`" for name in frame.columns]
    return sum(
        _estimate_value_bytes(F.col(name), field.dataType)
        for name, field in zip(quoted_names, frame.schema)
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's in-memory size in bytes. Fixed-width types return a plain int."""
    match data_type:
        case StringType() | BinaryType():
            return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 8
        case StructType():
            return sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case MapType():
            key_bytes = _estimate_value_bytes(
                F.map_keys(value), ArrayType(data_type.keyType)
            )
            return key_bytes + _estimate_value_bytes(
                F.map_values(value), ArrayType(data_type.valueType)
            )
        case ArrayType():
            header_bytes = F.lit(16).cast("long")
            element_type = data_type.elementType
            total_bytes = F.aggregate(
                value,
                header_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            )
            return F.coalesce(total_bytes, header_bytes)
        case _:
            return 8


def write_bucketed_table(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Write `frame` bucketed and sorted by `keys`, so later joins on them do not reshuffle it."""
    spark = frame.sparkSession
    folder = create_scratch_folder(spark)
    n_buckets = get_shuffle_partitions(spark)
    _STEP_SCRATCH_FOLDERS.get([]).append(folder)
    table_name = f"fieldwatch_{folder.name}"
    writer = (
        frame.repartition(n_buckets, *keys)
        .write.bucketBy(n_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(table_name, "parquet", path=folder.uri)
    try:
        return spark.table(table_name)
    finally:
        # The plan retains the bucket spec, and dropping an external table leaves its files intact.
        spark.sql(f"DROP TABLE {table_name}")


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager:
    """Return a context that deletes shuffle files after each write, to limit peak disk usage."""
    return default_settings(spark, _SHUFFLE_CLEANUP_CONF)


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to scratch storage so downstream steps can reuse it without recomputation."""
    return scratch_table(frame).rows


def frees_scratch[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate `step` to materialize its result and drop its intermediate scratch tables."""

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        scratch_folders: list[OwnFolder] = []
        token = _STEP_SCRATCH_FOLDERS.set(scratch_folders)
        try:
            result_df = materialize(step(*args, **kwargs))
            result_folder = scratch_folders.pop()
        finally:
            _STEP_SCRATCH_FOLDERS.reset(token)
            for folder in scratch_folders:
                folder.remove()
        _STEP_SCRATCH_FOLDERS.get([]).append(result_folder)
        return result_df

    return wrapper


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Materialize the "one" side of a many-to-one join, such as per-group totals.

    It is broadcast only if it is small enough. Otherwise, materializing it still lets AQE split
    skewed partitions on the other side, which it cannot do when joining directly to an aggregation.
    """
    table = sized_table(frame)
    return F.broadcast(table.rows) if table.is_small() else table.rows


def ensure_min_partitions(materialized_df: DataFrame) -> DataFrame:
    """Repartition a materialized table to the default parallelism if it has fewer files than that.

    Spark sizes tasks by input bytes, which gives too few tasks for a step that explodes its rows.
    """
    n_cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    return (
        materialized_df.repartition(n_cores)
        if len(materialized_df.inputFiles()) < n_cores
        else materialized_df
    )
