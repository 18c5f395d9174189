"""Read, upsert and replace Parquet tables without exposing partial writes.

Spark's overwrite mode clears the target before writing, so a failed job loses the table. Here the
new version is staged in `_<name>.versions` next to the table and swapped in once complete. The
previous version is kept there for rollback; expiring it is left to storage lifecycle policies.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldwatch.functions.values import typed_literal
from fieldwatch.schemas import INPUT_TABLES
from fieldwatch.sources.folders import Folder, OwnFolder

MAX_CONFIG_ROWS = 50_000

# A delta row with this flag set deletes its key from the table.
TOMBSTONE_COLUMN = "is_withdrawn"

_BACKUP_PREFIX = "retired-"
_DELTAS_DIR = "_amendments"
_DELTA_COLUMN = "amendment"


def table_path(tables_dir: str, table_name: str) -> str:
    return f"{tables_dir}/{table_name}.parquet"


def load(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read one of the `INPUT_TABLES` from `tables_dir` with its declared schema."""
    return read_merged_table(
        spark, table_path(tables_dir, table_name), INPUT_TABLES[table_name]
    )


def load_raw_tables(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw papers and raw repositories tables from `tables_dir`."""
    return load(spark, tables_dir, "raw_papers"), load(spark, tables_dir, "raw_repos")


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table via `read_merged_table`. Given a schema, select its columns; all must exist."""
    df = read_merged_table(spark, path)
    return df if schema is None else df.select(*schema.names)


def read_merged_table(
    spark: SparkSession, path: str, declared_schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table with its deltas applied (merge-on-read). All table readers use this."""
    folder = resolve_table_folder(spark, path)
    base_df = (
        spark.read.schema(declared_schema) if declared_schema else spark.read
    ).parquet(folder.uri)
    if not (
        _has_deltas_dir(folder) and (folder / _DELTAS_DIR).holds(f"*/{_DELTA_COLUMN}=*")
    ):
        return base_df
    [keys_dir] = (folder / _DELTAS_DIR).child_names()
    keys = keys_dir.split("+")
    delta_schema = (
        f"{base_df.schema.toDDL()}, {TOMBSTONE_COLUMN} boolean, {_DELTA_COLUMN} int"
    )
    deltas_df = spark.read.schema(delta_schema).parquet(
        (folder / _DELTAS_DIR / keys_dir).uri
    )
    latest_row = F.max_by(
        F.struct(*deltas_df.drop(*keys).columns), _DELTA_COLUMN
    ).alias("row")
    latest_df = deltas_df.groupBy(*keys).agg(latest_row).select(*keys, "row.*")
    upserts_df = latest_df.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True)).select(
        *base_df.columns
    )
    return upserts_df.unionByName(base_df.join(deltas_df, keys, "left_anti"))


def resolve_table_folder(spark: SparkSession, path: str) -> Folder:
    """Return the folder at `path`, or the table's latest backup if a swap was interrupted."""
    table = Folder(spark, path)
    if table.exists():
        return table
    backups = [
        name
        for name in _get_versions_folder(table).child_names()
        if name.startswith(_BACKUP_PREFIX)
    ]
    return _get_versions_folder(table) / backups[-1] if backups else table


def collect_config_rows(config_df: DataFrame) -> list[Row]:
    """Collect a config table, such as a vocabulary, raising if it exceeds `MAX_CONFIG_ROWS`."""
    rows = config_df.take(MAX_CONFIG_ROWS + 1)
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"a settings table may hold at most {MAX_CONFIG_ROWS} rows")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python dicts, such as a job report or its required headings."""
    return spark.tvf.inline(typed_literal(rows, f"array<struct<{schema_ddl}>>"))


def replace_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    n_files: int | None = None,
) -> int:
    """Replace the table at `path` and return the row count. `df` may read from the same table.

    The existing partitioning of `df` is preserved unless `n_files` sets a fixed number of files.
    """
    observation = Observation()
    output_df = df if n_files is None else df.repartition(n_files)
    with replacing(df.sparkSession, path) as staging:
        observed_df = output_df.observe(observation, F.count("*").alias("n_rows"))
        observed_df.write.partitionBy(*partition_by).parquet(staging.uri)
    return observation.get["n_rows"]


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[Folder]:
    """Yield a staging folder that replaces `path` if the block exits without an error."""
    table = Folder(spark, path)
    with _staging_folder(table) as staging:
        yield staging
        _swap_folders(
            staging,
            table,
            _get_versions_folder(table) / _generate_version_name(_BACKUP_PREFIX),
        )


def upsert_rows(updates_df: DataFrame, path: str, *keys: str) -> None:
    """Upsert `updates_df` into an existing table, matching on `keys`.

    The rows are committed as one delta folder inside the table, so `read_merged_table` sees all or
    none of them. Base files are untouched, so a plain Parquet reader still sees a consistent but
    stale snapshot. An empty input is a no-op.
    """
    deltas_folder = (
        resolve_table_folder(updates_df.sparkSession, path)
        / _DELTAS_DIR
        / "+".join(keys)
    )
    observation = Observation()
    with _staging_folder(Folder(updates_df.sparkSession, path)) as staging:
        updates_df.observe(observation, F.count("*").alias("n_rows")).write.parquet(
            staging.uri
        )
        if observation.get["n_rows"]:
            staging.move_to(
                deltas_folder / f"{_DELTA_COLUMN}={len(deltas_folder.child_names())}"
            )


def replace_upsertable_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> int:
    """Like `replace_table`, but mark the table as upsertable, so readers must merge its deltas."""
    n_rows = replace_table(df, path, partition_by=partition_by)
    (Folder(df.sparkSession, path) / _DELTAS_DIR).create()
    return n_rows


def is_upsertable(spark: SparkSession, path: str) -> bool:
    return _has_deltas_dir(resolve_table_folder(spark, path))


def _has_deltas_dir(table: Folder) -> bool:
    return table.is_folder() and (table / _DELTAS_DIR).exists()


def get_delta_size_ratio(spark: SparkSession, path: str) -> float:
    """Return the fraction of a table's bytes stored in deltas. Rewriting the table compacts them."""
    table = resolve_table_folder(spark, path)
    deltas_folder = table / _DELTAS_DIR
    if not deltas_folder.exists():
        return 0.0
    return deltas_folder.size_in_bytes() / max(table.size_in_bytes(), 1)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, str],
    partition_values: Sequence[str],
) -> None:
    """Overwrite the partitions of a two-level table whose inner value is in `partition_values`.

    Unlike dynamic partition overwrite, this also clears partitions for which `df` has no rows.
    """
    table = Folder(df.sparkSession, path)
    outer_col, inner_col = partition_by
    backup = _get_versions_folder(table) / _generate_version_name("partitions-")
    with _staging_folder(table) as staging:
        df.write.partitionBy(outer_col, inner_col).parquet(staging.uri)
        child_names = {*table.child_names(), *staging.child_names()}
        for outer_partition in sorted(
            name for name in child_names if name.startswith(f"{outer_col}=")
        ):
            for value in partition_values:
                partition = f"{outer_partition}/{inner_col}={value}"
                _swap_folders(
                    staging / partition, table / partition, backup / partition
                )


def _get_versions_folder(table: Folder) -> Folder:
    # Spark skips names that begin with an underscore, unless they look like a partition.
    return table.parent / f"_{table.name.replace('=', '-')}.versions"


def _generate_version_name(prefix: str) -> str:
    return f"{prefix}{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


@contextmanager
def _staging_folder(table: Folder) -> Iterator[OwnFolder]:
    staging = _get_versions_folder(table).claim(_generate_version_name("staged-"))
    try:
        yield staging
    finally:
        staging.remove()


def _swap_folders(staging: Folder, target: Folder, backup: Folder) -> None:
    if target.exists():
        target.move_to(backup)
    if staging.exists():
        staging.move_to(target)
