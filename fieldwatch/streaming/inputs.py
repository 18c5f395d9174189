"""Streaming sources that read folders of Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldwatch.schemas import INPUT_TABLES
from fieldwatch.sources.scratch import create_scratch_folder
from fieldwatch.sources.tables import (
    is_upsertable,
    load,
    resolve_table_folder,
    table_path,
)

FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the existing and newly arriving Parquet files under `path`.

    Upsertable tables are rejected because the file source does not see their changes as new files.
    """
    if is_upsertable(spark, path):
        raise ValueError(
            f"{path} is changed in place; stream the rows that are merged into it"
        )
    # By default Spark skips a file that is a week older than the newest one it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def replay_as_stream(
    spark: SparkSession, tables_dir: str, table_name: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored input table as a stream of about `n_batches` micro-batches.

    A table that is upsertable or has too few files is first rewritten to a scratch folder.
    """
    df = load(spark, tables_dir, table_name)
    path = resolve_table_folder(spark, table_path(tables_dir, table_name)).uri
    n_files = len(df.inputFiles())
    if n_files < n_batches or is_upsertable(spark, path):
        path = create_scratch_folder(spark).uri
        rows_per_file = math.ceil(df.count() / n_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        n_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    return read_file_stream(
        spark, path, INPUT_TABLES[table_name], math.ceil(n_files / n_batches)
    )
