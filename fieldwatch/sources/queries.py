"""Named queries that parse responses and store tables."""

from pyspark.sql import DataFrame, SparkSession
from fieldwatch.sources.scratch import create_scratch_folder
from fieldwatch.sources.tables import load, read_table, replace_table


def _write_and_read_back(df: DataFrame) -> DataFrame:
    path = create_scratch_folder(df.sparkSession).uri
    replace_table(df, path)
    return read_table(df.sparkSession, path)


def paper_payload_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the feeds verbatim, malformed ones included, and read the archive back."""
    return _write_and_read_back(load(spark, tables_dir, "paper_feeds"))


def repo_payload_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the search responses verbatim, unused fields included, and read the archive back."""
    return _write_and_read_back(load(spark, tables_dir, "repo_pages"))


def raw_snapshot_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the raw repositories, counting rows during the write, and read the snapshot back."""
    return _write_and_read_back(load(spark, tables_dir, "raw_repos"))


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the stored document table."""
    return load(spark, tables_dir, "research_docs")
