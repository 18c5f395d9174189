"""Schemas and loaders for the input tables of the training-data queries."""

from pyspark.sql import DataFrame, SparkSession

from fieldwatch.sources.tables import (
    read_merged_table,
    resolve_table_folder,
    table_path,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "host_seeds": "host string, trusted boolean",
}


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the named table from `tables_dir` with its declared schema."""
    return read_merged_table(spark, table_path(tables_dir, name), SCHEMAS[name])


def load_if_present(
    spark: SparkSession, tables_dir: str, name: str
) -> DataFrame | None:
    is_present = resolve_table_folder(spark, table_path(tables_dir, name)).exists()
    return load(spark, tables_dir, name) if is_present else None
