"""Table counts and previews. Counts use partial aggregation, so a skewed source is cheap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.text import is_blank
from fieldwatch.operators.documents import lacks_text

ALL_SOURCES = "all"
PREVIEW_COLUMNS = ("source", "doc_id", "title")
PREVIEW_ROWS = 5


def total(df: DataFrame) -> DataFrame:
    """Return a single row with the row count, which is 0 for an empty table."""
    return df.agg(F.count("*").alias("n_rows"))


def per_source(df: DataFrame) -> DataFrame:
    """Count the rows per source. Sources with no rows are omitted."""
    return df.groupBy("source").agg(F.count("*").alias("n_rows"))


def cleaning_stats(uncleaned_df: DataFrame) -> DataFrame:
    """Count, per source, rows kept and dropped by cleaning, and kept rows missing a title or body."""
    has_text = ~lacks_text()
    return uncleaned_df.groupBy("source").agg(
        F.count("*").alias("n_before"),
        F.count_if(has_text).alias("n_after"),
        F.count_if(~has_text).alias("n_dropped"),
        F.count_if(has_text & is_blank("title")).alias("n_no_title"),
        F.count_if(has_text & is_blank("body_text")).alias("n_no_body"),
    )


def count_by_source(documents: DataFrame) -> DataFrame:
    """Count rows and distinct documents per source, adding a total row even for an empty table."""
    per_doc_df = documents.groupBy("source", "doc_id").agg(
        F.count("*").alias("n_copies")
    )
    n_rows = F.coalesce(F.sum("n_copies"), F.lit(0)).alias("n_rows")
    per_source_df = per_doc_df.groupBy("source").agg(
        n_rows, F.count("doc_id").alias("n_doc_ids")
    )
    total_df = per_doc_df.agg(n_rows, F.count_distinct("doc_id").alias("n_doc_ids"))
    return per_source_df.select(F.lit(False).alias("is_total"), "*").unionByName(
        total_df.withColumns({"is_total": F.lit(True), "source": F.lit(ALL_SOURCES)})
    )


def preview(
    df: DataFrame, columns: Sequence[str] = PREVIEW_COLUMNS, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `n` rows, sorted by the selected columns so the preview is deterministic."""
    return df.select(*columns).orderBy(*columns).limit(n)
