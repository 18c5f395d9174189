"""Change detection between paper versions and between builds of the document table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.addresses import extract_paper_number
from fieldwatch.functions.text import clean_author_names, or_empty, primary_category
from fieldwatch.functions.values import digest
from fieldwatch.operators.documents import rows_with_source_id
from fieldwatch.operators.ranking import max_row_per_key

# Version suffix, limited to nine digits so that it fits in an int.
_VERSION_PATTERN = r"v([0-9]{1,9})\z"


def _parse_paper_versions(raw_papers: DataFrame) -> DataFrame:
    """Keep rows with a paper number and parse it into `paper_id` and `version` (default 1)."""
    paper_number = F.col("number")
    parsed_version = F.regexp_extract(paper_number, _VERSION_PATTERN, 1).try_cast("int")
    return (
        raw_papers.withColumn("number", extract_paper_number("id"))
        .filter(paper_number != "")
        .withColumn("paper_id", F.regexp_replace(paper_number, _VERSION_PATTERN, ""))
        .withColumn("version", F.coalesce(parsed_version, F.lit(1)))
    )


def versions(raw_papers: DataFrame) -> DataFrame:
    """Summarize each paper's versions, latest title, time span and distinct abstract count."""
    abstract_hash = F.when(F.col("abstract") != "", digest("abstract"))
    entries = _parse_paper_versions(raw_papers).withColumn("abstract", abstract_hash)
    return entries.groupBy("paper_id").agg(
        F.count_distinct("version").alias("n_versions"),
        F.max("version").alias("latest_version"),
        F.max(F.struct("version", "ingested_at", "title"))["title"].alias("title"),
        F.min("published_ts").alias("first_published"),
        F.max("updated_ts").alias("last_updated"),
        F.count_distinct("abstract").alias("n_abstracts"),
    )


def compute_version_changes(raw_papers: DataFrame) -> DataFrame:
    """Compare each version of a paper with the previous available version.

    This helps readers decide which revisions to review. Each version is deduplicated to its most
    recently ingested row.
    """
    snapshots = _parse_paper_versions(raw_papers).select(
        "paper_id",
        "version",
        "ingested_at",
        F.col("updated_ts").alias("revised_at"),
        "title",
        "abstract",
        or_empty(primary_category("categories")).alias("category"),
        F.sort_array(clean_author_names("authors")).alias("authors"),
    )

    def previous(column: str) -> Column:
        return F.lag(column).over(Window.partitionBy("paper_id").orderBy("version"))

    compared_columns = ("title", "abstract", "category")
    changes = max_row_per_key(
        snapshots, ["paper_id", "version"], ["ingested_at"]
    ).select(
        "paper_id",
        "version",
        previous("version").alias("previous_version"),
        "revised_at",
        *[
            (F.col(name) != previous(name)).alias(f"{name}_changed")
            for name in compared_columns
        ],
        F.array_except("authors", previous("authors")).alias("authors_added"),
        F.array_except(previous("authors"), "authors").alias("authors_removed"),
    )
    return changes.filter(F.col("previous_version").isNotNull())


def diff_documents(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the documents that were `added`, `removed` or `changed` between two document tables.

    A document has changed if some combination of title, body and tags appears in only one table.
    """

    def hash_contents(documents: DataFrame, is_new: bool) -> DataFrame:
        content_hash = digest("title", "body_text", "tags").alias("content")
        return rows_with_source_id(documents).select(
            "doc_id", content_hash, F.lit(is_new).alias("is_new")
        )

    n_old = F.col("n_old_rows")
    n_new = F.col("n_new_rows")
    change_kind = (
        F.when(n_old == 0, "added").when(n_new == 0, "removed").otherwise("changed")
    )
    return (
        hash_contents(old_df, False)
        .unionByName(hash_contents(new_df, True))
        .groupBy("doc_id", "content")
        .agg(
            F.count_if(~F.col("is_new")).alias("n_old"),
            F.count_if("is_new").alias("n_new"),
        )
        .groupBy("doc_id")
        .agg(
            F.sum("n_old").alias("n_old_rows"),
            F.sum("n_new").alias("n_new_rows"),
            F.bool_or(F.least("n_old", "n_new") == 0).alias("differs"),
        )
        .filter("differs")
        .select("doc_id", change_kind.alias("change_kind"), n_old, n_new)
    )
