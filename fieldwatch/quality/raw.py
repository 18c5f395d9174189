"""Data quality checks and daily ingestion metrics for the raw tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.addresses import extract_paper_number
from fieldwatch.functions.text import is_blank, or_empty
from fieldwatch.functions.times import utc_date
from fieldwatch.functions.values import any_of, digest
from fieldwatch.operators.documents import raw_rows_with_id
from fieldwatch.sources.responses import PAPER_FEEDS, REPO_PAGES, ResponseFormat


def _count_check_failures(
    raw_df: DataFrame,
    response_format: ResponseFormat,
    missing_id: Column,
    missing_text: Column,
) -> DataFrame:
    date_pairs = [
        (or_empty(name), F.col(f"{name}_ts")) for name in response_format.date_columns
    ]
    checks = {
        "no_id": missing_id,
        "no_text": missing_text,
        "missing_date": any_of(text == "" for text, _ in date_pairs),
        "unparsed_date": any_of(
            (text != "") & parsed.isNull() for text, parsed in date_pairs
        ),
        "future_date": any_of(
            parsed > F.col("ingested_at") for _, parsed in date_pairs
        ),
    }
    distinct_df = (
        raw_df.withColumns({"row": digest(*raw_df.columns), **checks})
        .groupBy("row", *checks)
        .agg(F.count("*").alias("n_copies"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n_copies"))), F.lit(0))

    n_rows = count_rows_where(F.lit(True))
    return (
        distinct_df.agg(
            n_rows.alias("n_rows"),
            *[count_rows_where(F.col(name)).alias(name) for name in checks],
            (n_rows - F.count("*")).alias("extra_copy"),
        )
        .unpivot("n_rows", None, "check_name", "n_failed")
        .select(
            F.lit(response_format.source).alias("source"),
            "check_name",
            "n_rows",
            "n_failed",
        )
    )


def failed_checks(raw_papers: DataFrame, raw_repos: DataFrame) -> DataFrame:
    """Count the failing rows per raw table and check. Each table is scanned once."""
    paper_failures_df = _count_check_failures(
        raw_papers,
        PAPER_FEEDS,
        extract_paper_number("id") == "",
        is_blank("title") & is_blank("abstract"),
    )
    repo_failures_df = _count_check_failures(
        raw_repos,
        REPO_PAGES,
        F.col("id") == "",
        is_blank("repo_name") & is_blank("description"),
    )
    return paper_failures_df.unionByName(repo_failures_df)


def daily_yield(raw_papers: DataFrame, raw_repos: DataFrame) -> DataFrame:
    """Count rows, runs, distinct ids, new ids and cumulative ids per source and fetch date."""
    columns = [
        "source",
        "id",
        "ingested_at",
        utc_date("ingested_at").alias("fetch_date"),
    ]
    fetched_df = raw_rows_with_id(
        raw_papers.select(*columns).unionByName(raw_repos.select(*columns))
    )
    volume_df = fetched_df.groupBy("source", "fetch_date").agg(
        F.count("*").alias("n_rows"), F.count_distinct("ingested_at").alias("n_runs")
    )
    # Both windows have at most one row per day in each partition, which bounds partition size.
    first_seen_date = F.min("fetch_date").over(Window.partitionBy("source", "id"))
    cumulative_window = Window.partitionBy("source").orderBy("fetch_date")
    id_counts_df = (
        fetched_df.select("source", "id", "fetch_date")
        .distinct()
        .withColumn("is_new", F.col("fetch_date") == first_seen_date)
        .groupBy("source", "fetch_date")
        .agg(F.count("*").alias("n_ids"), F.count_if("is_new").alias("n_new_ids"))
        .withColumn("n_ids_so_far", F.sum("n_new_ids").over(cumulative_window))
    )
    return volume_df.join(id_counts_df, ["source", "fetch_date"])
