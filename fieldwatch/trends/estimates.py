"""Approximate distinct counts and quantiles, using sketches that stay small for any group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.text import clean_author_names, distinct_labels, or_empty
from fieldwatch.functions.times import month_start
from fieldwatch.history.repos import get_latest_snapshots
from fieldwatch.history.stars import get_star_snapshots
from fieldwatch.operators.documents import rows_with_timestamp

QUANTILES = (0.5, 0.9, 0.99)

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def _approx_quantile_columns(column: str, aliases: Sequence[str]) -> list[Column]:
    quantiles = F.percentile_approx(column, QUANTILES, _QUANTILE_ACCURACY)
    return [quantiles[i].alias(alias) for i, alias in enumerate(aliases)]


def estimate_active_authors(raw_papers: DataFrame) -> DataFrame:
    """Estimate the distinct authors in each category per month, per year and overall (`all`).

    HyperLogLog sketches are built once per month, then unioned for the longer periods.
    """
    month = F.col("month").cast("string")
    periods = F.array(
        *[F.substring_index(month, "-", n_parts) for n_parts in (2, 1)], F.lit("all")
    )
    return (
        raw_papers.filter(F.col("published_ts").isNotNull())
        .withColumn("month", month_start("published_ts"))
        .withColumn("category", F.explode(distinct_labels("categories")))
        .withColumn("author", F.explode(clean_author_names("authors")))
        .groupBy("category", "month")
        .agg(F.hll_sketch_agg("author", _HLL_LG_CONFIG_K).alias("sketch"))
        .withColumn("period", F.explode(periods))
        .groupBy("category", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_authors"))
    )


def estimate_star_quantiles(raw_repos: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of current star counts per programming language."""
    return (
        get_latest_snapshots(
            get_star_snapshots(raw_repos), "stargazers_count", "language"
        )
        .groupBy(or_empty("language").alias("language"))
        .agg(
            F.count("*").alias("n_repos"),
            *_approx_quantile_columns("stargazers_count", ["p50", "p90", "p99"]),
        )
    )


def estimate_discovery_lag(documents: DataFrame) -> DataFrame:
    """Estimate percentiles of seconds from publication to first ingestion, by discovery month."""
    lag_micros = F.unix_micros(F.min("ingested_at")) - F.unix_micros(
        F.min("published_at")
    )
    aliases = ["p50_seconds", "p90_seconds", "p99_seconds"]
    return (
        rows_with_timestamp(documents)
        .groupBy("source", "doc_id")
        .agg(
            month_start(F.min("ingested_at")).alias("month_start"),
            F.floor(lag_micros.cast("decimal(20)") / 1_000_000)
            .cast("long")
            .alias("lag"),
        )
        .groupBy("source", "month_start")
        .agg(F.count("*").alias("n_docs"), *_approx_quantile_columns("lag", aliases))
    )
