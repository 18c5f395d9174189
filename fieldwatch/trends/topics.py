"""Weekly volume trends for topics and keywords."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.times import (
    epoch_day,
    epoch_day_to_timestamp,
    add_days,
    week_start,
)
from fieldwatch.operators.documents import rows_with_timestamp
from fieldwatch.operators.ranking import max_timestamp_literal
from fieldwatch.operators.topics import (
    explode_topics,
    explode_topics_with_total,
    explode_all_topics,
    matched_keywords,
)
from fieldwatch.schemas import PAPERS_SOURCE, REPOS_SOURCE
from fieldwatch.sources.scratch import materialize
from fieldwatch.vocabulary import Vocabulary

_CORRELATION_EPSILON = 1e-9


def compute_weekly_volume(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute new document count, share and four-week moving average per topic, source and week.

    Every week from the first publication to the last gets a row, even if it has no documents.
    """
    week = week_start("published_at").alias("week_start")
    counts = materialize(
        rows_with_timestamp(documents)
        .select("doc_id", "source", week, explode_topics_with_total(vocabulary))
        .groupBy("topic", "source", "week_start")
        .agg(F.count_distinct("doc_id").alias("n_docs"))
    )
    totals = (
        counts.filter(F.isnull("topic"))
        .drop("topic")
        .withColumnRenamed("n_docs", "n_all")
    )
    week_start_day = F.unix_date("week_start")
    all_weeks = F.sequence(F.min(week_start_day), F.max(week_start_day), F.lit(7))
    grid = (
        totals.agg(F.collect_set("source").alias("sources"), all_weeks.alias("days"))
        .withColumn("day", F.explode("days"))
        .select(
            F.explode("sources").alias("source"),
            F.date_from_unix_date("day").alias("week_start"),
        )
        .select(explode_all_topics(vocabulary), "*")
    )
    rolling_window = (
        Window.partitionBy("topic", "source").orderBy("week_start").rowsBetween(-3, 0)
    )
    return (
        grid.join(totals, ["source", "week_start"], "left")
        .join(counts, ["topic", "source", "week_start"], "left")
        .select(*counts.columns, "n_all")
        .fillna(0)
        .withColumn("share", F.try_divide("n_docs", "n_all"))
        .withColumn("mean_4_weeks", F.sum("n_docs").over(rolling_window) / 4)
    )


def momentum(
    documents: DataFrame,
    vocabulary: Vocabulary,
    days: int = 28,
    sources: DataFrame | None = None,
) -> DataFrame:
    """Rank each source's topics by share growth in the last `days` days versus the prior period.

    Add-one smoothing keeps the momentum finite for topics without documents. If already available,
    pass the documents' `sources`, each with its latest `ingested_at`.
    """
    sources = documents if sources is None else sources
    now = max_timestamp_literal(sources)
    published = F.col("published_at")
    counts = (
        rows_with_timestamp(documents)
        .filter((published > add_days(now, -2 * days)) & (published <= now))
        .withColumn("is_recent", published > add_days(now, -days))
        .select("source", "doc_id", "is_recent", explode_topics_with_total(vocabulary))
        .distinct()
        .groupBy("source", "topic")
        .agg(
            F.count_if("is_recent").alias("n_recent"),
            F.count_if(~F.col("is_recent")).alias("n_prior"),
        )
    )
    grid = (
        sources.select("source")
        .distinct()
        .select("source", explode_all_topics(vocabulary))
    )
    source_window = Window.partitionBy("source")
    overall_growth = F.max(F.when(F.isnull("topic"), F.col("growth"))).over(
        source_window
    )
    return (
        counts.unionByName(grid, allowMissingColumns=True)
        .groupBy("source", "topic")
        .agg(F.max("n_recent").alias("n_recent"), F.max("n_prior").alias("n_prior"))
        .fillna(0)
        .withColumn("growth", (F.col("n_recent") + 1) / (F.col("n_prior") + 1))
        .withColumn("momentum", F.col("growth") / F.coalesce(overall_growth, F.lit(1)))
        .filter(F.col("topic").isNotNull())
        .withColumn(
            "place",
            F.row_number().over(source_window.orderBy(F.desc("growth"), "topic")),
        )
        .drop("growth")
    )


def detect_bursts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    baseline_weeks: int = 8,
    min_docs: int = 3,
    min_ratio: float = 2.0,
) -> DataFrame:
    """Find the weeks when a keyword's document count is at least `min_ratio` times its baseline.

    `burst_start` is the first week in each run of consecutive burst weeks.
    """
    week = week_start("published_at").alias("week_start")
    day = F.unix_date("week_start")
    keyword_window = Window.partitionBy("keyword").orderBy(day)
    baseline_total = F.sum("n_docs").over(
        keyword_window.rangeBetween(-7 * baseline_weeks, -1)
    )
    return (
        rows_with_timestamp(documents)
        .select(
            "doc_id", week, F.explode(matched_keywords(vocabulary)).alias("keyword")
        )
        .groupBy("keyword", "week_start")
        .agg(F.count_distinct("doc_id").alias("n_docs"))
        .withColumn("baseline", F.coalesce(baseline_total, F.lit(0)) / baseline_weeks)
        .filter(
            F.col("n_docs")
            >= F.greatest(F.lit(min_docs), min_ratio * F.col("baseline"))
        )
        .withColumn("run", day - 7 * F.row_number().over(keyword_window))
        .withColumn(
            "burst_start",
            F.min("week_start").over(Window.partitionBy("keyword", "run")),
        )
        .drop("run")
    )


def _build_recent_weekly_series(
    documents: DataFrame, vocabulary: Vocabulary, now: Column, n_weeks: int
) -> DataFrame:
    """Count new `papers` and `repos` per topic for each week before the one containing `now`.

    `week` runs from `-n_weeks` to -1 without gaps.
    """
    cutoff = epoch_day_to_timestamp(F.unix_date(week_start(now)))
    published = F.col("published_at")
    week = (
        F.floor((epoch_day(published) - epoch_day(cutoff)) / 7)
        .cast("int")
        .alias("week")
    )
    counts = (
        rows_with_timestamp(documents)
        .filter((published >= add_days(cutoff, -7 * n_weeks)) & (published < cutoff))
        .select(explode_topics(vocabulary), week, "source", "doc_id")
        .groupBy("topic", "week", "doc_id")
        .agg(
            *[
                F.bool_or(F.col("source") == source).alias(source)
                for source in (PAPERS_SOURCE, REPOS_SOURCE)
            ]
        )
        .groupBy("topic", "week")
        .agg(
            F.count_if(PAPERS_SOURCE).alias("papers"),
            F.count_if(REPOS_SOURCE).alias("repos"),
        )
    )
    week_offsets = documents.sparkSession.range(-n_weeks, 0, numPartitions=1)
    grid = week_offsets.select(
        explode_all_topics(vocabulary), F.col("id").cast("int").alias("week")
    )
    return grid.join(counts, ["topic", "week"], "left").fillna(0)


def compute_lagged_correlation(
    documents: DataFrame, vocabulary: Vocabulary, n_weeks: int = 52, max_lag: int = 8
) -> DataFrame:
    """Correlate each topic's weekly paper count with its new repository count `lag_weeks` later.

    A peak at a positive lag means that papers lead. The correlation is null for a constant series.
    """
    lag_window = (
        Window.partitionBy("topic").orderBy("week").rangeBetween(-max_lag, max_lag)
    )
    repo_struct = F.struct(F.col("week").alias("repo_week"), "repos")
    week_pairs = (
        _build_recent_weekly_series(
            documents, vocabulary, max_timestamp_literal(documents), n_weeks
        )
        .withColumn("nearby", F.collect_list(repo_struct).over(lag_window))
        .select("topic", "week", "papers", F.inline("nearby"))
    )
    stddev_product = F.stddev_pop("papers") * F.stddev_pop("repos")
    correlation = F.try_divide(F.covar_pop("papers", "repos"), stddev_product)
    return week_pairs.groupBy(
        "topic", (F.col("repo_week") - F.col("week")).alias("lag_weeks")
    ).agg(
        F.count("*").alias("n_pairs"),
        F.when(F.abs(correlation) <= _CORRELATION_EPSILON, 0.0)
        .otherwise(correlation)
        .alias("correlation"),
    )
