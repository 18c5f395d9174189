"""Streaming monitors for keyword alerts, topic counts, star milestones and fetch coverage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldwatch.functions.matching import prune_redundant_substrings, extract_keywords
from fieldwatch.functions.times import epoch_day, epoch_day_to_timestamp, add_days
from fieldwatch.operators.documents import (
    rows_with_timestamp,
    rows_with_source_id,
    raw_rows_with_id,
)
from fieldwatch.operators.subsets import search_text
from fieldwatch.operators.topics import explode_topics
from fieldwatch.streaming.repeats import deduplicate_stream
from fieldwatch.streaming.sinks import MergedTable, start, start_append_stream
from fieldwatch.vocabulary import FOCUS_KEYWORDS, Vocabulary

STAR_MILESTONES = (10, 100, 1_000, 10_000)

_WINDOW_KEY = ("topic", "source", "window_start", "window_end")
_WINDOW_COUNTS_SCHEMA = "topic string, source string, window_start timestamp, window_end timestamp, n_docs long"
_MILESTONES_SCHEMA = (
    "id string, milestone long, reached_at timestamp, stars long, seen_below boolean"
)
_FETCH_INTERVALS_SCHEMA = "source string, first_at timestamp, last_at timestamp, n_rows long, silent_since timestamp"


def emit_focus_alerts(
    documents: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append one alert per document, in the first batch where it matches a focus keyword."""
    matched_keywords = extract_keywords(
        search_text(), prune_redundant_substrings(FOCUS_KEYWORDS), whole_words=False
    )
    keyword = F.explode(F.slice(matched_keywords, 1, 1)).alias("keyword")
    matches = rows_with_source_id(documents).select(
        "doc_id", "source", "title", keyword, "ingested_at"
    )
    return start_append_stream(
        deduplicate_stream(matches, ["doc_id"]), output_dir, trigger_interval
    )


def get_topic_window_counts_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the output table of `count_topic_windows`."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*_WINDOW_KEY).agg(F.sum("n_docs").alias("n_docs"))

    return MergedTable(spark, output_dir, _WINDOW_COUNTS_SCHEMA, sum_counts)


def count_topic_windows(
    documents: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count distinct documents per topic in sliding 7-day windows starting at each UTC midnight."""
    day = epoch_day_to_timestamp(epoch_day("published_at")).alias("day")
    mentions = rows_with_timestamp(documents).select(
        "source", "doc_id", day, explode_topics(vocabulary)
    )
    window_start = F.explode(F.array([add_days("day", -offset) for offset in range(7)]))
    windowed_mentions = mentions.select(
        "topic", "source", "doc_id", window_start.alias("window_start")
    )
    increments = deduplicate_stream(
        windowed_mentions, windowed_mentions.columns
    ).select(
        "topic",
        "source",
        "window_start",
        add_days("window_start", 7).alias("window_end"),
        F.lit(1).alias("n_docs"),
    )
    table = get_topic_window_counts_table(documents.sparkSession, output_dir)
    return start(increments, table.add, output_dir, trigger_interval)


def get_star_milestones_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the output table of `track_star_milestones`."""

    def merge_milestone_updates(updates: DataFrame) -> DataFrame:
        """Keep the most up-to-date row for each repository and milestone.

        New data can only move `reached_at` earlier, increase `stars` or set `seen_below`.
        """
        sort_key = F.struct("reached_at", -F.col("stars"), ~F.col("seen_below"))
        crossing = F.min_by(
            F.struct("reached_at", "stars", "seen_below"), sort_key
        ).alias("passing")
        key_columns = ["id", "milestone"]
        return (
            updates.groupBy(*key_columns)
            .agg(crossing)
            .select(*key_columns, "passing.*")
        )

    return MergedTable(spark, output_dir, _MILESTONES_SCHEMA, merge_milestone_updates)


def track_star_milestones(
    raw_repos: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Record when each repository is first observed at or above each of the `STAR_MILESTONES`.

    The state is one small row per repository. `seen_below` distinguishes an observed crossing
    from a repository that was already past the milestone when it was first ingested.
    """
    stars = F.col("stargazers_count")

    def first_crossing(milestone: int) -> Column:
        observation = F.struct(
            F.lit(milestone).cast("long").alias("milestone"),
            F.col("ingested_at").alias("reached_at"),
            (-stars).alias("negated_stars"),
        )
        return F.min(F.when(stars >= milestone, observation))

    state = (
        raw_rows_with_id(raw_repos)
        .filter(stars.isNotNull())
        .groupBy("id")
        .agg(
            F.min("ingested_at").alias("first_seen"),
            F.array(*map(first_crossing, STAR_MILESTONES)).alias("passings"),
        )
    )
    updates = state.select(
        "id", "first_seen", F.inline(F.array_compact("passings"))
    ).select(
        "id",
        "milestone",
        "reached_at",
        (-F.col("negated_stars")).alias("stars"),
        (F.col("first_seen") < F.col("reached_at")).alias("seen_below"),
    )
    table = get_star_milestones_table(raw_repos.sparkSession, output_dir)
    return start(updates, table.add, output_dir, trigger_interval)


def _merge_intervals(stretches: DataFrame) -> DataFrame:
    """Merge each source's fetch intervals that are at most 24 hours apart.

    Intervals that start on the same day always merge, so they are pre-aggregated and the window
    function processes only one row per source and day.
    """
    interval_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_rows").alias("n_rows"),
    ]
    source_window = Window.partitionBy("source").orderBy("first_at")
    previous_end = F.max("last_at").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stretches.groupBy("source", epoch_day("first_at"))
        .agg(*interval_aggs)
        .withColumn("ends_silence", F.col("first_at") > add_days(previous_end, 1))
        .withColumn("stretch", F.count_if("ends_silence").over(source_window))
        .groupBy("source", "stretch")
        .agg(*interval_aggs)
        .withColumn("silent_since", F.lag("last_at").over(source_window))
        .drop("stretch")
    )


def get_fetch_intervals_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the output table of `monitor_fetch_coverage`."""
    return MergedTable(spark, output_dir, _FETCH_INTERVALS_SCHEMA, _merge_intervals)


def monitor_fetch_coverage(
    raw_papers: DataFrame,
    raw_repos: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track the intervals in which each source was fetched with no gap longer than a day."""
    ingested_at = F.col("ingested_at")
    interval_columns = [
        "source",
        ingested_at.alias("first_at"),
        ingested_at.alias("last_at"),
    ]
    fetch_events = (
        raw_papers.select(*interval_columns)
        .unionByName(raw_repos.select(*interval_columns))
        .withColumns(
            {"n_rows": F.lit(1), "silent_since": F.lit(None).cast("timestamp")}
        )
    )
    table = get_fetch_intervals_table(fetch_events.sparkSession, output_dir)
    return start(fetch_events, table.add, output_dir, trigger_interval)
