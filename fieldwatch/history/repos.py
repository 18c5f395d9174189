"""Current state and change history of repositories, and per-owner aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.operators.documents import raw_rows_with_id
from fieldwatch.operators.ranking import max_row_per_key
from fieldwatch.operators.timelines import busy_keys, with_slices
from fieldwatch.sources.scratch import materialize

# Snapshot ordering. The source can return stale states, so ingestion time is only a tiebreaker.
RECENCY_COLUMNS = ("updated_at_ts", "ingested_at")

_PROFILE_COLUMNS = ("full_name", "description", "language", "topics")
_COUNT_COLUMNS = ("stargazers_count", "forks_count", "open_issues_count")

# Sentinel `slice` value for timelines short enough not to be split.
_UNSLICED = -1


def get_latest_snapshots(raw_repos: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from each repository's latest row. They also break ties, in order."""
    return max_row_per_key(
        raw_rows_with_id(raw_repos).select("id", *columns, *RECENCY_COLUMNS),
        ["id"],
        RECENCY_COLUMNS,
    )


def get_current_states(raw_repos: DataFrame) -> DataFrame:
    """Return each repository's latest state, first and last seen times, and ingestion run count."""
    state = F.struct(*RECENCY_COLUMNS, *_PROFILE_COLUMNS, *_COUNT_COLUMNS)
    return (
        raw_rows_with_id(raw_repos)
        .groupBy("id", "ingested_at")
        .agg(F.max(state).alias("state"))
        .groupBy("id")
        .agg(
            F.max("state").alias("state"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
            F.count("*").alias("n_runs"),
        )
        .select("*", "state.*")
        .select(
            "id",
            *_PROFILE_COLUMNS,
            *_COUNT_COLUMNS,
            "updated_at_ts",
            "first_seen",
            "last_seen",
            "n_runs"
        )
    )


def build_profile_history(raw_repos: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each repository's name, description, language and tags.

    Validity periods are ordered by the repository's update time, not by ingestion time. They are
    numbered from 1, each ends where the next begins, and the last has a null `valid_to`.

    Most timelines are short and are shuffled once. A single repository can account for much of the
    table, though, so to avoid skew no window spans all snapshots of a hot key. Its changes are
    detected within timeline slices, then linked and numbered using one summary row per slice.
    """
    snapshots = (
        raw_rows_with_id(raw_repos)
        .filter(F.col("updated_at_ts").isNotNull())
        .select(
            "id",
            F.col("updated_at_ts").alias("valid_from"),
            "ingested_at",
            *_PROFILE_COLUMNS
        )
    )
    is_hot_key = F.col("id").isin(busy_keys(snapshots, "id"))
    hot_snapshots = max_row_per_key(
        snapshots.filter(is_hot_key), ["id", "valid_from"], ["ingested_at"]
    )
    # Sorting by id keeps a repository's repeated strings adjacent, improving shuffle compression.
    other_snapshots = (
        snapshots.filter(~is_hot_key)
        .sortWithinPartitions("id")
        .withColumn("slice", F.lit(_UNSLICED))
    )

    slice_window = Window.partitionBy("id", "slice").orderBy("valid_from")
    dedup_window = slice_window.orderBy("valid_from", "ingested_at", *_PROFILE_COLUMNS)
    is_last = ~F.col("valid_from").eqNullSafe(F.lead("valid_from").over(dedup_window))
    changes = materialize(
        with_slices(hot_snapshots, ["id"], ["valid_from"])
        .unionByName(other_snapshots)
        .withColumn("is_last", is_last)
        .filter("is_last")
        .select(
            "id", "slice", "valid_from", F.struct(*_PROFILE_COLUMNS).alias("profile")
        )
        .withColumn(
            "differs", ~F.col("profile").eqNullSafe(F.lag("profile").over(slice_window))
        )
        .filter("differs")
        .withColumn("step", F.row_number().over(slice_window))
        .withColumn("next_step_at", F.lead("valid_from").over(slice_window))
    )
    # Safe to broadcast at any table size: hot keys and slice boundaries each number fewer than tasks.
    slice_summaries = F.broadcast(
        _summarize_slices(changes.filter(F.col("slice") != _UNSLICED))
    )
    period_in_slice = F.col("step") - F.col("continues").cast("int")
    return (
        changes.join(slice_summaries, ["id", "slice"], "left")
        .fillna({"continues": False, "n_earlier": 0})
        .filter(period_in_slice > 0)
        .select(
            "id",
            (F.col("n_earlier") + period_in_slice).alias("period_no"),
            "profile.*",
            "valid_from",
            F.coalesce("next_step_at", "next_change_at").alias("valid_to"),
        )
    )


def _summarize_slices(changes: DataFrame) -> DataFrame:
    """Return whether each slice `continues` a period, its prior period count and the next change."""
    step = F.col("step")
    repo_window = Window.partitionBy("id").orderBy("slice")
    preceding_window = repo_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(F.desc("slice"))
    n_new_periods = F.col("n_steps") - F.col("continues").cast("int")
    first_change_at = F.when(F.col("continues"), F.col("second_at")).otherwise(
        F.col("first_at")
    )
    return (
        changes.groupBy("id", "slice")
        .agg(
            F.max(step).alias("n_steps"),
            F.min_by("profile", step).alias("opening"),
            F.max_by("profile", step).alias("closing"),
            F.min("valid_from").alias("first_at"),
            F.min(F.when(step > 1, F.col("valid_from"))).alias("second_at"),
        )
        .withColumn(
            "continues", F.col("opening").eqNullSafe(F.lag("closing").over(repo_window))
        )
        .select(
            "id",
            "slice",
            "continues",
            F.coalesce(F.sum(n_new_periods).over(preceding_window), F.lit(0))
            .cast("int")
            .alias("n_earlier"),
            F.min(first_change_at).over(following_window).alias("next_change_at"),
        )
    )


def build_owner_portfolios(raw_repos: DataFrame) -> DataFrame:
    """Return each owner's repository count, total stars, most starred project and main language."""
    repos_with_owner = raw_repos.filter(F.col("full_name").contains("/")).fillna(
        {"stargazers_count": 0}
    )
    owner = F.lower(F.substring_index("full_name", "/", 1)).alias("owner")
    language_stats = (
        get_latest_snapshots(
            repos_with_owner, "stargazers_count", "full_name", "language"
        )
        .groupBy(owner, "language")
        .agg(
            F.count("*").alias("n_repos"),
            F.sum("stargazers_count").alias("stars"),
            F.min(F.struct(-F.col("stargazers_count"), "full_name")).alias("leader"),
        )
    )
    top_language = F.min(
        F.when(F.col("language") != "", F.struct(-F.col("n_repos"), "language"))
    )
    return language_stats.groupBy("owner").agg(
        F.sum("n_repos").alias("n_repos"),
        F.sum("stars").alias("total_stars"),
        F.min("leader")["full_name"].alias("top_repo"),
        top_language["language"].alias("main_language"),
    )
