"""Star count time series built from irregularly spaced snapshots.

A reading is a repository's highest star count in one ingestion run. Snapshots are compared by time
and then by stars, so a plain `max` aggregate finds the latest reading without a window function.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.times import add_days, week_start
from fieldwatch.operators.documents import raw_rows_with_id
from fieldwatch.operators.ranking import max_timestamp_literal, top_k


def get_star_snapshots(raw_repos: DataFrame) -> DataFrame:
    """Return the rows that have a repository ID and a non-null star count."""
    return raw_rows_with_id(raw_repos).filter(F.col("stargazers_count").isNotNull())


def reading() -> Column:
    """Return a snapshot as a struct of `at` and `stars`, or null if it has no star count."""
    stars = F.col("stargazers_count")
    return F.when(
        stars.isNotNull(),
        F.struct(F.col("ingested_at").alias("at"), stars.alias("stars")),
    )


def last_reading(as_of: Column | None = None) -> Column:
    """Aggregate to the latest `reading`, optionally limited to those at or before `as_of`."""
    return F.max(
        reading() if as_of is None else F.when(F.col("ingested_at") <= as_of, reading())
    )


def first_reading() -> Column:
    """Aggregate to the earliest `reading`."""
    stars = F.col("stargazers_count")
    return F.min_by(
        reading(), F.when(stars.isNotNull(), F.struct("ingested_at", -stars))
    )


def find_top_gainers(raw_repos: DataFrame, days: int = 28, k: int = 50) -> DataFrame:
    """Return the `k` repositories that gained the most stars in the table's last `days` days.

    A repository first seen during that period uses its first reading as the baseline.
    """
    timestamped_name = F.when(
        F.col("full_name") != "", F.struct("ingested_at", "full_name")
    )
    cutoff = add_days(max_timestamp_literal(raw_repos), -days)
    gains = (
        raw_rows_with_id(raw_repos)
        .groupBy("id")
        .agg(
            F.max(timestamped_name)["full_name"].alias("full_name"),
            F.coalesce(last_reading(cutoff), first_reading())["stars"].alias(
                "stars_then"
            ),
            last_reading()["stars"].alias("stars_now"),
        )
        .withColumn("gain", F.col("stars_now") - F.col("stars_then"))
    )
    return top_k(gains.filter(F.col("gain") > 0), [F.desc("gain"), "id"], k)


def _aggregate_observed_weeks(raw_repos: DataFrame) -> DataFrame:
    """Return the latest `stars` per repository and `seen_week`, bounding window partition size."""
    week = week_start("ingested_at").alias("seen_week")
    return (
        get_star_snapshots(raw_repos)
        .groupBy("id", week)
        .agg(last_reading()["stars"].alias("stars"))
    )


def build_weekly_series(raw_repos: DataFrame) -> DataFrame:
    """Return each repository's end-of-week stars, forward-filled from first to last reading."""
    repo_window = Window.partitionBy("id").orderBy("seen_week")
    fill_until = F.coalesce(
        F.date_sub(F.lead("seen_week").over(repo_window), 7), "seen_week"
    )
    is_observed = F.col("weeks_since") == 0
    return (
        _aggregate_observed_weeks(raw_repos)
        .withColumn("gain", F.col("stars") - F.lag("stars").over(repo_window))
        .withColumn("n_unseen", (F.datediff(fill_until, "seen_week") / 7).cast("int"))
        .withColumn("weeks_since", F.explode(F.sequence(F.lit(0), "n_unseen")))
        .select(
            "id",
            F.date_add("seen_week", 7 * F.col("weeks_since")).alias("week_start"),
            "stars",
            is_observed.alias("seen"),
            F.when(is_observed, F.col("gain")).otherwise(0).alias("gain"),
        )
    )


def detect_surges(
    raw_repos: DataFrame,
    min_gain: int = 20,
    min_ratio: float = 3.0,
    min_history_weeks: int = 4,
) -> DataFrame:
    """Return the weeks in which a repository gained stars much faster than its baseline rate.

    Ranking by absolute gain favors large projects; this also detects small, fast-growing ones.
    `gain` covers the `n_weeks` since the previous observation, and `usual_gain` is the expected
    gain over that period at the repository's earlier average rate.
    """
    repo_window = Window.partitionBy("id").orderBy("seen_week")
    week_number = F.floor(F.unix_date("seen_week") / 7)
    stars = F.col("stars")

    def delta_since_previous(value: Column) -> Column:
        return value - F.lag(value).over(repo_window)

    def delta_first_to_previous(value: Column) -> Column:
        return F.lag(value).over(repo_window) - F.first(value).over(repo_window)

    n_weeks = delta_since_previous(week_number)
    history_weeks = delta_first_to_previous(week_number)
    expected_gain = F.when(
        history_weeks >= min_history_weeks,
        n_weeks * delta_first_to_previous(stars) / history_weeks,
    )
    weekly_gains = _aggregate_observed_weeks(raw_repos).select(
        "id",
        F.col("seen_week").alias("week_start"),
        stars,
        n_weeks.cast("int").alias("n_weeks"),
        delta_since_previous(stars).alias("gain"),
        expected_gain.alias("usual_gain"),
    )
    gain = F.col("gain")
    return weekly_gains.filter(
        (gain >= min_gain) & (gain >= min_ratio * F.col("usual_gain"))
    )
