"""Kaplan-Meier estimates of how long repositories stay maintained."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.text import or_empty
from fieldwatch.functions.times import days_between, add_days
from fieldwatch.history.repos import RECENCY_COLUMNS
from fieldwatch.operators.documents import raw_rows_with_id
from fieldwatch.operators.ranking import max_timestamp_literal


def _compute_lifetimes(raw_repos: DataFrame, inactivity_days: int) -> DataFrame:
    """Return each repository's age in weeks at its first and last update, and an inactivity flag."""
    created_at = F.col("created_at_ts")
    updated_at = F.col("updated_at_ts")

    def age_in_weeks(timestamp: Column) -> Column:
        return F.floor(days_between(F.min(created_at), timestamp) / 7).cast("int")

    return (
        raw_rows_with_id(raw_repos)
        .filter(created_at <= updated_at)
        .groupBy("id")
        .agg(
            or_empty(F.max(F.struct(*RECENCY_COLUMNS, "language"))["language"]).alias(
                "language"
            ),
            age_in_weeks(F.min(updated_at)).alias("first_age"),
            age_in_weeks(F.max(updated_at)).alias("last_age"),
            (
                F.max(updated_at)
                <= add_days(max_timestamp_literal(raw_repos), -inactivity_days)
            ).alias("went_quiet"),
        )
    )


def estimate_survival_curves(
    raw_repos: DataFrame, inactivity_days: int = 90
) -> DataFrame:
    """Estimate the share of repositories still updated beyond each age in weeks, per language.

    A repository counts as abandoned at its last update once `inactivity_days` days have passed.
    Active repositories are right-censored, and those discovered late enter the risk set at their
    first observed update (left truncation); otherwise survivorship bias would inflate every curve.
    The result has one row per language and age at which a repository was abandoned.
    """
    is_entry = F.col("age_weeks") == F.col("first_age")
    is_exit = F.col("age_weeks") == F.col("last_age")
    # The window input is pre-aggregated to one row per language and week of age.
    cumulative_window = Window.partitionBy("language").orderBy("age_weeks")
    n_at_risk = F.sum(F.col("n_arrived") - F.col("n_left")).over(
        cumulative_window
    ) + F.col("n_left")
    survival = F.product(1 - F.col("n_abandoned") / F.col("n_watched")).over(
        cumulative_window
    )
    return (
        _compute_lifetimes(raw_repos, inactivity_days)
        .withColumn(
            "age_weeks", F.explode(F.array_distinct(F.array("first_age", "last_age")))
        )
        .groupBy("language", "age_weeks")
        .agg(
            F.count_if(is_entry).alias("n_arrived"),
            F.count_if(is_exit).alias("n_left"),
            F.count_if(is_exit & F.col("went_quiet")).alias("n_abandoned"),
        )
        .withColumn("n_watched", n_at_risk)
        .filter(F.col("n_abandoned") > 0)
        .select(
            "language",
            "age_weeks",
            "n_watched",
            "n_abandoned",
            survival.alias("survival"),
        )
    )
