"""Forecast topic volume and repository stars, with actual values for backtesting."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.times import MICROS_PER_DAY, days_between, week_start
from fieldwatch.history.stars import first_reading, last_reading, get_star_snapshots
from fieldwatch.operators.documents import rows_with_timestamp
from fieldwatch.operators.ranking import max_timestamp_literal
from fieldwatch.operators.topics import explode_topics, explode_all_topics
from fieldwatch.sources.scratch import materialize
from fieldwatch.vocabulary import Vocabulary

_LEVEL_WEEKS = 4
# Weekly exponential decay factors for the smoothed level and the trend.
_LEVEL_DECAY = 0.8
_TREND_DECAY = 0.88
# Fraction of the trend that is extrapolated.
_TREND_DAMPING = 0.3

# With no training data, assume stars keep growing at their lifetime average rate.
_PRIOR_WEIGHTS = {"lifetime_gain": 1.0, "watched_gain": 0.0, "recent_gain": 0.0}
_PRIOR_STRENGTH = 1.0


def topic_volume(
    documents: DataFrame, vocabulary: Vocabulary, horizon: int = 4
) -> DataFrame:
    """Forecast weekly documents per topic `horizon` weeks ahead, and backtest on the last `horizon`.

    Weekly counts are noisy, so the level averages a short moving mean with an exponentially
    smoothed one, and the trend is damped. Both are sums with decaying weights over all weeks before
    the forecast origin, so empty weeks need no rows.
    """
    current_week_start = week_start(max_timestamp_literal(documents))
    week_offset = (
        (F.date_diff(week_start("published_at"), current_week_start) / 7)
        .cast("int")
        .alias("week")
    )
    weekly_counts = materialize(
        rows_with_timestamp(documents)
        .select(explode_topics(vocabulary), week_offset, "doc_id")
        .filter("week < 0")
        .groupBy("topic", "week")
        .agg(F.count_distinct("doc_id").alias("actual"))
    )

    origin = F.explode(F.lit([-horizon, 0]))
    age = F.col("origin") - F.col("week")

    def exponential_weight(decay: float) -> Column:
        return (1 - decay) * F.pow(decay, age - 1)

    level_weight = (
        (age <= _LEVEL_WEEKS).cast("int") / _LEVEL_WEEKS
        + exponential_weight(_LEVEL_DECAY)
    ) / 2
    mean_age = 1 / (1 - _TREND_DECAY)
    age_variance = _TREND_DECAY / (1 - _TREND_DECAY) ** 2
    slope_weight = exponential_weight(_TREND_DECAY) * (mean_age - age) / age_variance
    coefficients = (
        weekly_counts.withColumn("origin", origin)
        .filter(age > 0)
        .groupBy("topic", "origin")
        .agg(
            F.sum(level_weight * F.col("actual")).alias("level"),
            F.sum(slope_weight * F.col("actual")).alias("slope"),
        )
    )
    weeks_from_midpoint = (_LEVEL_WEEKS + 1) / 2 - age
    forecast = F.col("level") + _TREND_DAMPING * F.col("slope") * weeks_from_midpoint
    return (
        documents.sparkSession.range(1)
        .filter(current_week_start.isNotNull())
        .select(explode_all_topics(vocabulary))
        .withColumn("origin", origin)
        .withColumn(
            "week", F.explode(F.sequence("origin", F.col("origin") + horizon - 1))
        )
        .join(coefficients, ["topic", "origin"], "left")
        .join(weekly_counts, ["topic", "week"], "left")
        .select(
            "topic",
            F.date_add(current_week_start, 7 * F.col("week")).alias("week_start"),
            F.when(F.col("week") < 0, F.coalesce("actual", F.lit(0))).alias("actual"),
            F.round(F.greatest(forecast, F.lit(0.0)), 6).alias("forecast"),
        )
    )


def _build_star_examples(
    raw_repos: DataFrame, now: Column, period_days: int
) -> DataFrame:
    """Return one row per repository and `period` with a follow-up snapshot; period 0 is the latest.

    Each feature is the log gain in stars by `target_at`, extrapolated from a growth rate observed
    before the period: since the repository's creation, since its first snapshot, or since the
    previous period.
    """
    age_micros = F.unix_micros(now) - F.unix_micros("ingested_at")
    repo_window = Window.partitionBy("id").orderBy(F.desc("period"))
    histories = (
        get_star_snapshots(raw_repos)
        .groupBy(
            "id", F.floor(age_micros / (period_days * MICROS_PER_DAY)).alias("period")
        )
        .agg(
            F.min("created_at_ts").alias("created_at"),
            first_reading().alias("first"),
            last_reading().alias("target"),
        )
        .withColumns(
            {
                "created_at": F.min("created_at").over(
                    repo_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "first": F.first("first").over(repo_window),
                "earlier": F.lag("target", 2).over(repo_window),
                "known": F.lag("target").over(repo_window),
            }
        )
        .filter(F.col("known").isNotNull())
    )
    known, target = F.col("known"), F.col("target")

    def extrapolate_log_gain(start: Column, start_stars: Column | float) -> Column:
        # Add two days so that closely spaced snapshots do not produce an extreme growth rate.
        daily_rate = (known["stars"] - start_stars) / (
            days_between(start, known["at"]) + 2
        )
        projected_gain = F.greatest(daily_rate, F.lit(0)) * days_between(
            known["at"], target["at"]
        )
        return _log_stars(known["stars"] + projected_gain) - _log_stars(known["stars"])

    first = F.col("first")
    earlier = F.coalesce("earlier", "first")
    return histories.select(
        "id",
        "period",
        known["stars"].alias("stars_known"),
        target["at"].alias("target_at"),
        target["stars"].alias("stars_actual"),
        extrapolate_log_gain(F.least("created_at", first["at"]), -0.5).alias(
            "lifetime_gain"
        ),
        extrapolate_log_gain(first["at"], first["stars"]).alias("watched_gain"),
        extrapolate_log_gain(earlier["at"], earlier["stars"]).alias("recent_gain"),
    )


def _log_stars(stars: Column) -> Column:
    return F.log1p(F.greatest(stars, F.lit(0)))


def _fit_growth_weights(examples: DataFrame) -> list[float]:
    """Fit the growth feature weights by ridge regression, shrinking towards the prior weights."""
    features = [F.col(name) for name in _PRIOR_WEIGHTS]
    prior = np.array([*_PRIOR_WEIGHTS.values()])
    log_gain = _log_stars(F.col("stars_actual")) - _log_stars(F.col("stars_known"))
    sums = examples.agg(
        *[
            F.sum(feature * other)
            for feature in features
            for other in (*features, log_gain)
        ]
    )
    moments = np.reshape([total or 0.0 for total in sums.first()], (len(features), -1))
    ridge = _PRIOR_STRENGTH * np.eye(len(features))
    return np.linalg.solve(
        moments[:, :-1] + ridge, moments[:, -1] + ridge @ prior
    ).tolist()


def forecast_star_counts(raw_repos: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Predict each active repository's latest star count from data known `horizon_days` earlier.

    The model is fitted on the same task over all earlier periods, so no later data leaks into it.
    """
    examples = materialize(
        _build_star_examples(raw_repos, max_timestamp_literal(raw_repos), horizon_days)
    )
    weights = _fit_growth_weights(examples.filter("period > 0"))
    log_gain = sum(
        weight * F.col(feature) for weight, feature in zip(weights, _PRIOR_WEIGHTS)
    )
    forecast = F.expm1(
        _log_stars(F.col("stars_known")) + F.greatest(log_gain, F.lit(0))
    )
    predictions = examples.filter("period = 0").withColumn(
        "stars_forecast", F.round(forecast, 6)
    )
    return predictions.drop("period", *_PRIOR_WEIGHTS)
