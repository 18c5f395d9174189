"""Time-based train/test split."""

from pyspark.sql import Column, DataFrame

from fieldwatch.functions.times import add_days
from fieldwatch.operators.ranking import max_timestamp_literal

HOLDOUT_DAYS = 90


def training_cutoff(df: DataFrame, column: str = "ingested_at") -> Column:
    """Return the last timestamp to train on. Splitting by time mirrors how the model is used."""
    return add_days(max_timestamp_literal(df, column), -HOLDOUT_DAYS)
