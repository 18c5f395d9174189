"""Stream deduplication that avoids shuffling every duplicate of a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key only once, choosing the minimum row from the first batch that contains it.

    On a stream, `dropDuplicates` shuffles every duplicate, whereas an aggregation combines them
    map-side first. Rows are tagged with the batch timestamp, which is stable across replays, and a
    key is new as long as all its rows have the same timestamp. Timestamps are only tested for
    equality, so this is safe if the clock moves backwards. Write the result in update mode, as
    `sinks.start` does.
    """
    value_columns = [name for name in stream.columns if name not in keys]
    first_row = F.min(F.struct("batch_time", *value_columns)).alias("first")
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(first_row, F.max("batch_time").alias("last"))
        .filter(F.col("first.batch_time") == F.col("last"))
        .select(*keys, "first.*")
        .select(*stream.columns)
    )
