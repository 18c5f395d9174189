"""Max-per-key and top-k selection. Rows are pruned map-side, so skewed groups shuffle few rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwatch.functions.values import ColumnOrName

_N_SALTS = 256


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing `order_cols` and then the rest, left to right.

    Nulls sort lowest. All columns are compared, so the result does not depend on input row order.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    max_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("winner")
    )
    return max_df.select(*keys, "winner.*").select(*df.columns)


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top `k` rows, with a leading 1-based `place`. Only `k` rows reach the window."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows per group, with a 1-based `place` column after the keys.

    Spark limits each group to `k` rows before the shuffle, but only for a small `k`. For a larger
    `k`, the groups are salted and the limit is first applied per salt.
    """

    def rank_and_limit(input_df: DataFrame, *salt: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys, *salt).orderBy(*order_by))
        return input_df.withColumn("place", rank).filter(F.col("place") <= k)

    other_cols = [name for name in df.columns if name not in keys]
    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(df, F.pmod(F.hash(*other_cols), F.lit(_N_SALTS)))
    return rank_and_limit(df).select(*keys, "place", *other_cols)


def collect_in_rank_order(column: str) -> Column:
    """Aggregate a column of `top_k_per_group` output into a list ordered by `place`."""
    return F.sort_array(F.collect_list(F.struct("place", column)))[column]


def max_timestamp_literal(df: DataFrame, column: str = "ingested_at") -> Column:
    """Return the maximum timestamp as a literal, so filters on it push down to the Parquet scan."""
    max_micros = df.agg(F.max(F.unix_micros(column))).first()[0]
    return F.timestamp_micros(F.lit(max_micros).cast("long"))
