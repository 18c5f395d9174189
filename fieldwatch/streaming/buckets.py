"""Hash-bucketed streaming state, so each micro-batch reads only the buckets for its keys."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwatch.sources.folders import Folder, OwnFolder
from fieldwatch.sources.tables import replace_table

ROWS_PER_BUCKET = 4000

# The table is rebucketed once buckets exceed this many bytes times their target row count.
_MAX_BYTES_PER_ROW = 200


class HashBucketedTable:
    """An append-only table, bucketed by its long column `hash`.

    The bucket count grows with the table to keep bucket size roughly constant. Each resize rewrites
    the table as a new generation named after its bucket count; amortized, each row is rewritten
    only a few times. A run deletes only the obsolete generations that it created itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._rows_per_bucket = rows_per_bucket
        self._folder = Folder(spark, path)
        self._n_buckets = max(
            map(int, filter(str.isdigit, self._folder.child_names())), default=1
        )
        self._own: OwnFolder | None = None

    def bucket_of(self, hash_col: Column) -> Column:
        return F.pmod(hash_col, F.lit(self._n_buckets))

    def read(self, bucket_ids: Iterable[int]) -> DataFrame:
        paths = [
            partition.uri
            for partition in map(self._part, bucket_ids)
            if partition.exists()
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def append(self, df: DataFrame) -> None:
        self._dealt(df, self._n_buckets).write.parquet(
            self._generation.uri, "append", "bucket"
        )
        # Sample three buckets: a hot key can inflate one, but is unlikely to inflate all three.
        sampled_partitions = [
            self._part(bucket_id % self._n_buckets) for bucket_id in range(3)
        ]
        max_bucket_bytes = _MAX_BYTES_PER_ROW * self._rows_per_bucket
        if all(
            partition.exists() and partition.size_in_bytes() > max_bucket_bytes
            for partition in sampled_partitions
        ):
            self._grow()

    @property
    def _generation(self) -> Folder:
        return self._folder / str(self._n_buckets)

    def _part(self, bucket_id: int) -> Folder:
        return self._generation / f"bucket={bucket_id}"

    def _dealt(self, df: DataFrame, n_buckets: int) -> DataFrame:
        bucketed_df = df.withColumn("bucket", F.pmod("hash", F.lit(n_buckets)))
        return bucketed_df.hint("rebalance", "bucket")

    def _grow(self) -> None:
        df = self._spark.read.schema(self._schema).parquet(self._generation.uri)
        n_buckets = max(
            df.count() // self._rows_per_bucket, self._n_buckets * 5 // 4 + 1
        )
        old_generation = self._own
        new_generation = self._folder.claim(str(n_buckets))
        replace_table(
            self._dealt(df, n_buckets), new_generation.uri, partition_by=["bucket"]
        )
        self._own, self._n_buckets = new_generation, n_buckets
        if old_generation:
            old_generation.remove()
