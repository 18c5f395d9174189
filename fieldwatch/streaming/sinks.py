"""Helpers for starting streaming queries, and idempotent sinks for exactly-once batch writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fieldwatch.session import default_settings
from fieldwatch.sources.folders import Folder, OwnFolder
from fieldwatch.sources.tables import replace_table

MAX_PENDING_BATCHES = 500

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SNAPSHOT = "snapshot"
_CHANGES = "changes"


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that calls `write_batch` per batch, checkpointed in `output_dir`.

    With a `trigger_interval` such as "5 minutes", the query runs indefinitely. Without one, it
    processes the available files and stops. State grows with the data, so it is kept off-heap, on
    disk in RocksDB. The number of state partitions is fixed permanently by the value of
    `spark.sql.shuffle.partitions` on the first run.
    """
    settings = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(stream.sparkSession, settings):
        return triggered_writer.option(
            "checkpointLocation", f"{output_dir}/checkpoint"
        ).start()


def start_append_stream(
    stream: DataFrame, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that appends the stream's rows to the `table` folder under `output_dir`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, f"{output_dir}/table", batch_id)

    return start(stream, write_batch, output_dir, trigger_interval)


def _write_batch_folder(df: DataFrame, batch_dir: Folder) -> None:
    """Write a batch to its folder. An existing folder indicates a replay and is overwritten."""
    if batch_dir.exists():
        replace_table(df, batch_dir.uri)
    else:
        df.write.parquet(batch_dir.uri)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch to a table as its own partition, which is overwritten on replay."""
    _write_batch_folder(df, Folder(df.sparkSession, path) / f"batch={batch_id}")


def read_appended(
    spark: SparkSession, output_dir: str, table_name: str = "table"
) -> DataFrame:
    """Read all rows that a stream has appended to one of its tables."""
    return spark.read.parquet(f"{output_dir}/{table_name}").drop("batch")


class MergedTable:
    """A merge-on-read table whose write cost is proportional to the batch size.

    `merge` must reduce input rows to the table's rows regardless of their order or batching.
    Batches are stored as deltas next to the latest snapshot and merged on read. They are compacted
    into a new snapshot once they reach `MAX_PENDING_BATCHES` or half the snapshot's size, so a
    restart does not copy the table. Each run deletes only the outdated parts that it wrote; those
    from earlier runs are left in place and listed by `outdated_parts`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, output_dir) / "table"
        self._schema = schema
        self._merge = merge
        self._written: list[OwnFolder] = []

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        parts = self._live_parts()
        df = self._rows(parts)
        return self._merge(df) if len(parts) > 1 else df

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch as a delta, or compact it with the earlier parts into a new snapshot."""
        padded_batch_id = f"{batch_id:012d}"
        parts = self._live_parts(before=padded_batch_id)
        self._remove_own_except(parts)
        if self._should_fold(parts):
            part_name = f"{padded_batch_id}.{_SNAPSHOT}"
            batch_df = self._rows(parts).unionByName(batch_df)
        else:
            part_name = f"{padded_batch_id}.{_CHANGES}"
        target = self._folder / part_name
        if not target.exists():
            self._written.append(self._folder.claim(part_name))
        _write_batch_folder(self._merge(batch_df), target)

    def outdated_parts(self) -> list[str]:
        """List the folders that are no longer needed for reads or for replaying the last batch."""
        part_names = [name for name in self._folder.child_names() if name[0].isdigit()]
        required_parts = (
            self._live_parts(before=part_names[-1].partition(".")[0])
            if part_names
            else []
        )
        return [
            (self._folder / name).uri
            for name in part_names
            if required_parts and name < required_parts[0].name
        ]

    def _live_parts(self, before: str | None = None) -> list[Folder]:
        """Return the latest complete snapshot and the deltas written after it."""
        parts: list[Folder] = []
        for name in reversed(self._folder.child_names()):
            part = self._folder / name
            if (before is None or name < before) and part.is_complete():
                parts.insert(0, part)
                if name.endswith(_SNAPSHOT):
                    break
        return parts

    def _should_fold(self, parts: list[Folder]) -> bool:
        snapshot_size, *delta_sizes = [part.size_in_bytes() for part in parts] or [0]
        return (
            2 * sum(delta_sizes) >= snapshot_size
            or len(delta_sizes) >= MAX_PENDING_BATCHES
        )

    def _rows(self, parts: list[Folder]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *[part.uri for part in parts]
        )

    def _remove_own_except(self, live_parts: list[Folder]) -> None:
        live_uris = {part.uri for part in live_parts}
        for folder in [
            folder for folder in self._written if folder.uri not in live_uris
        ]:
            folder.remove()
            self._written.remove(folder)
