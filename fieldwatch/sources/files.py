"""Read and write responses stored one per file, as produced by a fetcher.

A file named `fetch-<payload id>-at-<Unix microseconds>.xml` (or `.json`) encodes its id and fetch
time. Other files use a hash of the path as the id and the modification time as the fetch time. A
null payload is stored as an empty file whose name ends in `.none.xml` or `.none.json`.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwatch.sources.folders import Folder
from fieldwatch.sources.responses import ResponseFormat
from fieldwatch.sources.scratch import scratch_table, ensure_min_partitions

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILE_NAME_PATTERN = r"/fetch-(-?\d+)-at-(-?\d+)(?:\.none)?\.\w+\z"
_NULL_PAYLOAD_MARKER = "none"
_BYTES_PER_TASK = 128 * 1024**2


def read_response_files(
    spark: SparkSession, input_dir: str, response_format: ResponseFormat
) -> DataFrame:
    """Read the response files under `input_dir` as `(payload_id, fetched_at, payload)`."""
    files_df = (
        spark.read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            pathGlobFilter=f"*.{response_format.extension}", recursiveFileLookup=True
        )
        .load(input_dir)
    )
    # Spark's per-file open cost is several MB, which would produce many tiny tasks and output files.
    n_tasks = Folder(spark, input_dir).size_in_bytes() // _BYTES_PER_TASK
    coalesced_df = files_df.coalesce(
        max(n_tasks, spark.sparkContext.defaultParallelism)
    )
    empty_files_df = _list_empty_files(spark, Folder(spark, input_dir), response_format)
    all_files_df = coalesced_df.unionByName(empty_files_df, allowMissingColumns=True)

    def extract_from_file_name(group: int) -> Column:
        return F.regexp_extract("path", _FILE_NAME_PATTERN, group).try_cast("long")

    fetched_at = F.coalesce(
        F.timestamp_micros(extract_from_file_name(2)),
        "modificationTime",
        F.current_timestamp(),
    )
    has_body = ~F.col("path").endswith(
        f".{_NULL_PAYLOAD_MARKER}.{response_format.extension}"
    )
    return all_files_df.select(
        F.coalesce(extract_from_file_name(1), F.xxhash64("path")).alias("payload_id"),
        fetched_at.alias("fetched_at"),
        F.when(has_body, F.coalesce(F.col("content").cast("string"), F.lit(""))).alias(
            "payload"
        ),
    )


def _list_empty_files(
    spark: SparkSession, folder: Folder, response_format: ResponseFormat
) -> DataFrame:
    """Return the `path` and modification time of zero-byte files, which Spark's reader skips.

    These are failed fetches and must be counted. Tasks list the folders breadth-first through Arrow.
    """
    arrow_uri = _to_arrow_uri(folder)
    base_uri = folder.uri.rstrip("/")
    suffix = f".{response_format.extension}"

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(arrow_uri)
        for batch in batches:
            for parent in batch["name"].to_pylist():
                entries = [
                    (
                        f"{parent}/{entry.base_name}",
                        not entry.is_file,
                        entry.mtime_ns or 0,
                    )
                    for entry in fs.get_file_info(FileSelector(root + parent))
                    if entry.base_name[0] not in "._"
                    and (
                        not entry.is_file
                        or not entry.size
                        and entry.path.endswith(suffix)
                    )
                ]
                if entries:
                    yield pa.record_batch(
                        list(zip(*entries)), ["name", "is_folder", "nanos"]
                    )

    levels = []
    folders_df = spark.range(1, numPartitions=1).select(F.lit("").alias("name"))
    while not levels or levels[-1].metrics["n_folders"]:
        listing_df = folders_df.mapInArrow(
            list_folders, "name string, is_folder boolean, nanos long"
        )
        levels.append(scratch_table(listing_df, n_folders=F.count_if("is_folder")))
        folders_df = ensure_min_partitions(levels[-1].rows).filter("is_folder")
    files_df = reduce(DataFrame.union, [level.rows for level in levels]).filter(
        "NOT is_folder"
    )
    path = F.concat(F.lit(base_uri), "name").alias("path")
    return files_df.select(
        path, F.expr("timestamp_micros(nanos div 1000) AS modificationTime")
    )


def _to_arrow_uri(folder: Folder) -> str:
    return folder.uri.removeprefix("file:").replace("s3a://", "s3://", 1)


def export_response_files(
    responses_df: DataFrame, output_dir: str, response_format: ResponseFormat
) -> None:
    """Write each response verbatim to its own file in a new folder.

    Tasks write through Arrow, so the folder must be on a shared mount, HDFS, S3 or GCS: a task that
    cannot find it fails. Retries are idempotent because file names are deterministic.
    """
    target = Folder(responses_df.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(target.uri)
    target.create()
    arrow_uri = _to_arrow_uri(target)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(arrow_uri)
        for batch in batches:
            for file_name, body in zip(
                batch["name"].to_pylist(), batch["body"].to_pylist()
            ):
                with fs.open_output_stream(f"{root}/{file_name}") as stream:
                    stream.write(body or b"")
            yield batch.select(["name"])

    stem = F.format_string("fetch-%d-at-%d", "payload_id", F.unix_micros("fetched_at"))
    file_name = F.concat_ws(
        ".",
        stem,
        F.when(F.isnull("payload"), _NULL_PAYLOAD_MARKER),
        F.lit(response_format.extension),
    )
    files_df = responses_df.select(
        file_name.alias("name"), F.col("payload").cast("binary").alias("body")
    )
    files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
