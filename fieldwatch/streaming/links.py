"""Streaming join of papers with the repositories that their abstracts link to.

Late data must not be dropped, so a stream-stream join could never evict its state. Instead, URLs
are extracted from each abstract once, on arrival. Paper links, repository observations and emitted
matches are stored in hash buckets of bounded size. A batch reads only the buckets for its own URLs,
so its cost does not grow with the history.

A repository URL may also be bare (contain no slash), in which case any word could link to it. To
handle this rare case, abstracts and bare URLs are stored partitioned by period, and are read only
if a nearby period contains a bare URL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldwatch.functions.addresses import pieces
from fieldwatch.functions.times import epoch_day
from fieldwatch.operators.documents import raw_rows_with_id
from fieldwatch.operators.openings import Openings
from fieldwatch.sources.folders import Folder
from fieldwatch.sources.scratch import ScratchTable, scratch_table
from fieldwatch.streaming.buckets import ROWS_PER_BUCKET, HashBucketedTable
from fieldwatch.streaming.sinks import append_batch, start

MAX_DAYS_APART = 7

_JOIN_WINDOW_DAYS = 2 * MAX_DAYS_APART
_DAYS_PER_PERIOD = 56
_MATCH_COLUMNS = ["paper_id", "repo_id", "url"]
# Null by row type: `repo_id` for paper links, `paper_id` for repos, `day` for emitted matches.
_STATE_SCHEMA = (
    "paper_id string, repo_id string, url string, day int, batch long, hash long"
)


def match_papers_with_code(
    raw_papers: DataFrame,
    raw_repos: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> StreamingQuery:
    """Append each `(paper_id, repo_id, url)` once, if both sides were ingested within a week.

    Either side may arrive first.
    """
    spark = raw_papers.sparkSession
    state_table = HashBucketedTable(
        spark, f"{output_dir}/memory", _STATE_SCHEMA, rows_per_bucket
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_batch = scratch_table(
            batch_df.distinct(),
            periods=_collect_distinct_values(_nearby_time_buckets(_DAYS_PER_PERIOD)),
            n_bare=F.count_if(_has_bare_url()),
        )
        lookup_buckets = [
            state_table.bucket_of(F.xxhash64("url", time_bucket))
            for time_bucket in _nearby_time_buckets(_JOIN_WINDOW_DAYS)
        ]
        new_links = scratch_table(
            _extract_links(staged_batch.rows),
            buckets=_collect_distinct_values(lookup_buckets),
        )
        stored_links = state_table.read(new_links.metrics["buckets"]).select(
            *new_links.rows.columns
        )
        matches = _join_on_url_and_time(
            stored_links.union(new_links.rows), new_links.rows
        ).union(_join_on_url_and_time(new_links.rows, stored_links))
        for bare_url_matches in _match_bare_urls(
            staged_batch, Folder(spark, output_dir) / "texts"
        ):
            matches = matches.union(bare_url_matches)

        match_hash = F.xxhash64(*_MATCH_COLUMNS)
        staged_matches = scratch_table(
            matches.distinct(), buckets=F.collect_set(state_table.bucket_of(match_hash))
        )
        emitted_matches = state_table.read(staged_matches.metrics["buckets"]).filter(
            F.col("batch") < batch_id
        )
        new_matches = staged_matches.rows.join(
            emitted_matches, _MATCH_COLUMNS, "left_anti"
        )
        append_batch(new_matches, f"{output_dir}/table", batch_id)

        # A replayed batch writes duplicate state rows, which does not affect the matches.
        link_state = new_links.rows.withColumn(
            "hash", F.xxhash64("url", _time_bucket(_JOIN_WINDOW_DAYS))
        )
        match_state = new_matches.withColumns(
            {"batch": F.lit(batch_id).cast("long"), "hash": match_hash}
        )
        state_table.append(
            link_state.unionByName(match_state, allowMissingColumns=True)
        )
        for table in (staged_batch, new_links, staged_matches):
            table.drop()

    def normalize_stream(
        raw_df: DataFrame, id_column: str, text_column: str
    ) -> DataFrame:
        df = raw_rows_with_id(raw_df).select(
            "id", epoch_day("ingested_at").cast("int"), F.lower(text_column)
        )
        return df.toDF(id_column, "day", "text").filter("text != ''")

    combined_stream = normalize_stream(raw_papers, "paper_id", "abstract").unionByName(
        normalize_stream(raw_repos, "repo_id", "html_url"), allowMissingColumns=True
    )
    return start(combined_stream, process_batch, output_dir, trigger_interval)


def _time_bucket(bucket_days: int, offset_days: int = 0) -> Column:
    return F.floor((F.col("day") + offset_days) / bucket_days).cast("int")


def _nearby_time_buckets(bucket_days: int) -> list[Column]:
    return [
        _time_bucket(bucket_days, offset_days)
        for offset_days in (-MAX_DAYS_APART, MAX_DAYS_APART)
    ]


def _collect_distinct_values(column_pair: list[Column]) -> Column:
    return F.array_union(*map(F.collect_set, column_pair))


def _has_bare_url() -> Column:
    return F.isnotnull("repo_id") & ~F.col("text").contains("/")


def _extract_links(batch_df: DataFrame) -> DataFrame:
    """Extract the URLs that contain a slash from both paper and repository rows."""
    abstract_urls = pieces("text", r"\P{IsWhite_Space}*/")
    urls = F.when(F.isnull("repo_id"), abstract_urls).otherwise(F.array("text"))
    links = batch_df.filter(F.col("text").contains("/")).withColumn(
        "url", F.explode(urls)
    )
    return links.drop("text")


def _match_bare_urls(staged_batch: ScratchTable, texts_dir: Folder) -> list[DataFrame]:
    """Append a batch's abstracts and bare URLs to `texts_dir` and match within nearby periods."""
    is_paper = F.isnotnull("paper_id")
    batch_df = staged_batch.rows
    with_partition_columns = batch_df.withColumns(
        {"is_paper": is_paper, "period": _time_bucket(_DAYS_PER_PERIOD)}
    )
    with_partition_columns.filter(is_paper | _has_bare_url()).write.parquet(
        texts_dir.uri, "append", with_partition_columns.columns[-2:]
    )

    def list_nearby_partitions(is_paper_value: str) -> list[str]:
        partitions = (
            texts_dir / f"is_paper={is_paper_value}/period={period}"
            for period in staged_batch.metrics["periods"]
        )
        return [partition.uri for partition in partitions if partition.exists()]

    if not list_nearby_partitions("false"):
        return []
    read_parquet = batch_df.sparkSession.read.schema(batch_df.schema).parquet
    bare_urls = read_parquet(*list_nearby_partitions("false"))
    abstracts = (
        read_parquet(*list_nearby_partitions("true"))
        if staged_batch.metrics["n_bare"]
        else batch_df.filter(is_paper)
    )
    paper_links = abstracts.withColumn(
        "url", F.explode(Openings.of(bare_urls, "text").pieces_of("text"))
    )
    return [
        _join_on_url_and_time(paper_links, bare_urls.withColumnRenamed("text", "url"))
    ]


def _join_on_url_and_time(papers_df: DataFrame, repos_df: DataFrame) -> DataFrame:
    """Join on URL and a 14-day bucket, so that only rows close in time are compared."""
    time_buckets = F.explode(F.array(_nearby_time_buckets(_JOIN_WINDOW_DAYS))).alias(
        "fortnight"
    )
    paper_links = papers_df.filter(F.isnull("repo_id")).select(
        "paper_id", "url", "day", time_buckets
    )
    repo_observations = repos_df.filter(F.isnull("paper_id")).select(
        "repo_id",
        "url",
        F.col("day").alias("repo_day"),
        _time_bucket(_JOIN_WINDOW_DAYS).alias("fortnight"),
    )
    is_within_window = F.abs(F.col("repo_day") - F.col("day")) <= MAX_DAYS_APART
    return (
        paper_links.join(repo_observations, ["url", "fortnight"])
        .filter(is_within_window)
        .select(*_MATCH_COLUMNS)
    )
