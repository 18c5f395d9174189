"""Ingest stored responses into raw tables. Bad input is reported and never empties a table."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwatch.operators import search
from fieldwatch.plans.layout import DataFolder, SourceFolder
from fieldwatch.schemas import RESPONSES
from fieldwatch.session import run_concurrently
from fieldwatch.sources import responses
from fieldwatch.sources.files import read_response_files
from fieldwatch.sources.folders import Folder
from fieldwatch.sources.responses import EMPTY, FAILED, FORMATS, OK, ResponseFormat
from fieldwatch.sources.scratch import scratch_table
from fieldwatch.sources.tables import (
    create_literal_df,
    resolve_table_folder,
    read_table,
    replace_table,
)

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "source string, status string, n_payloads long, n_failed long, n_empty long, n_rows long"


@dataclass(frozen=True)
class IngestReport:
    """Ingestion result for one source: `ok` if it produced rows, otherwise `failed` or `empty`."""

    source: str
    status: str
    n_payloads: int = 0
    n_failed: int = 0
    n_empty: int = 0
    n_rows: int = 0


def read_responses(spark: SparkSession, path: str, form: ResponseFormat) -> DataFrame:
    """Read responses from a Parquet table, such as an archive, or a folder of response files."""
    folder = resolve_table_folder(spark, path)
    if folder.name.endswith(".parquet") or folder.holds("{*,*/*,*/*/*}.parquet"):
        return read_table(spark, path, RESPONSES)
    return read_response_files(spark, path, form)


def _select_search_results(
    raw_df: DataFrame, source: str, query: str, max_results: int | None
) -> DataFrame:
    target = search.TARGETS[source]
    if max_results is None:
        return search.matching_rows(raw_df, target, query)
    return search.get_latest_matches(
        raw_df, target, query, max_results, whole_rows=True
    ).drop("place")


def ingest(
    spark: SparkSession,
    form: ResponseFormat,
    responses_path: str,
    output_dir: str,
    *,
    query: str | None = None,
    max_results: int | None = None,
) -> IngestReport:
    """Parse one source's responses once and write them to a `SourceFolder` at `output_dir`.

    Malformed responses are always recorded. The archive and raw table are overwritten only if the
    run produces rows; a first run with no rows creates an empty raw table. `query` filters the raw
    table to matching rows, and `max_results` limits it to the latest matches.
    """
    if query is None and max_results is not None:
        raise ValueError("max_results limits the hits of a query, but none was given")
    output = SourceFolder(output_dir)
    responses_df = read_responses(spark, responses_path, form)
    is_failed = F.col("status") == FAILED
    parsed = scratch_table(
        responses.parse(responses_df, form).withColumn(
            "payload", F.when(is_failed, F.col("payload"))
        ),
        n_failed=F.count_if(is_failed),
        n_empty=F.count_if(F.col("status") == EMPTY),
        n_records=F.coalesce(F.sum("n_records"), F.lit(0)),
    )
    n_failed, n_empty, n_rows = (
        parsed.metrics[name] for name in ("n_failed", "n_empty", "n_records")
    )
    try:
        raw_df = responses.raw_rows(parsed.rows, form)
        if query is not None:
            raw_df = _select_search_results(raw_df, form.source, query, max_results)
            n_rows = raw_df.count()
        replace_table(
            parsed.rows.filter(is_failed).select(*RESPONSES.names), output.malformed
        )
        is_replay = (
            Folder(spark, responses_path).uri == Folder(spark, output.archive).uri
        )
        if n_rows and not is_replay:
            replace_table(responses_df, output.archive)
        if n_rows or not resolve_table_folder(spark, output.table).exists():
            replace_table(raw_df, output.table)
    finally:
        parsed.drop()

    status = OK if n_rows else FAILED if n_failed else EMPTY
    report = IngestReport(form.source, status, parsed.n_rows, n_failed, n_empty, n_rows)
    log.info("%s; the malformed responses are listed in %s", report, output.malformed)
    return report


def ingest_sources(
    spark: SparkSession, responses_paths: Mapping[str, str], data_dir: str
) -> DataFrame:
    """Ingest each source from its path and return one report row per source.

    An error in one source is logged and reported as `failed` without stopping the others.
    """

    def try_ingest(source: str) -> IngestReport:
        output_dir = DataFolder(data_dir).raw(source).root
        try:
            return ingest(spark, FORMATS[source], responses_paths[source], output_dir)
        except Exception:
            log.exception("ingesting %s failed; its raw table is unchanged", source)
            return IngestReport(source, FAILED)

    reports = run_concurrently(spark, try_ingest, responses_paths)
    return create_literal_df(
        spark, [asdict(report) for report in reports], _REPORT_SCHEMA
    )
