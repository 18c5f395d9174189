"""Test helpers for building small input tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fieldwatch.catalog import load_reference_sql
from fieldwatch.schemas import INPUT_TABLES

Rows = list[dict]


def day(offset: float) -> datetime:
    """Return the UTC timestamp `offset` days after Monday, 6 January 2025."""
    return datetime(2025, 1, 6, tzinfo=UTC) + timedelta(days=offset)


def paper(arxiv_id: str, **values: object) -> dict:
    text_fields = dict.fromkeys(["title", "abstract", "published", "updated"], "")
    entry_url = f"http://papers.example.org/abs/{arxiv_id}"
    row = {
        "source": "arxiv",
        "id": entry_url,
        "authors": [],
        "categories": [],
        **text_fields,
    }
    return {**row, "ingested_at": day(0), **values}


def repo(repo_id: str, **values: object) -> dict:
    return {"source": "github", "id": repo_id, "ingested_at": day(0), **values}


def document(doc_id: str, **values: object) -> dict:
    source, _, source_id = doc_id.partition(":")
    row = {
        "source": source,
        "source_id": source_id,
        "doc_id": doc_id,
        "ingested_at": day(0),
    }
    return row | values


def make_response_rows(*payloads: str | None) -> Rows:
    return [
        {"payload_id": payload_id, "fetched_at": day(payload_id), "payload": payload}
        for payload_id, payload in enumerate(payloads, 1)
    ]


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name]))


def make_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `output_dir` as Parquet; omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_stored_rows(tables_dir: str, name: str) -> Rows:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in collect_rows(df.select(name))]


@cache
def run_sql(tables_dir: str, name: str) -> pa.Table:
    return run_duckdb_sql(tables_dir, load_reference_sql(name))


def run_duckdb_sql(tables_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(tables_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(statement))


def _normalize_value(value: object) -> object:
    match value:
        case float():
            return float(f"{value:.9g}")
        case datetime():
            return value.astimezone(UTC).isoformat()
        case list():
            return tuple(map(_normalize_value, value))
        case dict():
            return tuple(
                (name, _normalize_value(value[name])) for name in sorted(value)
            )
    return value


def assert_same_rows(
    actual: DataFrame | Rows, expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that the rows are equal as multisets, rounding floats to nine significant digits."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus: {extra[:2]}; missing: {missing[:2]}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
