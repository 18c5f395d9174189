"""Tests that every query with reference SQL matches DuckDB's rows, columns and types."""

import pyarrow as pa
import pytest

from fieldwatch.catalog import discover_queries, list_sql_names
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    if pa.types.is_nested(data_type):
        return f"list of {_normalize_type_name(data_type.value_type)}"
    return str(data_type).removeprefix("large_").removesuffix("_view")


@pytest.mark.parametrize("name", [name for name in list_sql_names() if name in QUERIES])
def test_query_matches_reference_sql(result_of, tables_dir, name):
    actual = result_of(name, tables_dir)
    expected = run_sql(tables_dir, name)

    assert actual.schema.names == expected.schema.names
    assert list(map(_normalize_type_name, actual.schema.types)) == list(
        map(_normalize_type_name, expected.schema.types)
    )
    assert expected.num_rows > 0
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
