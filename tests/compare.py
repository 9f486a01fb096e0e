"""Helpers for comparing Spark results with DuckDB query results over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from plantwatch.sources.dataset import TABLE_SCHEMAS


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            table_path = Path(data_dir) / f"{table}.parquet"
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in a deterministic order, with timestamps as naive UTC."""
    table = _to_normalized_arrow(result)
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding errors."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert list(actual.schema) == list(
        expected.schema
    ), f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    naive_timestamp = pa.timestamp("us")
    types = [
        naive_timestamp if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    types = [
        pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype
        for dtype in types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted
