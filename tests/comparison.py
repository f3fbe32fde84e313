"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` matches the query's rows and types, comparing only the columns the query returns."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert [
        name for name in result.columns if name in expected.column_names
    ] == expected.column_names
    actual = result.toArrow().select(expected.column_names)
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> zip:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return zip(*(column.to_pylist() for column in sorted_table.columns))


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
