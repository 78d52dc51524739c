"""Helpers for comparing Spark results with DuckDB."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wardflow.queries.extract import SCHEMAS


def run_sql(extract_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{extract_dir}/{table}.parquet").create_view(table)
        return conn.sql(query).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _sort_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first so that rounding errors do not determine the order."""
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            sortable_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    return list(zip(*table.sort_by(sort_keys).to_pydict().values(), strict=True))


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return found == wanted
