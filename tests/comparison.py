"""Helpers for comparing Spark results with DuckDB's, ignoring row order and floating-point rounding error."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugespark.plans.statements import statement
from gaugespark.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL statement from ``gaugespark.plans`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement(name)).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = ", ".join(f'"{field.name}"' for field in fields_floats_last)
    return duckdb.from_arrow(table).order(sort_keys).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_close = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-11, atol=1e-9, equal_nan=True
            )
            mismatches = np.flatnonzero(
                ~is_close | (left.is_null().to_numpy() != right.is_null().to_numpy())
            ).tolist()
        else:
            pairs = (
                ()
                if left.equals(right)
                else zip(left.to_pylist(), right.to_pylist(), strict=True)
            )
            mismatches = [
                i
                for i, (left_value, right_value) in enumerate(pairs)
                if left_value != right_value
            ]
        assert not mismatches, (
            f"{name} differs in {len(mismatches)} rows, first in "
            f"{actual.slice(mismatches[0], 1).to_pylist()} against {expected.slice(mismatches[0], 1).to_pylist()}"
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
