"""Compare Spark results with DuckDB results or with each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.plans.definitions import prepend_shared_ctes


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table in ``data_dir``."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return conn


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with connect(data_dir) as conn:
        return pa.table(conn.sql(sql))


def query(data_dir: str, sql: str) -> pd.DataFrame:
    """Run SQL that may reference the CTEs shared by the report definitions, such as ``trades``."""
    return run_sql(data_dir, prepend_shared_ctes(sql)).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows. Floats use a tolerance; null and NaN are distinct."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_nested(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), (
                name,
                actual_col.combine_chunks().diff(expected_col.combine_chunks()),
            )


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding differences do not reorder rows."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.take(
        pc.sort_indices(table, [(field.name, "ascending") for field in sort_fields])
    )
