"""Compare Spark results against DuckDB reference queries."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Statistics rounded to two decimals can differ by 0.01 because ties may round either way.
_TOLERANCES = {"numeric_summary": 0.0101}


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(
    name: str, actual_df: DataFrame, query: str, data_dir: str
) -> None:
    """Assert that columns, types and rows match the query result, ignoring row order."""
    assert_same_tables(
        actual_df.toArrow(), run_sql(query, data_dir), _TOLERANCES.get(name, 1e-9)
    )


def assert_same_tables(actual: pa.Table, expected: pa.Table, tolerance: float) -> None:
    """Assert table equality. Only floats may differ, by ``tolerance`` plus a small relative error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, 1e-12, tolerance, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
