"""Helpers for comparing Spark results against reference queries run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in data_dir.glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual = _sort_table(df.toArrow())
    expected = _sort_table(run_sql(sql, data_dir))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist()
            ):
                assert actual_row[name] == expected_row[name], (
                    actual_row,
                    expected_row,
                )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
