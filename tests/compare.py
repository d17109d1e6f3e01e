"""Helpers for comparing a DataFrame with the result of a DuckDB SQL query."""

import json

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from micspark.plans.archive import TABLE_SCHEMAS


def connect(archive_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with the archive tables registered as views."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{archive_dir}/{table}.parquet')"
        )
    return connection


def assert_matches_sql(
    df: DataFrame,
    connection: duckdb.DuckDBPyConnection,
    sql: str,
    ordered: bool = False,
) -> None:
    """Assert that schemas and rows match, allowing for floating-point error and JSON formatting differences."""
    actual = _normalize_types(df.toArrow())
    expected = _normalize_types(pa.table(connection.sql(sql)))
    assert actual.schema == expected.schema
    assert len(actual) == len(expected)
    if not ordered:
        fields_floats_last = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [(field.name, "ascending") for field in fields_floats_last]
        actual = actual.sort_by(sort_keys)
        expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            row = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            raise AssertionError(
                f"{field.name}, row {row}: {actual_col[row]} instead of {expected_col[row]}"
            )


def _normalize_types(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        return (
            pa.timestamp("us", "UTC") if pa.types.is_timestamp(data_type) else data_type
        )

    if "record_json" in table.column_names:
        values = [
            json.dumps(json.loads(text), sort_keys=True)
            for text in table["record_json"].to_pylist()
        ]
        table = table.set_column(
            table.column_names.index("record_json"),
            "record_json",
            pa.array(values, "string"),
        )
    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
