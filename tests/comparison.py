"""Compare query results against a DuckDB reference query over the same tables."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``tables_dir``."""
    connection = duckdb.connect()
    for table_path in Path(tables_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{source}')"
        )
    return connection


def assert_same_rows(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that column names, types and rows match, ignoring row order and within floating-point tolerance."""
    expected = connection.sql(sql).to_arrow_table()
    pd.testing.assert_frame_equal(
        _normalize_table(actual), _normalize_table(expected), rtol=1e-9, atol=1e-12
    )


def _normalize_table(table: pa.Table) -> pd.DataFrame:
    schema = pa.schema(
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    )
    sort_fields = sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    pdf = (
        table.cast(schema)
        .sort_by([(field.name, "ascending") for field in sort_fields])
        .to_pandas()
    )
    # Cast integers to strings so they are compared exactly rather than within the tolerance.
    int_fields = [field for field in schema if pa.types.is_integer(field.type)]
    return pdf.astype({f.name: str for f in int_fields}).rename(
        columns={f.name: f"{f.name} {f.type}" for f in int_fields}
    )
