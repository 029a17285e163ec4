"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reelmetrics.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    rows = list(rows)
    values = [
        [row[i] if i < len(row) else None for row in rows] for i in range(len(schema))
    ]
    return pa.table(values, schema=schema)


def table(spark, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def add_file(data_dir: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write rows to a new Parquet part file in the table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        arrow_table(table_name, rows), path, compression="none", use_dictionary=False
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to a data directory, leaving unspecified tables empty."""
    for table_name in SCHEMAS:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB SQL query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(query).to_arrow_table()


def rows_of(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, ignoring small floating-point differences when ordering."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = [tuple(row.values()) for row in result.to_pylist()]

    def to_sort_key(value):
        return (
            value is not None,
            round(value, 7) if isinstance(value, float) else value,
        )

    return sorted(result, key=lambda row: [to_sort_key(value) for value in row])


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = rows_of(actual)
    expected = rows_of(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
