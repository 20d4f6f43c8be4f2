"""Compare a Spark result with a DuckDB query over the same data directory."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from callcast.sources.dataset import TABLE_SCHEMAS


def run_sql(data_dir: str, statement: str, **results: DataFrame) -> pa.Table:
    """Run SQL in DuckDB over the tables in ``data_dir`` and any Spark ``results``, registered by name."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name, result in results.items():
        connection.register(name, result.toArrow())
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE TABLE {name} AS SELECT * FROM '{files}'")
    return pa.table(connection.sql(statement))


def fetch_one_row(data_dir: str, statement: str, **results: DataFrame) -> dict:
    (row,) = run_sql(data_dir, statement, **results).to_pylist()
    return row


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Return a column's values in ascending order, nulls first."""
    return [value for (value,) in collect_sorted_rows(df.select(column))]


def get_input_files(df: DataFrame) -> set[str]:
    """Return the paths of the files that the DataFrame's rows were read from."""
    return set(
        collect_sorted_values(df.selectExpr("input_file_name() AS file"), "file")
    )


def collect_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows in a deterministic order, with timestamps as naive UTC."""
    table = _to_arrow(table)
    # Floats are rounded and compared last so that floating-point error cannot change the order.
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in column_order])


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    if _tables_identical(actual, expected):
        return
    assert actual.num_columns == expected.num_columns
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    expected = run_sql(data_dir, statement)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def _to_arrow(table: pa.Table | DataFrame) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    )
    return pa.table(list(columns), names=table.column_names)


def _tables_identical(actual: pa.Table, expected: pa.Table) -> bool:
    """Check for exact equality, as a fast path that avoids comparing large results row by row."""
    if actual.schema != expected.schema or any(
        map(pa.types.is_nested, actual.schema.types)
    ):
        return False
    sort_keys = [(name, "ascending") for name in actual.column_names]
    return actual.sort_by(sort_keys).equals(expected.sort_by(sort_keys))


def _sort_key(value) -> tuple:
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 6))
    return (1, value)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
