"""Shared test helpers for comparing results, querying DuckDB and writing input files."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.operators.skew import MIN_SLICE_ROWS
from tallymill.plans.sizes import BROADCAST_LIMIT, HASH_PARTITION_LIMIT
from tallymill.sources.tables import SCHEMAS

# Settings that force small test inputs through the large-input code paths.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    BROADCAST_LIMIT: 0,
    HASH_PARTITION_LIMIT: 0,
    MIN_SLICE_ROWS: 20,
}


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as plain tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in a data directory.

    The tables are loaded first because direct Parquet scans skip files based on statistics that ignore NaN.
    """
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if name in query:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create(name)
        return connection.sql(query).to_arrow_table()


def assert_rows(
    result: DataFrame | Iterable[tuple],
    expected: Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that the result has the expected rows, including duplicates. Doubles are compared with a tolerance."""
    actual_rows = rows_of(result) if isinstance(result, DataFrame) else list(result)
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]} vs {expected_rows[:20]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"


def assert_matches_sql(
    result: DataFrame, data_dir: str, query: str, ordered: bool = False
) -> None:
    """Assert that the result has the same columns, types and rows as DuckDB returns for the query."""
    actual = result.toArrow()
    expected = query_duckdb(data_dir, query)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    assert_rows(rows_of(actual), rows_of(expected), ordered)


def write_files(
    folder: Path, files: Mapping[str, Sequence[str]], line_ending: str = "\n"
) -> str:
    """Write each list of lines as a UTF-8 file in the folder."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(folder)


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    row_counts = df.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()
    return max(row_counts) / sum(row_counts)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return (
            math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(one)
            and math.isnan(other)
        )
    return one == other


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with doubles last, so that rounding errors do not determine which rows are compared."""
    exact_values = [
        (
            "double"
            if isinstance(value, float)
            else repr(value.timestamp() if isinstance(value, datetime) else value)
        )
        for value in row
    ]
    return exact_values, [
        (1, 0.0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]
