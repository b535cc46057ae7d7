"""SQL query execution and UDF registration."""

import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.types import DataType

from tallymill.plans.requests import QueryPlan
from tallymill.plans.sizes import fits_broadcast
from tallymill.reporting import log
from tallymill.sources.tables import read_table

# Also match quoted text and comments, so that their contents are not mistaken for hints.
_HINT_TOKEN_PATTERN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*(\+?).*?\*/""",
    re.DOTALL,
)
_BROADCAST_HINT_PATTERN = re.compile(
    r"\b(?:BROADCAST|BROADCASTJOIN|MAPJOIN)\b(?:\s*\(([^)]*)\))?", re.IGNORECASE
)
# Spark ignores unrecognized hints.
_DISABLED_BROADCAST_HINT = "WITHDRAWN_BROADCAST"


def answer(
    spark: SparkSession, query: str, data_dir: str, tables: Sequence[str]
) -> DataFrame:
    """Register tables from ``data_dir`` as session-scoped temp views of the same names and run the SQL query.

    The target of each broadcast hint is measured first. If it is too large, only that hint is disabled.
    File skipping uses min/max statistics, except for tables filtered on a floating-point column,
    because those statistics may exclude NaN.
    """
    views = {table: read_table(spark, data_dir, table) for table in tables}
    for table, df in views.items():
        df.createOrReplaceTempView(table)
    filter_cols = QueryPlan(spark, query).filtered_columns()
    for table, df in views.items():
        if any(
            name in filter_cols and dtype in ("float", "double")
            for name, dtype in df.dtypes
        ):
            read_table(spark, data_dir, table, keep_nan=True).createOrReplaceTempView(
                table
            )

    hints = " ".join(
        token[0] for token in _HINT_TOKEN_PATTERN.finditer(query) if token[1]
    )
    broadcastable_tables = []
    for name in {
        name
        for hint in _BROADCAST_HINT_PATTERN.finditer(hints)
        for name in _parse_hint_tables(hint)
    }:
        if all(
            map(
                fits_broadcast,
                QueryPlan(
                    spark, _filter_broadcast_hints(query, [name])
                ).broadcast_sides(),
            )
        ):
            broadcastable_tables.append(name)
        else:
            log.warning(
                "Ignoring a hint of the request: %s is too large to broadcast",
                name or "its subquery",
            )
    return spark.sql(_filter_broadcast_hints(query, broadcastable_tables))


def register_udf(
    spark: SparkSession, name: str, func: Callable, return_type: DataType | str
) -> None:
    """Register a Python function with any number of arguments as a SQL UDF. Nulls are passed as None.

    Values are transferred in Arrow batches, but UDFs are opaque to the optimizer, so prefer built-in functions.
    """
    spark.udf.register(name, udf(func, return_type, useArrow=True))


def _parse_hint_tables(hint: re.Match) -> list[str]:
    """Return the table names in a broadcast hint. An empty name refers to the query containing the hint."""
    return [name.strip() for name in (hint[1] or "").split(",")]


def _filter_broadcast_hints(query: str, allowed_tables: Collection[str]) -> str:
    def rewrite_hint(hint: re.Match) -> str:
        tables = [name for name in _parse_hint_tables(hint) if name in allowed_tables]
        return (
            hint[0]
            if tables == _parse_hint_tables(hint)
            else (
                f"BROADCAST({', '.join(tables)})"
                if tables
                else _DISABLED_BROADCAST_HINT
            )
        )

    return _HINT_TOKEN_PATTERN.sub(
        lambda token: (
            _BROADCAST_HINT_PATTERN.sub(rewrite_hint, token[0])
            if token[1]
            else token[0]
        ),
        query,
    )
