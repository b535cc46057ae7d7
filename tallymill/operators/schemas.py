"""Schema validation and enforcement. Missing columns and type mismatches fail before any row is read."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StringType, StructField, StructType


class SchemaError(ValueError):
    """Raised when data does not match the expected schema."""


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing DDL strings such as ``"id bigint not null, name string"``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def build_string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the input"
) -> None:
    """Raise a SchemaError listing any required columns that are missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(
            f"{table_name} has no column {', '.join(missing)}; it has {', '.join(df.columns)}"
        )


def require_types(
    df: DataFrame, schema: StructType | str, table_name: str = "the input"
) -> None:
    """Raise a SchemaError if an expected column is missing or has the wrong type."""
    expected_schema = as_struct(schema)
    require_columns(df, expected_schema.names, table_name)
    for field in expected_schema:
        actual_type = df.schema[field.name].dataType.simpleString()
        expected_type = field.dataType.simpleString()
        if actual_type != expected_type:
            raise SchemaError(
                f"column {field.name} of {table_name} is {actual_type}, not {expected_type}"
            )


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to the declared types."""
    target_schema = as_struct(schema)
    require_columns(df, target_schema.names)
    return df.select(
        *(
            df[field.name].cast(field.dataType).alias(field.name)
            for field in target_schema
        )
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``n_rows`` and ``n_nulls`` for each column, computed in a single pass."""
    n_rows = count("*")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            n_rows.alias("n_rows"),
            (n_rows - count(name)).alias("n_nulls"),
        )
        for name in columns
    ]
    return df.agg(array(*column_stats).alias("figures")).select(inline("figures"))
