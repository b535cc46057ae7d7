"""Create DataFrames from Python records, either a small local list or a distributed collection."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tallymill.operators.schemas import SchemaError, as_struct, conform_to_schema

# The Python types accepted for each Spark data type.
_ACCEPTED_PYTHON_TYPES = {
    "boolean": (bool,),
    "byte": (int,),
    "short": (int,),
    "integer": (int,),
    "long": (int,),
    "float": (float, int),
    "double": (float, int),
    "decimal": (Decimal,),
    "string": (str,),
    "binary": (bytes, bytearray),
    "date": (date,),
    "timestamp": (datetime,),
    "timestamp_ntz": (datetime,),
    "array": (list, tuple),
}


def table_from_list(
    spark: SparkSession, records: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small list of tuples, with its exact size known to Spark for join planning.

    Values are never coerced: a type mismatch, or None in a ``not null`` column, raises a SchemaError.
    """
    target_schema = as_struct(schema)
    for record_number, record in enumerate(records, start=1):
        if not isinstance(record, list | tuple) or len(record) != len(target_schema):
            raise SchemaError(
                f"record {record_number} must have {len(target_schema)} values, but is {record!r}"
            )
        for field, value in zip(target_schema, record):
            if not _is_valid_value(value, field):
                raise SchemaError(
                    f"record {record_number} has {value!r} for {field.simpleString()}"
                )
    record_dicts = [dict(zip(target_schema.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(target_schema)),
        target_schema,
    )


def table_from_records(
    spark: SparkSession, records: RDD | DataFrame, schema: StructType | str
) -> DataFrame:
    """Convert an RDD or DataFrame of records to a DataFrame with the schema's columns, in schema order.

    RDD records may be objects, named tuples, Rows or dictionaries, which are read by field
    name, or plain tuples in schema order. They are never collected to the driver.
    """
    if isinstance(records, DataFrame):
        return conform_to_schema(records, schema)
    target_schema = as_struct(schema)
    field_names = target_schema.names
    return spark.createDataFrame(
        records.map(lambda record: _extract_values(record, field_names)), target_schema
    )


def _is_valid_value(value: object, field: StructField) -> bool:
    if value is None:
        return field.nullable
    return type(value) in _ACCEPTED_PYTHON_TYPES.get(field.dataType.typeName(), ())


def _extract_values(record: object, field_names: list[str]) -> tuple:
    if type(record) in (tuple, list):
        return tuple(record)
    if isinstance(record, Mapping | Row):
        return tuple(record[name] for name in field_names)
    return tuple(getattr(record, name) for name in field_names)
