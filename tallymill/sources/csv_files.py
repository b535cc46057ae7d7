"""Readers for folders of CSV files.

Blank lines are skipped, fields are quoted with double quotes, empty and missing fields become null, and extra
fields are ignored. Records must be single-line, which lets Spark read large files in parallel splits.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import DoubleType, IntegralType, StructField, StructType

from tallymill.functions.fields import csv_options
from tallymill.functions.numbers import decimal_number, whole_number
from tallymill.operators.schemas import as_struct, build_string_schema
from tallymill.sources.text_files import load_files


def read_csv_with_header(
    spark: SparkSession, folder: str, infer_types: bool = False
) -> DataFrame:
    """Read CSV files with a header. Columns are strings unless types are inferred, which costs an extra pass.

    A file whose header differs from the others fails the read rather than silently misaligning its columns.
    """
    reader = spark.read.options(**csv_options(spark), recursiveFileLookup=True)
    return reader.csv(folder, header=True, inferSchema=infer_types, enforceSchema=False)


def read_csv_with_schema(
    spark: SparkSession, folder: str, schema: StructType | str, header: bool = False
) -> DataFrame:
    """Read CSV files with the given schema in one pass. A failed cast yields null without affecting other fields."""
    target_schema = as_struct(schema)
    reader = spark.read.options(**csv_options(spark), recursiveFileLookup=True)
    raw_df = reader.csv(folder, build_string_schema(target_schema.names), header=header)
    return raw_df.select(
        *(
            _cast_field(raw_df[field.name], field).alias(field.name)
            for field in target_schema
        )
    )


def read_csv_fields(spark: SparkSession, folder: str, n_fields: int) -> DataFrame:
    """Read ``file_name`` and the leading ``fields`` of each line, including headers, in `parse_csv_fields` format."""
    field_names = [f"_{position}" for position in range(1, n_fields + 1)]
    reader = (
        spark.read.format("csv")
        .options(**csv_options(spark))
        .schema(build_string_schema(field_names))
    )
    return load_files(reader, folder).select(
        "file_name", struct(*field_names).alias("fields")
    )


def _cast_field(raw_value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return whole_number(raw_value, field.dataType.simpleString())
    if isinstance(field.dataType, DoubleType):
        return decimal_number(raw_value, padding=" ")
    return raw_value.try_cast(field.dataType)
