"""Input tables and their declared schemas. Each is stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.schemas import SchemaError

# Raw files are archived as one row per line.
_LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "shop_orders": (
        "order_id bigint, customer_id bigint, product_id bigint, quantity int, amount double, "
        "dt date, ship_date string, returned int"
    ),
    "shop_customers": "customer_id bigint, country string",
    "products": "product_id bigint, category_id bigint, price double",
    "categories": "category_id bigint, category_name string, division string",
    "product_reviews": (
        "review_id bigint, product_id bigint, customer_id bigint, order_id bigint, product_title string, "
        "star_rating double, review_body string, reviewed_at timestamp_ltz"
    ),
    "regional_sales": "region string, category string, amount double",
    "order_topic": (
        "topic string, msg_partition int, msg_offset bigint, msg_time timestamp_ltz, "
        "msg_key binary, msg_value binary"
    ),
    "text_lines": _LINES_SCHEMA,
    "order_csv_lines": _LINES_SCHEMA,
    "payment_csv_lines": _LINES_SCHEMA,
    "employee_csv_lines": _LINES_SCHEMA,
    "lineitem": "l_orderkey bigint, l_linenumber int, l_extendedprice double, l_suppkey bigint",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int",
    "nation": "n_nationkey int, n_name string",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Many Parquet writers omit NaN from min/max statistics, while Spark sorts NaN above every number. Pruning on
# those statistics makes a filter like "amount > 50" skip matching rows. With these options the filter is
# still pushed down, but prunes only on the files' dictionaries, which do include NaN.
KEEP_NAN_OPTIONS = {
    "parquet.filter.stats.enabled": "false",
    "parquet.filter.columnindex.enabled": "false",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str, keep_nan: bool = False
) -> DataFrame:
    """Read an input table by name, optionally selecting columns; see `read_parquet_with_schema`."""
    return read_parquet_with_schema(
        spark, table_path(data_dir, name), SCHEMAS[name], *columns, keep_nan=keep_nan
    )


def read_parquet_with_schema(
    spark: SparkSession, path: str, schema: str, *columns: str, keep_nan: bool = False
) -> DataFrame:
    """Read all or selected columns of a Parquet table with an explicit schema. Missing columns raise `SchemaError`.

    Set ``keep_nan`` if the rows will be filtered by a lower bound on a double column; see `KEEP_NAN_OPTIONS`.
    """
    reader = spark.read.options(**KEEP_NAN_OPTIONS) if keep_nan else spark.read
    df = reader.schema(schema).parquet(path)
    df = df.select(*columns) if columns else df
    require_stored_columns(spark, path, df)
    return df


def require_stored_columns(spark: SparkSession, path: str, df: DataFrame) -> None:
    """Raise `SchemaError` if the stored table lacks a column of ``df``, which Spark would fill with nulls.

    Like Spark's schema inference, this reads a single file's footer. It does not trigger a Spark job.
    """
    files = df._jdf.inputFiles()
    if len(files) and (missing := missing_columns(spark, files[0], df.columns)):
        raise SchemaError(f"{path} has no column {', '.join(missing)}")


def missing_columns(
    spark: SparkSession, file_uri: str, columns: Sequence[str]
) -> list[str]:
    """Return the columns that are missing from a Parquet file, compared case-insensitively."""
    jvm = spark._jvm
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(file_uri)
    )
    skip_row_groups = getattr(
        jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    ).SKIP_ROW_GROUPS
    footer = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").readFooter(
        spark._jsparkSession.sessionState().newHadoopConf(), path, skip_row_groups
    )
    schema = footer.getFileMetaData().getSchema()
    stored_columns = {
        schema.getFieldName(index).lower() for index in range(schema.getFieldCount())
    }
    return [name for name in columns if name.lower() not in stored_columns]


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that validate it against a declared schema."""
    return spark.read.parquet(table_path(data_dir, name))
