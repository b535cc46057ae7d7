"""Read and write job output as Parquet or ORC."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)
from pyspark.sql.types import StructType

from tallymill.operators.layout import compute_bucket_id, repartition_for_buckets
from tallymill.session import run_concurrently
from tallymill.workspace import get_escaped_root, exists, require_safe_overwrite


def write_and_reload(
    df: DataFrame, folder: str, file_format: str = "parquet", **options: object
) -> DataFrame:
    """Overwrite the folder with the DataFrame and read it back."""
    require_safe_overwrite(df.sparkSession, folder)
    df.write.save(folder, file_format, "overwrite", **options)
    return df.sparkSession.read.load(folder, file_format, df.schema, **options)


def write_and_reload_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Run `write_and_reload` on the tables concurrently, writing each to a subfolder named after it."""
    return dict(
        zip(
            tables,
            run_concurrently(
                spark,
                lambda name: write_and_reload(tables[name], f"{folder}/{name}"),
                tables,
            ),
        )
    )


def write_and_reload_by_key(
    df: DataFrame, folder: str, key: str, partitions: int
) -> DataFrame:
    """Like `write_and_reload`, but write all rows of a key to the same ``partition_no`` subfolder.

    Multiple tasks write to each subfolder, so a hot key's rows are co-located without going through a single task.
    """
    require_safe_overwrite(df.sparkSession, folder)
    bucketed_df = repartition_for_buckets(df, key, partitions).withColumn(
        "partition_no", compute_bucket_id([key], partitions)
    )
    writer = bucketed_df.write.partitionBy("partition_no").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(folder, mode="overwrite")
    return df.sparkSession.read.schema(bucketed_df.schema).parquet(folder)


def publish(
    df: DataFrame, folder: str | None, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return a job's result sorted by ``order_by``. If a folder is given, write the sorted result there first."""

    def apply_sort(input_df: DataFrame) -> DataFrame:
        return input_df.orderBy(*order_by) if order_by else input_df

    return apply_sort(
        df if folder is None else write_and_reload(apply_sort(df), folder)
    )


def read_or_empty(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet folder, or return an empty DataFrame if it does not exist."""
    if exists(spark, folder):
        return spark.read.schema(schema).parquet(folder)
    return spark.createDataFrame([], schema).limit(0)


def source_file_name() -> Column:
    """Return the name of each row's source file. Requires a file-based source."""
    return percent_decode(col("_metadata.file_name"))


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return the URI-encoded path of each row's source file, relative to the folder it was read from."""
    return substr("_metadata.file_path", lit(len(get_escaped_root(spark, folder)) + 1))


def percent_decode(name: Column) -> Column:
    """Percent-decode a name, or return it unchanged if any escape is invalid. Plus signs are preserved."""
    decoded = try_url_decode(replace(name, lit("+"), lit("%2B")))
    return coalesce(when(name.contains("%"), decoded), name)


def file_partition_id() -> Column:
    """Parse each row's original partition ID from its file name. Requires files written by Spark."""
    return substring_index(
        substring_index("_metadata.file_name", "-", 2), "-", -1
    ).cast("int")
