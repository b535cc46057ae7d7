"""Bucketed tables, with joins and aggregations that avoid both a shuffle and a sort.

Spark reads each bucket in one task and relies on its sort order only if the bucket is a single file. Each
bucket is therefore written as one file, while hot-key rows go to separate files that are written and read
in parallel. These files are identified by the task ID and bucket ID that Spark includes in each file name.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract, when
from pyspark.sql.types import StructType

from tallymill.operators.joins import lookup_join
from tallymill.operators.layout import compute_bucket_id
from tallymill.operators.skew import HotKeys, min_slice_rows
from tallymill.plans.sizes import estimate_size_bytes
from tallymill.reporting import log
from tallymill.session import SPLIT_SIZE, get_shuffle_partitions, size_in_bytes
from tallymill.sources.catalog import describe_table, unregister_table
from tallymill.sources.columnar import file_partition_id
from tallymill.workspace import (
    materialize,
    qualify_path,
    read_note,
    require_safe_overwrite,
    new_scratch_path,
    write_text_file,
)

BUCKET_OUTPUT_ORDERING = "spark.sql.legacy.bucketedTableScan.outputOrdering"

_BUCKET_METADATA_FILE = "_buckets.json"
_BUCKET_FILE_PATTERN = re.compile(r"/part-(\d+)-[^/]*_(\d+)\.[^/]*$")

# A bucket is oversized if it exceeds 8 input splits (1 GB by default), or if it has more than twice the
# average row count and is large enough for the skew to matter (half a million rows by default).
_MAX_SPLITS_PER_BUCKET = 8
_SKEW_FACTOR = 2
_SKEW_THRESHOLD_SLICES = 50


def save_bucketed_table(
    rows: DataFrame,
    table_name: str,
    folder: str,
    key: str,
    buckets: int,
    hot: HotKeys | None = None,
) -> None:
    """Create or replace a Parquet table bucketed by ``key`` and sorted by it within each file.

    Hot keys are detected unless ``hot`` is provided. If the bucket count is too low, it is still used and a
    warning is logged.
    """
    spark = rows.sparkSession
    require_safe_overwrite(spark, folder)
    hot = hot or HotKeys.of(rows, [key], buckets)
    salted_df = hot.scatter(rows, "_slice", others=None)
    partition_id = compute_bucket_id([key], buckets)
    num_partitions = buckets
    if hot.slices is not None:
        num_partitions += get_shuffle_partitions(spark)
        partition_id = when(col("_slice").isNull(), partition_id).otherwise(
            buckets + compute_bucket_id([key, "_slice"], num_partitions - buckets)
        )
    writer = (
        salted_df.repartitionById(num_partitions, partition_id)
        .drop("_slice")
        .write.bucketBy(buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(
        table_name,
        format="parquet",
        mode="overwrite",
        path=qualify_path(spark, folder),
        maxRecordsPerFile=0,
    )
    metadata = {
        "key": key,
        "buckets": buckets,
        "schema": spark.table(table_name).schema.jsonValue(),
    }
    write_text_file(spark, f"{folder}/{_BUCKET_METADATA_FILE}", json.dumps(metadata))

    if (
        required_buckets := -(
            -estimate_size_bytes(spark.table(table_name)) // _max_bucket_bytes(spark)
        )
    ) > buckets:
        log.warning(
            "%d buckets are too few for %s, as one task reads each; %d would fit",
            buckets,
            table_name,
            required_buckets,
        )


def register_bucketed_table(spark: SparkSession, table_name: str, folder: str) -> None:
    """Register the output of a completed `save_bucketed_table` call in the catalog without modifying any files."""
    metadata = json.loads(read_note(spark, f"{folder}/{_BUCKET_METADATA_FILE}"))
    quoted_key = "`" + metadata["key"].replace("`", "``") + "`"
    unregister_table(spark, table_name)
    spark.sql(
        f"""
        CREATE TABLE IDENTIFIER(:name) ({StructType.fromJson(metadata["schema"]).toDDL()}) USING parquet
        CLUSTERED BY ({quoted_key}) SORTED BY ({quoted_key}) INTO {int(metadata["buckets"])} BUCKETS LOCATION :folder
        """,
        {"name": table_name, "folder": qualify_path(spark, folder)},
    )


@contextmanager
def temporary_buckets(
    rows: DataFrame, key: str, buckets: int, hot: HotKeys | None = None
) -> Iterator[str]:
    """Write a bucketed copy to scratch storage, yield its table name, and unregister it on exit."""
    table_name = f"buckets_{uuid4().hex}"
    try:
        save_bucketed_table(
            rows,
            table_name,
            new_scratch_path(rows.sparkSession, "bucketed"),
            key,
            buckets,
            hot,
        )
        yield table_name
    finally:
        unregister_table(rows.sparkSession, table_name)


def bucketed_join(spark: SparkSession, left_table: str, right_table: str) -> DataFrame:
    """Inner join two tables on their shared bucket column, using a bucketed join regardless of size.

    Rows in hot-key files are joined in place to a materialized copy of only their matching rows. Enables
    `BUCKET_OUTPUT_ORDERING` for the rest of the session unless it is already set.
    """
    keys, buckets = _get_bucket_spec(spark, left_table)
    if (keys, buckets) != _get_bucket_spec(spark, right_table):
        raise ValueError(f"{left_table} and {right_table} are not bucketed alike")
    spark.conf.set(
        BUCKET_OUTPUT_ORDERING, spark.conf.get(BUCKET_OUTPUT_ORDERING, "true")
    )

    def join_hot_rows(hot_df: DataFrame, other_df: DataFrame) -> DataFrame:
        hot_keys_df = materialize(hot_df.select(keys).distinct(), "hot-keys")
        return lookup_join(
            hot_df,
            materialize(lookup_join(other_df, hot_keys_df, keys, "semi"), "partners"),
            keys,
        )

    (left_regular_df, left_hot_df), (right_regular_df, right_hot_df) = (
        _split_hot_rows(spark, table_name, buckets)
        for table_name in (left_table, right_table)
    )
    joined_df = left_regular_df.join(right_regular_df.hint("merge"), keys)
    if left_hot_df is not None:
        joined_df = joined_df.union(
            join_hot_rows(left_hot_df, spark.table(right_table))
        )
    if right_hot_df is not None:
        joined_df = joined_df.unionByName(join_hot_rows(right_hot_df, left_regular_df))
    return joined_df


def bucketed_aggregate(
    spark: SparkSession, table_name: str, *aggregates: Column
) -> DataFrame:
    """Aggregate a table by its bucket column. Only partial aggregates for hot keys are shuffled."""
    keys, buckets = _get_bucket_spec(spark, table_name)
    regular_df, hot_df = _split_hot_rows(spark, table_name, buckets)
    result_df = regular_df.groupBy(*keys).agg(*aggregates)
    return (
        result_df
        if hot_df is None
        else result_df.union(hot_df.groupBy(*keys).agg(*aggregates))
    )


def get_bucket_sizes(spark: SparkSession, table_name: str) -> DataFrame:
    """Return ``bucket_no``, ``n_files``, ``n_bytes`` and ``n_rows`` per non-empty bucket. Reads no data columns."""
    file_stats_df = (
        _read_unbucketed(spark, table_name)
        .groupBy("_metadata.file_name", "_metadata.file_size")
        .count()
    )
    bucket_id = regexp_extract("file_name", r"_([0-9]+)\.", 1).cast("int")
    return file_stats_df.groupBy(bucket_id.alias("bucket_no")).agg(
        count("*").alias("n_files"),
        F.sum("file_size").alias("n_bytes"),
        F.sum("count").alias("n_rows"),
    )


def find_oversized_buckets(spark: SparkSession, table_name: str) -> set[int]:
    """Return the IDs of buckets that are too large for one task or skewed enough to cause stragglers.

    Skew is measured by row count because duplicate rows compress to very few bytes.
    """
    _, buckets = _get_bucket_spec(spark, table_name)
    sizes = get_bucket_sizes(spark, table_name).collect()
    average_rows = sum(size.n_rows for size in sizes) / buckets
    max_rows = max(
        _SKEW_FACTOR * average_rows, _SKEW_THRESHOLD_SLICES * min_slice_rows(spark)
    )
    max_bytes = _max_bucket_bytes(spark)
    return {
        size.bucket_no
        for size in sizes
        if size.n_rows > max_rows or size.n_bytes > max_bytes
    }


def _max_bucket_bytes(spark: SparkSession) -> int:
    return _MAX_SPLITS_PER_BUCKET * size_in_bytes(spark.conf.get(SPLIT_SIZE))


def _get_bucket_spec(spark: SparkSession, table_name: str) -> tuple[list[str], int]:
    metadata = describe_table(spark, table_name)
    if "num_buckets" not in metadata:
        raise ValueError(f"{table_name} is not bucketed")
    return metadata["bucket_columns"], metadata["num_buckets"]


def _split_hot_rows(
    spark: SparkSession, table_name: str, buckets: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the regular rows and an unbucketed scan of the hot-key rows (None if there are none).

    In tables written by other programs, task IDs are unrelated to bucket IDs, so all rows count as regular.
    """
    df = spark.table(table_name)
    task_bucket_ids = [
        tuple(map(int, match.groups()))
        for path in df.inputFiles()
        if (match := _BUCKET_FILE_PATTERN.search(path))
    ]
    if all(task_id < buckets for task_id, _ in task_bucket_ids) or any(
        bucket_id != task_id < buckets for task_id, bucket_id in task_bucket_ids
    ):
        return df, None
    is_hot = file_partition_id() >= buckets
    return df.filter(~is_hot), _read_unbucketed(spark, table_name).filter(is_hot)


def _read_unbucketed(spark: SparkSession, table_name: str) -> DataFrame:
    return spark.read.schema(spark.table(table_name).schema).parquet(
        describe_table(spark, table_name)["location"]
    )
