"""Inspect and control how rows are distributed across partitions and buckets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, spark_partition_id

from tallymill.session import ADAPTIVE, settings, get_shuffle_partitions

# monotonically_increasing_id stores the row index in this many low bits and the partition ID in the rest.
_ROW_BITS = 33

_MAX_FILES_PER_TASK = 32
_MAX_FAN_OUT = 4
_SUFFICIENT_PARTITIONS_PER_CORE = 4


def extract_partition_id(row_id: Column) -> Column:
    """Extract the partition ID from a ``monotonically_increasing_id`` value."""
    return shiftright(row_id, _ROW_BITS).cast("int")


def extract_row_index(row_id: Column) -> Column:
    """Extract the 0-based row index within the partition from a ``monotonically_increasing_id`` value."""
    return row_id.bitwiseAND(2**_ROW_BITS - 1)


def compute_bucket_id(keys: Sequence[str], num_buckets: int) -> Column:
    """Compute the bucket ID, or hash partition ID, that Spark assigns to a row based on its keys."""
    return pmod(F.hash(*keys), lit(num_buckets))


def repartition_for_buckets(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Prepare a DataFrame for writing one set of files per bucket.

    With few buckets, every task can write to all of them without a shuffle. With many, that would create
    small files, so the data is rebalanced by bucket, which splits large buckets across several tasks.
    """
    if num_buckets <= _MAX_FILES_PER_TASK:
        return df
    return (
        df.withColumn("_bucket", compute_bucket_id([key], num_buckets))
        .hint("rebalance", "_bucket")
        .drop("_bucket")
    )


def get_planned_partition_count(df: DataFrame) -> int:
    """Return the planned partition count, before AQE coalesces small partitions."""
    # With AQE enabled, getting the partition count would run every shuffle in the query.
    with settings(df.sparkSession, {ADAPTIVE: False}):
        return df.select("*").rdd.getNumPartitions()


def choose_partition_count(df: DataFrame) -> int:
    """Choose a partition count for a shuffle that Spark must not coalesce.

    Uses the session's shuffle partition count, or fewer partitions for a small input.
    """
    return max(
        1,
        min(
            get_shuffle_partitions(df.sparkSession),
            _MAX_FAN_OUT * get_planned_partition_count(df),
        ),
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a table before expensive per-row work if at least half the cores would otherwise be idle.

    Only small tables have so few partitions, so this never shuffles a large one.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = get_planned_partition_count(df)
    if num_cores / 2 < num_partitions < num_cores * _SUFFICIENT_PARTITIONS_PER_CORE:
        # Each Parquet row group goes to a single split, so others may be empty. Counting reads no data columns.
        num_partitions = df.select(spark_partition_id()).distinct().count()
    return df.repartition(num_cores) if num_partitions <= num_cores / 2 else df


def limit_partitions(df: DataFrame, max_partitions: int) -> DataFrame:
    """Limit a DataFrame to at most ``max_partitions`` partitions.

    Coalescing avoids a shuffle but also reduces the parallelism of upstream scans and filters. If that
    would idle more than half the cores they currently use, repartition instead.
    """
    active_cores = min(
        get_planned_partition_count(df), df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.coalesce(max_partitions)
        if active_cores <= 2 * max_partitions
        else df.repartition(max_partitions)
    )


def count_rows_per_partition(
    df: DataFrame, partition_id: Column, num_partitions: int
) -> DataFrame:
    """Return ``partition_no`` and ``n_rows`` for every partition, including empty ones."""
    all_partitions_df = df.sparkSession.range(num_partitions).select(
        col("id").cast("int"), lit(0)
    )
    row_partitions_df = df.select(
        partition_id.alias("partition_no"), lit(1).alias("n_rows")
    )
    return (
        row_partitions_df.union(all_partitions_df)
        .groupBy("partition_no")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
