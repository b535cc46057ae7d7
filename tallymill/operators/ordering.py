"""Assign global row numbers without moving all rows to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallymill.operators.layout import (
    choose_partition_count,
    extract_partition_id,
    extract_row_index,
)
from tallymill.workspace import checkpoint


def sort_with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort by ``order_by`` and prepend a unique, consecutive ``position`` column starting at 1.

    Rows are range-partitioned and sorted. A row's position is its index within its partition plus the row
    count of all preceding partitions. Spark resamples the range boundaries on every execution, so the
    sorted rows are checkpointed before they are counted.
    """
    # Break ties by source partition ID so that heavily duplicated rows span several range partitions.
    # Fix the partition count, or Spark would coalesce these partitions because they compress so well.
    sort_keys = [*order_by, "_origin"]
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        choose_partition_count(df), *sort_keys
    )
    partitioned_df = partitioned_df.sortWithinPartitions(*sort_keys)
    numbered_df = checkpoint(
        partitioned_df.select(monotonically_increasing_id().alias("_row"), *df.columns)
    )

    partition_id = extract_partition_id(col("_row"))
    partition_sizes = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = get(
        from_json(lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )
    return numbered_df.select(
        (offset + extract_row_index(col("_row"))).alias("position"), *df.columns
    )


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a leading 1-based ``position`` column.

    Each task keeps only its local top ``n`` rows, which are then merged into one sorted partition.
    """
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.select(
        (monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )
