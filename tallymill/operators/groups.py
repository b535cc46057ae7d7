"""Collect values into lists or bounded-size chunks, and replicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
)

from tallymill.operators.joins import lookup_join
from tallymill.operators.ordering import sort_with_position
from tallymill.session import get_shuffle_partitions

COPIES_PER_BLOCK = 10_000

# Spark uses a slot of this many bytes per string in an array, and pads the string data to a multiple of it.
_SLOT_BYTES = 8


class ListTooLongError(ValueError):
    """Raised when a key's values are too large to fit in one row."""


def estimate_list_bytes(string_col: str) -> Column:
    """Return an upper bound on the size in bytes of a string column collected into a list."""
    return F.sum(octet_length(string_col) + 2 * _SLOT_BYTES)


def validate_list_sizes(
    df: DataFrame, key: str, string_col: str, max_bytes: int
) -> None:
    """Fail fast if any key's estimated list size exceeds ``max_bytes``, before a task runs out of memory."""
    sizes_df = df.groupBy(key).agg(estimate_list_bytes(string_col).alias("_bytes"))
    if (
        largest := sizes_df.filter(col("_bytes") > max_bytes)
        .orderBy(desc("_bytes"))
        .first()
    ):
        raise ListTooLongError(
            f"the list of {key} {largest[0]} needs {largest[1]} bytes; ask for it in parts instead"
        )


def collect_sorted_lists(
    df: DataFrame, keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect each key's values into a list in ascending order. Each list is built by a single task."""
    return df.groupBy(*keys).agg(sort_array(collect_list(value_col)).alias(output_col))


def collect_sorted_chunks(
    df: DataFrame, key: str, value_col: str, output_col: str, chunk_size: int
) -> DataFrame:
    """Collect each key's values in ascending order into chunks of ``chunk_size``, with a 1-based ``part_no``.

    Only a key's last chunk may be smaller. The sort is range-partitioned, so no single task has to process
    all values of a hot key. Keys must not be null.
    """
    if chunk_size < 1:
        raise ValueError("a part must hold at least one value")
    numbered_df = sort_with_position(df.select(key, value_col), [key, value_col])
    key_offsets_df = numbered_df.groupBy(key).agg(F.min("position").alias("_first"))
    chunked_df = lookup_join(numbered_df, key_offsets_df, [key]).withColumn(
        "part_no", expr(f"(position - _first) div {chunk_size} + 1")
    )
    return collect_sorted_lists(chunked_df, [key, "part_no"], value_col, output_col)


def repeat_rows(
    df: DataFrame, count_col: str, output_col: str, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row ``count_col`` times, with a 1-based copy number in ``output_col``.

    Rows with at most ``block`` copies are exploded without a shuffle. Larger counts are first split into
    blocks, which are repartitioned across the cluster.
    """
    num_copies = col(count_col)
    count_type = df.schema[count_col].dataType
    low_fanout_df = df.filter(num_copies.between(1, block)).withColumn(
        output_col, explode(sequence(lit(1), num_copies))
    )

    block_start = col("_first")
    blocks_df = df.filter(num_copies > block).withColumn(
        "_first", explode(sequence(lit(1), num_copies.cast("bigint"), lit(block)))
    )
    high_fanout_df = blocks_df.repartition(
        get_shuffle_partitions(df.sparkSession)
    ).withColumn(
        output_col,
        explode(sequence(block_start, least(block_start + block - 1, num_copies))),
    )
    return low_fanout_df.union(high_fanout_df.drop("_first")).withColumn(
        output_col, col(output_col).cast(count_type)
    )
