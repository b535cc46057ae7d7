"""Set operations on DataFrames: union and intersection."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in both DataFrames, using null-safe equality.

    ``DataFrame.intersect`` joins before deduplicating, which sends every duplicate of a row to one task.
    Grouping instead deduplicates map-side and needs only one shuffle.
    """
    tagged_df = union_by_name(
        [left.withColumn("_side", lit(1)), right.withColumn("_side", lit(2))]
    )
    membership_df = tagged_df.groupBy(*left.columns).agg(
        bit_or("_side").alias("_sides")
    )
    return membership_df.filter(col("_sides") == 1 | 2).drop("_sides")
