"""Profile key distributions before a join or aggregation.

Metrics are based on per-key row counts, which are aggregated map-side before the shuffle, so hot keys cost
no more than other keys. Composite keys are named by joining their column names with "+".
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallymill.operators.layout import compute_bucket_id
from tallymill.operators.skew import drop_null_keys
from tallymill.plans.sizes import row_bytes

Key = Sequence[str]

# HyperLogLog sketches with 2**12 registers estimate distinct counts with a standard error of about 1.6%.
_SKETCH_BITS = 12
_SKETCH_MERGE_GROUPS = 64


def count_rows_per_key(
    df: DataFrame, key: Key, output_col: str = "n_rows"
) -> DataFrame:
    """Count the rows for each key value, including null."""
    return df.groupBy(*key).agg(count("*").alias(output_col))


def measure_key_skew(df: DataFrame, key: Key) -> DataFrame:
    """Return a one-row summary of the key's cardinality and skew (the ratio of maximum to mean rows per key)."""
    non_null_count = when(_is_key_non_null(key), col("n_rows"))
    return count_rows_per_key(df, key).agg(
        _key_name(key),
        _total(when(~_is_key_non_null(key), col("n_rows"))).alias("null_rows"),
        _total(non_null_count).alias("n_rows"),
        count(non_null_count).alias("n_keys"),
        coalesce(F.max(non_null_count), lit(0)).alias("max_rows"),
        (F.max(non_null_count) / avg(non_null_count)).alias("skew"),
    )


def find_frequent_values(df: DataFrame, column: str, min_percent: float) -> DataFrame:
    """Return exact counts for values, including null, that occur in at least ``min_percent`` percent of rows."""
    counts_df = count_rows_per_key(df, [column]).withColumn(
        "_all", df.agg(count("*")).scalar()
    )
    return counts_df.filter(col("n_rows") * 100 >= col("_all") * min_percent).select(
        _key_name([column]),
        col(column).alias("key_value"),
        "n_rows",
        (col("n_rows") / col("_all")).alias("share"),
    )


def compute_key_count_quartiles(df: DataFrame, key: Key) -> DataFrame:
    """Return one row with the exact minimum and maximum and the approximate quartiles of per-key row counts."""
    quartiles = percentile_approx("n_rows", [0.25, 0.5, 0.75], accuracy=1000)
    return count_rows_per_key(drop_null_keys(df, key), key).agg(
        _key_name(key),
        count("*").alias("n_keys"),
        F.min("n_rows").alias("min_rows"),
        quartiles[0].alias("p25_rows"),
        quartiles[1].alias("p50_rows"),
        quartiles[2].alias("p75_rows"),
        F.max("n_rows").alias("max_rows"),
    )


def estimate_shuffle_sizes(
    df: DataFrame, keys: Sequence[Key], num_partitions: int
) -> DataFrame:
    """Estimate shuffle partition sizes in uncompressed bytes, returning one summary row per key in ``keys``.

    All keys are profiled in a single scan, and only per-partition totals are shuffled.
    """
    target_partitions = [
        struct(
            _key_name(key), compute_bucket_id(key, num_partitions).alias("partition_no")
        )
        for key in keys
    ]
    assignments_df = df.select(
        row_bytes(df).alias("n_bytes"), inline(array(*target_partitions))
    )
    partition_sizes_df = assignments_df.groupBy("key_name", "partition_no").agg(
        count("*").alias("n_rows"), F.sum("n_bytes").alias("size")
    )
    key_names = explode(array(*map(_key_name, keys))).alias("key_name")
    all_keys_df = df.sparkSession.range(1, numPartitions=1).select(key_names)
    return (
        partition_sizes_df.unionByName(all_keys_df, allowMissingColumns=True)
        .groupBy("key_name")
        .agg(
            lit(num_partitions).alias("n_partitions"),
            (num_partitions - count("n_rows")).cast("int").alias("n_empty"),
            coalesce(F.max("n_rows"), lit(0)).alias("max_rows"),
            coalesce(F.max("size"), lit(0)).alias("max_bytes"),
            _total(col("size")).alias("total_bytes"),
            (F.max("size") / F.sum("size") * num_partitions).alias("imbalance"),
        )
    )


def estimate_cardinalities(df: DataFrame, keys: Sequence[Key]) -> DataFrame:
    """Return the non-null row count and approximate distinct count for each key in ``keys``.

    All keys are profiled in a single scan. Only HyperLogLog sketches of a few kilobytes are shuffled, and
    they are merged in two stages.
    """
    partial_aggs, key_stats = [], []
    for index, key in enumerate(keys):
        key_hash = when(_is_key_non_null(key), xxhash64(*key))
        count_col = f"n_rows_{index}"
        sketch_col = f"sketch_{index}"
        partial_aggs += [
            count(key_hash).alias(count_col),
            hll_sketch_agg(key_hash, _SKETCH_BITS).alias(sketch_col),
        ]
        estimate = hll_sketch_estimate(hll_union_agg(sketch_col)).alias(
            "distinct_estimate"
        )
        key_stats.append(
            struct(_key_name(key), _total(col(count_col)).alias("n_rows"), estimate)
        )
    partial_df = (
        df.withColumn("_merger", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("_merger")
        .agg(*partial_aggs)
    )
    return partial_df.agg(array(*key_stats).alias("figures")).select(inline("figures"))


def compute_join_size_per_key(
    left_df: DataFrame, right_df: DataFrame, key: Key
) -> DataFrame:
    """Return the inner join's output row count for each matching key value, and its share of the total."""
    counts_df = _count_rows_per_side(
        drop_null_keys(left_df, key), drop_null_keys(right_df, key), key
    )
    sizes_df = counts_df.withColumn("joined_rows", col("left_rows") * col("right_rows"))
    total_rows = sizes_df.agg(
        F.sum(col("joined_rows").cast("decimal(28)")).cast("double")
    ).scalar()
    return sizes_df.filter(col("joined_rows") > 0).withColumn(
        "share", col("joined_rows") / total_rows
    )


def profile_join_matches(
    left_df: DataFrame, right_df: DataFrame, key: Key
) -> DataFrame:
    """Return one row counting the left rows an inner join would drop, match once or duplicate, without running it."""
    left_count = col("left_rows")
    right_count = col("right_rows")
    return _count_rows_per_side(left_df, drop_null_keys(right_df, key), key).agg(
        _key_name(key),
        _total(when(~_is_key_non_null(key), left_count)).alias("null_key"),
        _total(when(_is_key_non_null(key) & (right_count == 0), left_count)).alias(
            "unmatched"
        ),
        _total(when(right_count == 1, left_count)).alias("matched_once"),
        _total(when(right_count > 1, left_count)).alias("matched_many"),
        _total(left_count * right_count).alias("joined_rows"),
    )


def _count_rows_per_side(
    left_df: DataFrame, right_df: DataFrame, key: Key
) -> DataFrame:
    combined_df = left_df.select(*key, lit(True).alias("_left")).union(
        right_df.select(*key, lit(False))
    )
    return combined_df.groupBy(*key).agg(
        count_if("_left").alias("left_rows"),
        count_if(~col("_left")).alias("right_rows"),
    )


def _key_name(key: Key) -> Column:
    return lit("+".join(key)).alias("key_name")


def _is_key_non_null(key: Key) -> Column:
    return reduce(and_, (col(column).isNotNull() for column in key))


def _total(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))
