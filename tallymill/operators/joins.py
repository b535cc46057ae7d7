"""Equi-joins with a configurable execution strategy. All strategies return the same rows."""

from collections.abc import Mapping, Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from tallymill.operators.schemas import require_columns
from tallymill.operators.skew import salted_join, drop_null_keys
from tallymill.plans.sizes import fits_broadcast, fits_hash_partitions
from tallymill.reporting import log

JoinKeys = Sequence[str] | Mapping[str, str]


class JoinStrategy(StrEnum):
    """Execution strategy for a join.

    - AUTO: let Spark choose based on size.
    - BROADCAST: broadcast the right side to every executor. Falls back to SALTED if it is too large.
    - MERGE: salted sort-merge join. Shuffles and sorts both sides, and works at any size.
    - SHUFFLE_HASH: salted shuffle hash join with the right side as the build side, which avoids sorting.
      Falls back to MERGE if any right-side partition is too large.
    - SALTED: detect and salt hot keys, then let Spark choose based on size.

    Without salting, Spark splits skewed partitions based on compressed input size. This misses keys with
    high join fan-out and large numbers of duplicate rows, which compress to very few bytes.
    """

    AUTO = "auto"
    BROADCAST = "broadcast"
    MERGE = "merge"
    SHUFFLE_HASH = "shuffle_hash"
    SALTED = "salted"


def join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: JoinKeys,
    how: str = "inner",
    strategy: JoinStrategy | str = JoinStrategy.AUTO,
) -> DataFrame:
    """Join on shared key columns, which appear once, at the start of the result. Null keys never match.

    ``keys`` may also map left columns to differently named right columns, in which case all columns are
    kept in their original order. ``how`` is "inner", "left", "semi" or "anti".
    """
    if isinstance(keys, Mapping):
        require_columns(left_df, keys.keys(), "the left side")
        require_columns(right_df, keys.values(), "the right side")
        key_aliases = [f"_key_{index}" for index in range(len(keys))]
        left_df = left_df.withColumns(
            {alias: left_df[key] for alias, key in zip(key_aliases, keys.keys())}
        )
        right_df = right_df.withColumns(
            {alias: right_df[key] for alias, key in zip(key_aliases, keys.values())}
        )
        return join(left_df, right_df, key_aliases, how, strategy).drop(*key_aliases)
    keys = list(keys)
    match JoinStrategy(strategy):
        case JoinStrategy.BROADCAST if fits_broadcast(right_df):
            return left_df.join(broadcast(right_df), keys, how)
        case JoinStrategy.BROADCAST:
            log.info(
                "The right side of the join on %s is too large to broadcast; salting instead",
                keys,
            )
            return salted_join(left_df, right_df, keys, how)
        case JoinStrategy.SALTED:
            return salted_join(left_df, right_df, keys, how)
        case JoinStrategy.SHUFFLE_HASH if fits_hash_partitions(right_df, keys):
            return salted_join(left_df, right_df, keys, how, hint="shuffle_hash")
        case JoinStrategy.SHUFFLE_HASH | JoinStrategy.MERGE:
            return salted_join(left_df, right_df, keys, how, hint="merge")
        case _:
            return left_df.join(right_df, keys, how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table, broadcasting the lookup if it is small enough.

    The size check needs an extra scan, so the lookup should be a stored table rather than an expensive query.
    """
    return join(df, lookup_df, keys, how, JoinStrategy.BROADCAST)


def copartitioned_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Inner join in exactly ``num_partitions`` hash partitions, adding the partition ID as ``partition_no``.

    Each key stays in one partition, so downstream operations on the same keys need no shuffle. The trade-off
    is that hot keys cannot be split; use `JoinStrategy.SALTED` when skew matters more.
    """
    # Spark raises two bare repartitions to the session's partition count; adding the ID to one side pins it.
    partitioned_df = drop_null_keys(left_df, keys).repartition(num_partitions, *keys)
    tagged_df = partitioned_df.withColumn("partition_no", spark_partition_id())
    joined_df = tagged_df.join(
        right_df.repartition(num_partitions, *keys).hint("merge"), list(keys)
    )
    return joined_df.select(
        *(column for column in joined_df.columns if column != "partition_no"),
        "partition_no",
    )
