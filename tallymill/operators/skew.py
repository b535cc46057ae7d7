"""Salting for data skew: split the rows of a hot key into slices that separate tasks can process.

A row's salt is derived from its content and its source partition. This spreads duplicate rows as well,
and keeps salts deterministic across task retries regardless of row order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from tallymill.operators.sets import union_by_name
from tallymill.session import get_shuffle_partitions

MIN_SLICE_ROWS = "spark.tallymill.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = "10000"
_SLICES_PER_PARTITION = 8
_SAMPLE_ROWS_PER_SLICE = 100


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that would overload a task, with the number of slices to split each into.

    ``slices`` has the columns ``_hot_<key>`` and ``_slices``. It is None if there are no hot keys, in which
    case salting is a no-op and no salt column is added.
    """

    keys: Sequence[str]
    slices: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], partitions: int | None = None
    ) -> "HotKeys":
        """Detect the hot keys of one DataFrame. ``partitions`` defaults to the session's shuffle partition count."""
        return cls.of_join(df, df.limit(0), keys, partitions)[0]

    @classmethod
    def of_join(
        cls,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        partitions: int | None = None,
    ) -> list["HotKeys"]:
        """Detect the hot keys on both sides of a join in a single pass over the join keys.

        A key's load is its input rows on both sides plus its join output rows. A key is hot if its load exceeds
        one eighth of the average shuffle partition's, and is split on the side where it has more rows. This leaves
        fewer than eight hot keys per partition regardless of input size, so the list is safe to broadcast.

        Loads are estimates, which affect only how rows are distributed and never the join result.
        """
        spark = left.sparkSession
        min_rows = min_slice_rows(spark)
        loads_df = _estimate_key_counts(
            left, right, keys, min(1.0, _SAMPLE_ROWS_PER_SLICE / min_rows)
        )
        total_slices = (
            partitions or get_shuffle_partitions(spark)
        ) * _SLICES_PER_PARTITION
        target_slice_load = loads_df.agg(F.sum("_load")).scalar() / total_slices
        n_slices = ceil(col("_load") / greatest(target_slice_load, lit(min_rows))).cast(
            "int"
        )
        hot_keys_df = (
            loads_df.withColumn("_slices", n_slices)
            .filter(col("_slices") > 1)
            .drop("_load")
        )
        hot_keys = hot_keys_df.toArrow()
        schema = hot_keys_df.drop("_cut_left").schema
        sides = (
            hot_keys.filter(pc.field("_cut_left") == is_left).select(schema.names)
            for is_left in (True, False)
        )
        return [
            cls(keys, spark.createDataFrame(side, schema) if side.num_rows else None)
            for side in sides
        ]

    def scatter(
        self, df: DataFrame, salt_col: str, others: int | None = 0
    ) -> DataFrame:
        """Add a salt column that assigns each hot-key row to a slice. All remaining rows get the salt ``others``."""
        hashable_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, AtomicType)
            and not isinstance(field.dataType, VariantType)
        ]
        slice_id = pmod(
            xxhash64(spark_partition_id(), *hashable_cols), col("_slices")
        ).cast("int")
        return self._salted(df, salt_col, coalesce(slice_id, lit(others)))

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per slice of its key, so that it matches every salted row with that key."""
        return self._salted(
            df,
            salt_col,
            explode(sequence(lit(0), coalesce(col("_slices") - 1, lit(0)))),
        )

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Return only the rows that have a hot key."""
        if self.slices is None:
            return df.limit(0)
        return (
            self._salted(df, "_is_hot", col("_slices").isNotNull())
            .filter("_is_hot")
            .drop("_is_hot")
        )

    def _salted(self, df: DataFrame, salt_col: str, salt_expr: Column) -> DataFrame:
        if self.slices is None:
            return df
        join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in self.keys]
        return df.join(broadcast(self.slices), join_condition, "left").select(
            *df.columns, salt_expr.alias(salt_col)
        )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hint: str | None = None,
) -> DataFrame:
    """Return the equivalent of ``left.join(right, keys, how)``, with hot keys salted and an optional join hint.

    Only rows matching a hot key are replicated. An inner join salts the hot keys of both sides; the other
    join types ("left", "semi" and "anti") salt only those of the left side, whose rows must not be duplicated.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join cannot be salted")
    if how in ("inner", "semi"):
        left = drop_null_keys(left, keys)
    right = drop_null_keys(right, keys)

    hot_left, hot_right = HotKeys.of_join(
        left, right if how == "inner" else right.limit(0), keys
    )
    left = hot_right.replicate(hot_left.scatter(left, "_left_salt"), "_right_salt")
    right = hot_right.scatter(hot_left.replicate(right, "_left_salt"), "_right_salt")
    salt_cols = [name for name in ("_left_salt", "_right_salt") if name in left.columns]
    return left.join(
        right.hint(hint) if hint else right, [*keys, *salt_cols], how
    ).drop(*salt_cols)


def salted_sums(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column], salts: int = 32
) -> DataFrame:
    """Sum each named measure per key using a two-stage salted aggregation.

    Each task already computes partial sums. With few keys and very many tasks, however, a single reducer would
    still fetch a key's partial sum from every task; salting spreads that merge across ``salts`` tasks.
    """
    salted_groups = df.withColumn("_salt", spark_partition_id() % salts).groupBy(
        *keys, "_salt"
    )
    partial_sums_df = salted_groups.agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    return partial_sums_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def min_slice_rows(spark: SparkSession) -> int:
    """Return the configured minimum number of rows that justifies a separate slice."""
    return int(spark.conf.get(MIN_SLICE_ROWS, _DEFAULT_MIN_SLICE_ROWS))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any join key, since they can never match."""
    for key in keys:
        df = df.filter(col(key).isNotNull())
    return df


def _estimate_key_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], fraction: float
) -> DataFrame:
    """Sample both sides to estimate each key's ``_load`` in rows and choose the side to split (``_cut_left``)."""
    key_aliases = [f"_hot_{key}" for key in keys]
    # Each task adds its partition index to the seed, so keep the two seeds far apart.
    sample_df = union_by_name(
        df.select(*keys, lit(is_left))
        .toDF(*key_aliases, "_is_left")
        .sample(fraction, seed)
        for df, is_left, seed in [(left, True, 0), (right, False, 2**32)]
    )
    left_count = count_if("_is_left")
    right_count = count_if(~col("_is_left"))

    def estimate_row_count(sample_count: Column) -> Column:
        """Scale up a sample count conservatively: a key sampled once may have only that one row."""
        return greatest((sample_count - 1) / fraction + 1, lit(0))

    load = (left_count + right_count) / fraction + estimate_row_count(
        left_count
    ) * estimate_row_count(right_count)
    return sample_df.groupBy(*key_aliases).agg(
        load.alias("_load"), (left_count >= right_count).alias("_cut_left")
    )
