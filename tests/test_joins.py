"""Tests that join strategies return the same rows with different plans, and that salting reduces key skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    raise_error,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from tallymill.jobs.product_joins import order_product_join
from tallymill.jobs.reviews import review_customer_join
from tallymill.operators.joins import JoinStrategy, copartitioned_join, join
from tallymill.operators.schemas import SchemaError
from tallymill.operators.skew import MIN_SLICE_ROWS, HotKeys, salted_join, salted_sums
from tallymill.plans.sizes import (
    BROADCAST_LIMIT,
    HASH_PARTITION_LIMIT,
    fits_broadcast,
    measured_bytes,
)
from tallymill.plans.summary import summarize_plan
from tallymill.session import settings, override_partition_conf
from tallymill.sources.records import table_from_list
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows,
    largest_partition_fraction,
    rows_of,
)

# Key 1 is hot on the left, 2 on the right and 3 on both sides; null is hot too, and some rows are duplicates.
LEFT = (
    [(1, n % 50) for n in range(200)]
    + [(3, n) for n in range(60)]
    + [(None, 0)] * 90
    + [(2, 0), (4, 0), (5, 0)]
)
RIGHT = (
    [(2, n) for n in range(150)]
    + [(3, n % 9) for n in range(70)]
    + [(None, 0), (1, 0), (1, 0), (4, 7), (6, 0)]
)


def nested_loop_join(how):
    rows = []
    for key, value in LEFT:
        matches = [
            right_value
            for right_key, right_value in RIGHT
            if key is not None and key == right_key
        ]
        if how in ("semi", "anti"):
            rows += [(key, value)] if bool(matches) == (how == "semi") else []
        else:
            rows += [
                (key, value, right_value)
                for right_value in matches or ([None] if how == "left" else [])
            ]
    return rows


@pytest.fixture
def sides(spark):
    """Return left and right DataFrames with different join key types (int and bigint), which joins must support."""
    return table_from_list(spark, LEFT, "key int, a int"), table_from_list(
        spark, RIGHT, "key bigint, b int"
    )


@pytest.fixture
def huge(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


def make_skewed_df(spark, hot_row):
    """Build 30,000 rows in 32 partitions, a third of them from the `named_struct` arguments in `hot_row`."""
    row = when(col("id") % 3 == 0, expr(f"named_struct({hot_row})"))
    return spark.range(30_000, numPartitions=32).select(
        inline(
            array(
                row.otherwise(struct(col("id").alias("key"), col("id").alias("value")))
            )
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("strategy", JoinStrategy)
def test_every_strategy_matches_nested_loop_join(sides, huge, strategy, how):
    assert_rows(join(*sides, ["key"], how, strategy), nested_loop_join(how))


@pytest.mark.parametrize(
    ("strategy", "operator", "shuffles", "sorts"),
    [
        ("broadcast", "BroadcastHashJoin", 0, 0),
        ("merge", "SortMergeJoin", 2, 2),
        ("shuffle_hash", "ShuffledHashJoin", 2, 0),
    ],
)
def test_strategy_produces_expected_physical_plan(
    spark, sides, strategy, operator, shuffles, sorts
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = join(*sides, ["key"], strategy=strategy)
        plan = summarize_plan(joined_df)
        assert (plan.joins, plan.shuffles, plan.sorts) == ([operator], shuffles, sorts)
        assert_rows(joined_df, nested_loop_join("inner"))


@pytest.mark.parametrize(
    ("strategy", "limit"),
    [("broadcast", BROADCAST_LIMIT), ("shuffle_hash", HASH_PARTITION_LIMIT)],
)
def test_oversized_build_side_falls_back_to_sort_merge_join(
    spark, sides, strategy, limit
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1, limit: "100b"}):
        assert summarize_plan(join(*sides, ["key"], strategy=strategy)).joins == [
            "SortMergeJoin"
        ]


@pytest.mark.parametrize("strategy", ["auto", "salted"])
def test_join_keeps_both_key_columns_when_names_differ(sides, huge, strategy):
    left = sides[0]
    right = sides[1].withColumnRenamed("key", "code")
    joined_df = join(left, right, {"key": "code"}, "left", strategy)
    assert joined_df.dtypes == left.dtypes + right.dtypes
    assert_rows(
        joined_df,
        [
            (key, a, None if b is None else key, b)
            for key, a, b in nested_loop_join("left")
        ],
    )
    with pytest.raises(SchemaError, match="right side has no column key"):
        join(left, right, {"key": "key"})


@pytest.mark.parametrize("broadcast_limit", ["32MB", 0])
def test_default_joins_balance_skew_from_duplicate_rows(
    spark, tmp_path, broadcast_limit
):
    keys_df = spark.range(36_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 1, id) AS id"
    )
    id_exprs = [
        f"id AS {name}"
        for name in (
            "order_id",
            "review_id",
            "product_id",
            "customer_id",
            "category_id",
        )
    ]
    literal_exprs = [
        "1 AS quantity",
        "1D AS price",
        "1D AS star_rating",
        "'' AS product_title",
        "'US' AS country",
    ]
    distinct_df = keys_df.distinct()
    tables = {
        "shop_orders": keys_df,
        "product_reviews": keys_df,
        "products": distinct_df,
        "shop_customers": distinct_df,
    }
    for name, df in tables.items():
        df.selectExpr(*id_exprs, *literal_exprs).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    conf = LARGE_INPUT_CONF | {
        BROADCAST_LIMIT: broadcast_limit,
        HASH_PARTITION_LIMIT: "128MB",
        MIN_SLICE_ROWS: 100,
    }
    with settings(spark, conf), override_partition_conf(
        spark, partitions=16, split_size="1MB"
    ):
        for job in (order_product_join, review_customer_join):
            assert largest_partition_fraction(job(spark, str(tmp_path))) < 0.15


def test_shuffle_hash_falls_back_to_sort_merge_for_oversized_partition(spark):
    uniform_df = make_skewed_df(spark, "'key', id, 'value', id")
    skewed_df = make_skewed_df(spark, "'key', 1L, 'value', id")
    with settings(spark, {HASH_PARTITION_LIMIT: measured_bytes(uniform_df) // 4}):
        join_operators = [
            summarize_plan(
                join(uniform_df, right, ["key"], strategy="shuffle_hash")
            ).joins
            for right in (uniform_df, skewed_df)
        ]
    assert join_operators == [["ShuffledHashJoin"], ["SortMergeJoin"]]


def test_fits_broadcast_rejects_very_large_table_without_scanning(spark):
    assert not fits_broadcast(
        spark.range(10**12).select(raise_error("read").cast("string").alias("text"))
    )


def test_size_is_measured_uncompressed(spark, tmp_path):
    spark.range(40).select(repeat(lit("x"), 2**20).alias("text")).write.parquet(
        str(tmp_path / "wide")
    )
    assert not fits_broadcast(spark.read.parquet(str(tmp_path / "wide")))
    assert (
        measured_bytes(
            spark.range(10).select(array_repeat(lit("long value"), 100).alias("nested"))
        )
        > 10_000
    )
    assert measured_bytes(spark.range(0)) == 0


@pytest.mark.parametrize(
    ("hot_row", "how"),
    [
        ("'key', 1L, 'value', id", "inner"),
        ("'key', 1L, 'value', 0L", "inner"),
        ("'key', null, 'value', id", "left"),
    ],
    ids=["one key", "copies of one row", "null key"],
)
def test_salted_join_balances_left_side_skew(spark, huge, hot_row, how):
    skewed_df = make_skewed_df(spark, hot_row)
    lookup_df = spark.range(30_000).select(col("id").alias("key"), lit("x"))
    assert largest_partition_fraction(skewed_df.join(lookup_df, "key", how)) > 0.4
    assert (
        largest_partition_fraction(salted_join(skewed_df, lookup_df, ["key"], how))
        < 0.22
    )


def test_sort_merge_join_balances_skew_from_duplicate_rows(spark, huge):
    lookup_df = spark.range(30_000).select(col("id").alias("key"))
    assert (
        largest_partition_fraction(
            join(
                lookup_df,
                make_skewed_df(spark, "'key', 1L, 'value', 0L"),
                ["key"],
                strategy="merge",
            )
        )
        < 0.22
    )


def test_salted_join_balances_right_side_skew(spark, huge):
    lookup_df = spark.range(30_000).select(col("id").alias("key"))
    assert (
        largest_partition_fraction(
            salted_join(
                lookup_df, make_skewed_df(spark, "'key', 1L, 'value', id"), ["key"]
            )
        )
        < 0.22
    )


@pytest.mark.parametrize(("n_left", "n_right"), [(400, 300), (300, 400)])
def test_salted_join_balances_output_skew_from_fan_out(spark, huge, n_left, n_right):
    left = spark.range(30_000).selectExpr(
        f"if(id < {n_left}, -1, id) AS key", "id AS a"
    )
    right = spark.range(30_000).selectExpr(
        f"if(id < {n_right}, -1, id) AS key", "id AS b"
    )
    unsalted_df = left.join(right, "key")
    salted_df = salted_join(left, right, ["key"])
    assert (
        HotKeys.of(left, ["key"]).slices is None
        and HotKeys.of(right, ["key"]).slices is None
    )
    assert (
        largest_partition_fraction(unsalted_df) > 0.8
        and largest_partition_fraction(salted_df) < 0.25
    )
    assert (
        salted_df.exceptAll(unsalted_df).isEmpty()
        and salted_df.count() == unsalted_df.count()
    )


def test_only_rows_matching_hot_keys_are_replicated(spark, huge):
    hot_keys = HotKeys.of(make_skewed_df(spark, "'key', 1L, 'value', id"), ["key"])
    replica_counts_df = (
        hot_keys.replicate(spark.range(3).select(col("id").alias("key")), "salt")
        .groupBy("key")
        .count()
    )
    assert_rows(replica_counts_df, [(0, 1), (1, 22), (2, 1)])


def test_salts_are_independent_of_row_order(spark, huge):
    df = make_skewed_df(spark, "'key', 1L, 'value', id")
    hot_keys = HotKeys.of(df, ["key"])
    assert_rows(
        hot_keys.scatter(df.sortWithinPartitions(desc("value")), "salt"),
        rows_of(hot_keys.scatter(df, "salt")),
    )


def test_salted_join_supports_composite_key(spark, huge):
    left = spark.range(600).selectExpr(
        "id % 2 AS a", "if(id % 5 = 0, null, 'x') AS b", "map(1, id) AS unhashable"
    )
    right = table_from_list(
        spark, [(0, "x"), (0, None), (1, "y")], "a bigint, b string"
    )
    assert_rows(
        salted_join(left, right, ["a", "b"]), rows_of(left.join(right, ["a", "b"]))
    )


def test_salted_join_rejects_full_outer_join(sides):
    with pytest.raises(ValueError, match="full join"):
        salted_join(*sides, ["key"], "full")


def test_salted_sums_match_unsalted_aggregation(spark):
    df = make_skewed_df(spark, "'key', null, 'value', id").withColumn(
        "key", col("key") % 5
    )
    expected = rows_of(df.groupBy("key").agg(count("*"), F.sum("value")))
    assert_rows(
        salted_sums(df, ["key"], {"n": lit(1), "total": col("value")}, salts=3),
        expected,
    )


@pytest.mark.parametrize("session_partitions", [2, 5, 200])
def test_copartitioned_join_ignores_session_partition_count(spark, session_partitions):
    left = make_skewed_df(spark, "'key', 1L, 'value', id")
    right = spark.range(1000).select(col("id").alias("key"))
    with override_partition_conf(spark, partitions=session_partitions):
        joined_df = copartitioned_join(left, right, ["key"], 5)
        assignments = (
            joined_df.select(
                "key", "partition_no", spark_partition_id().alias("actual")
            )
            .distinct()
            .collect()
        )
        assert summarize_plan(joined_df.groupBy("key").count()).shuffles == 2
    assert all(row.partition_no == row.actual for row in assignments)
    assert len({row.key for row in assignments}) == len(assignments)
    assert {row.partition_no for row in assignments} == set(range(5))
