"""Tests for global row numbering, top-N, intersection and row repetition."""

import pytest
from pyspark.sql.functions import desc

from tallymill.operators.groups import repeat_rows
from tallymill.operators.ordering import sort_with_position, top_n
from tallymill.operators.sets import intersect_distinct
from tallymill.plans.summary import get_plan_text, summarize_plan
from tallymill.session import settings
from tallymill.sources.records import table_from_list
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows,
    largest_partition_fraction,
    rows_of,
)


def test_positions_are_consecutive_and_duplicates_span_range_partitions(spark):
    df = spark.range(30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 500, id * 7919 % 1000) AS value"
    )
    with settings(spark, LARGE_INPUT_CONF):
        numbered_df = sort_with_position(df, [desc("value")])
    values = sorted((value for (value,) in rows_of(df)), reverse=True)

    assert_rows(numbered_df, enumerate(values, 1), ordered=True)
    assert largest_partition_fraction(numbered_df) < 0.2
    assert_rows(
        numbered_df.filter("value = 0").coalesce(1),
        [row for row in enumerate(values, 1) if row[1] == 0],
    )


def test_range_partitions_of_duplicates_are_not_coalesced_by_byte_size(spark):
    df = spark.range(30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, xxhash64(id)) AS value"
    )
    assert largest_partition_fraction(sort_with_position(df, ["value"])) < 0.2


@pytest.mark.parametrize(
    ("count", "expected"), [(2, [9, 8]), (20, list(range(9, -1, -1))), (0, [])]
)
def test_top_n_returns_ranked_rows(spark, count, expected):
    assert_rows(
        top_n(spark.range(10, numPartitions=4), [desc("id")], count),
        enumerate(expected, 1),
        ordered=True,
    )


def test_top_n_avoids_global_sort(spark):
    top_df = top_n(spark.range(10**6), [desc("id")], 3)
    assert (
        "TakeOrderedAndProject" in get_plan_text(top_df)
        and summarize_plan(top_df).shuffles == 0
    )


def test_intersect_distinct_matches_builtin_with_single_shuffle(spark):
    left = table_from_list(
        spark, [(1, "a"), (1, "a"), (None, "a"), (2, None), (3, "c")], "n int, s string"
    )
    right = table_from_list(
        spark, [("a", 1), ("a", None), ("a", None), ("b", 2)], "s string, n int"
    )
    assert_rows(
        intersect_distinct(left, right), rows_of(left.intersect(right.select("n", "s")))
    )
    assert summarize_plan(intersect_distinct(left, right)).shuffles == 1


def test_repeat_rows_handles_block_boundaries(spark):
    counts = [None, -1, 0, 1, 4, 4, 5, 8, 9]
    repeated_df = repeat_rows(
        table_from_list(spark, [(count,) for count in counts], "n int"),
        "n",
        "copy",
        block=4,
    )
    assert repeated_df.dtypes == [("n", "int"), ("copy", "int")]
    assert_rows(
        repeated_df,
        [
            (count, copy_no)
            for count in counts
            for copy_no in range(1, (count or 0) + 1)
        ],
    )


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    assert (
        largest_partition_fraction(
            repeat_rows(
                table_from_list(spark, [(8000,)], "n int"), "n", "copy", block=100
            )
        )
        < 0.2
    )
