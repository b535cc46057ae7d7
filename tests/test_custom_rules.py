"""Tests for user-defined functions, SQL queries and receivers."""

from contextlib import contextmanager
from datetime import date
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count

from tallymill.jobs import custom_rules, reviews, sql_requests
from tallymill.operators.custom import map_daily_series, map_partitions, reduce_by_key
from tallymill.operators.schemas import as_struct
from tallymill.plans.sizes import BROADCAST_LIMIT
from tallymill.plans.summary import summarize_plan
from tallymill.session import settings
from tallymill.sources.delivery import FolderReceiver, send_rows
from tallymill.sources.records import table_from_list
from tests.support import LARGE_INPUT_CONF, assert_matches_sql, assert_rows, rows_of


@pytest.fixture
def tiny_batches(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        yield


def test_batch_udf_result_is_independent_of_batch_size(
    spark, awkward_dir, tiny_batches
):
    prices_df = custom_rules.batch_custom_scalar(spark, awkward_dir)
    assert_matches_sql(prices_df, awkward_dir, custom_rules.TAXED_UNIT_PRICES_SQL)


def test_batch_udf_accepts_custom_function_and_return_type(spark, awkward_dir):
    flagged_df = custom_rules.batch_custom_scalar(
        spark,
        awkward_dir,
        rule=lambda _, quantity: quantity > 100,
        result_type="boolean",
        name="is_bulk",
    )
    assert_rows(flagged_df.filter("is_bulk").select("order_id"), [(6,)])


def test_map_partitions_runs_setup_once_per_non_empty_partition(spark, tiny_batches):
    def make_batch_mapper():
        token = uuid4().hex
        return lambda batch: pa.record_batch({"token": [token] * batch.num_rows * 2})

    df = spark.range(40, numPartitions=4).filter("id >= 10")
    assert_rows(
        map_partitions(df, make_batch_mapper, "token string")
        .groupBy("token")
        .count()
        .select("count"),
        [(20,)] * 3,
    )


def test_accepts_custom_aggregation_rule(spark, awkward_dir):
    spread_rule = custom_rules.AggregationRule(
        {"least": "min(amount)", "most": "max(amount)"}, {"spread": "most - least"}
    )
    aggregated_df = custom_rules.custom_fold_unit_price(
        spark, awkward_dir, fold=spread_rule
    )
    assert_rows(aggregated_df.filter("product_id = 1"), [(1, 100.0, 100.0, 0.0)])


@pytest.mark.parametrize(
    "key", ["if(id % 3 = 0, null, 9007199254740993 + id % 7)", "string(id % 50)"]
)
def test_reduce_by_key_uses_every_value_once_across_batches_and_partitions(
    spark, tiny_batches, key
):
    df = spark.range(300, numPartitions=5).selectExpr(
        f"{key} AS key", "if(id % 11 = 0, null, xxhash64(id)) AS value"
    )
    groups = rows_of(df.groupBy("key").agg(collect_list("value")))
    expected = [(key, reduce(int.__xor__, values)) for key, values in groups]
    assert_rows(reduce_by_key(df, "key", "value", np.bitwise_xor), expected)


def test_map_daily_series_passes_daily_totals_in_date_order(spark):
    sales = [
        (None, date(2024, 3, 9), 1),
        (None, date(2024, 3, 2), 2),
        (None, date(2024, 3, 9), 4),
        ("b", None, 8),
    ]
    sales_df = table_from_list(spark, sales, "shop string, day date, n int")

    def format_series(daily_totals):
        return (" ".join(f"{day.day}:{total}" for day, total in daily_totals.items()),)

    formatted_df = map_daily_series(
        sales_df, "shop", "day", F.sum("n"), format_series, as_struct("days string")
    )
    assert_rows(formatted_df, [(None, "2:2 9:5")])


def test_views_are_session_scoped(spark, awkward_dir):
    count_df = sql_requests.sql_customer_totals(
        spark, awkward_dir, request="SELECT count(*) FROM shop_orders"
    )
    assert_rows(count_df, [(14,)])
    assert not spark.newSession().catalog.tableExists("shop_orders")


@pytest.mark.parametrize(
    ("limit", "operator"), [("1MB", "BroadcastHashJoin"), ("10b", "SortMergeJoin")]
)
def test_broadcast_hint_applies_only_to_small_views(spark, shop_dir, limit, operator):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_LIMIT: limit}
    ):
        assert summarize_plan(
            sql_requests.sql_category_lookup_join(spark, shop_dir)
        ).joins == [operator]


def test_sql_query_calls_multi_argument_udf_by_name(spark, awkward_dir):
    result_df = sql_requests.sql_custom_scalar(
        spark,
        awkward_dir,
        request="SELECT stars_missing(star_rating, 5) AS missing FROM product_reviews WHERE review_id = 4",
        name="stars_missing",
        rule=lambda stars, max_stars: max_stars - stars,
        result_type="double",
    )
    assert result_df.dtypes == [("missing", "double")]
    assert_rows(result_df, [(1.5,)])


def test_sql_hint_controls_output_partition_count(spark, shop_dir):
    coalesce_query = (
        "SELECT /*+ COALESCE(3) */ dt, count(*) FROM shop_orders GROUP BY dt"
    )
    with settings(spark, LARGE_INPUT_CONF):
        default_rows = sql_requests.sql_output_partitions(spark, shop_dir).collect()
        coalesced_rows = sql_requests.sql_output_partitions(
            spark, shop_dir, request=coalesce_query
        ).collect()
    assert {row.partition_no for row in default_rows} == {0, 1}
    assert {row.partition_no for row in coalesced_rows} == {0, 1, 2}


def test_deduplicates_rows_resent_on_task_retry(spark, awkward_dir, tmp_path):
    receiver = FolderReceiver(
        str(tmp_path / "outside system"),
        as_struct(reviews.RATING_SCHEMA),
        ["review_id"],
    )

    @contextmanager
    def open_flaky_connection():
        with receiver() as send:
            yield send
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up failure after the rows were recorded")

    reviews.deliver_ratings(spark, awkward_dir, open_flaky_connection)
    assert spark.read.parquet(receiver.folder).count() == 12
    assert_matches_sql(receiver.held_rows(spark), awkward_dir, reviews.RATINGS_SQL)


def test_later_delivery_upserts_by_key(spark, tmp_path):
    receiver = FolderReceiver(str(tmp_path), as_struct("stars int, id bigint"), ["id"])
    for n_rows, stars in [(3, "5"), (2, "1"), (1, "null")]:
        send_rows(
            spark.range(n_rows, numPartitions=1).selectExpr(f"int({stars})", "id"),
            receiver,
        )
    assert_rows(receiver.held_rows(spark), [(None, 0), (1, 1), (5, 2)])


def test_failed_connection_commits_no_rows(spark, tmp_path):
    receiver = FolderReceiver(str(tmp_path), as_struct("id bigint"), ["id"])
    with pytest.raises(ConnectionError), receiver() as send:
        send((1,))
        raise ConnectionError("made-up failure in the middle of a partition")
    assert receiver.held_rows(spark).isEmpty()


def test_writes_large_partition_in_batches(spark, tmp_path):
    receiver = FolderReceiver(str(tmp_path), as_struct("id bigint"), ["id"])
    send_rows(spark.range(120_000, numPartitions=1), receiver)
    assert_rows(
        receiver.held_rows(spark).agg(count("*"), F.max("id")), [(120_000, 119_999)]
    )


def test_delivery_job_uses_custom_receiver(spark, awkward_dir, tmp_path):
    receiver = FolderReceiver(
        str(tmp_path), as_struct(reviews.RATING_SCHEMA), ["review_id"]
    )
    reviews.row_delivery_to_sink(spark, awkward_dir, receiver=receiver)
    assert_matches_sql(receiver.held_rows(spark), awkward_dir, reviews.RATINGS_SQL)
