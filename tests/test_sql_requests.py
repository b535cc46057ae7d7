"""Tests for broadcast hint handling and row group pruning in SQL queries."""

from math import nan

import pytest

from tallymill.jobs.sql_requests import sql_customer_totals
from tallymill.operators.sql import answer
from tallymill.plans.measured import measure_scan
from tallymill.plans.sizes import BROADCAST_LIMIT
from tallymill.plans.summary import summarize_plan
from tallymill.session import settings
from tests.awkward import write_tables
from tests.support import assert_rows

JOIN_CLAUSE = "FROM shop_orders o JOIN products p USING (product_id) JOIN categories c USING (category_id)"


@pytest.fixture
def ask_shop(spark, shop_dir):
    """Yield a query runner whose broadcast limit fits only the categories table or a few orders."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_LIMIT: "8kb"}
    ):
        yield lambda query: answer(
            spark, query, shop_dir, ["shop_orders", "products", "categories"]
        )


@pytest.mark.parametrize(
    ("statement", "broadcasts"),
    [
        (f"SELECT /*+ BROADCAST(c) */ amount {JOIN_CLAUSE}", 1),
        (f"SELECT /*+ BROADCAST(o) */ amount {JOIN_CLAUSE}", 0),
        (f"SELECT /*+ mapjoin(o, c), BROADCASTJOIN (p) */ amount {JOIN_CLAUSE}", 1),
        (
            f"SELECT /*+ BROADCAST(o) */ amount {JOIN_CLAUSE} WHERE dt = DATE '2024-03-01'",
            1,
        ),
        (
            "SELECT 1 FROM products JOIN (SELECT /*+ BROADCAST */ * FROM shop_orders) USING (product_id)",
            0,
        ),
        (
            "WITH w AS (FROM shop_orders) SELECT /*+ BROADCAST(w) */ 1 FROM products JOIN w USING (product_id)",
            0,
        ),
        (f"SELECT (SELECT /*+ BROADCAST(o, c) */ max(amount) {JOIN_CLAUSE})", 1),
    ],
)
def test_each_broadcast_hint_is_size_checked_independently(
    ask_shop, statement, broadcasts
):
    assert summarize_plan(ask_shop(statement)).broadcasts == broadcasts


def test_dropping_broadcast_hint_preserves_other_hints_and_string_literals(
    ask_shop, report
):
    result_df = ask_shop(
        f"SELECT /*+ BROADCAST(o), REPARTITION(3) */ '/*+ BROADCAST(o) */' AS text {JOIN_CLAUSE}"
    )
    assert (
        result_df.rdd.getNumPartitions() == 3
        and result_df.first().text == "/*+ BROADCAST(o) */"
    )
    assert "o is too large to broadcast" in report.text


@pytest.mark.parametrize("condition", ["order_id < 1000", "dt = DATE '2024-01-01'"])
def test_id_and_date_filters_prune_row_groups(spark, tmp_path, condition):
    orders_df = spark.range(200_000, numPartitions=1).selectExpr(
        *(f"id AS {column}" for column in ("order_id", "customer_id", "product_id")),
        *("1 AS quantity", "2D AS amount", "'' AS ship_date", "0 AS returned"),
        "DATE '2024-01-01' + int(id div 1000) AS dt",
    )
    parquet_options = {"parquet.enable.dictionary": False, "parquet.block.size": 2**19}
    orders_df.write.options(**parquet_options).parquet(
        str(tmp_path / "shop_orders.parquet")
    )
    query = f"SELECT sum(amount) FROM shop_orders WHERE {condition}"
    scan = measure_scan(sql_customer_totals(spark, str(tmp_path), request=query))
    assert scan.result[0] == 2000 and scan.n_rows <= 20_000


def test_nan_matching_filter_is_not_pruned_by_min_max_statistics(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, shop_orders=[(1, 7, 3, 1, 2.0), (2, 7, 3, 1, nan)]
    )
    query = "SELECT order_id FROM (SELECT order_id, AMOUNT AS paid FROM shop_orders) WHERE paid > 50"
    assert_rows(sql_customer_totals(spark, data_dir, request=query), [(2,)])
