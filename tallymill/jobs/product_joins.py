"""Join orders to products using three data layouts: as is, co-partitioned and bucketed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallymill.operators.buckets import (
    register_bucketed_table,
    get_bucket_sizes,
    bucketed_aggregate,
    bucketed_join,
    find_oversized_buckets,
    save_bucketed_table,
    temporary_buckets,
)
from tallymill.operators.joins import (
    JoinStrategy,
    copartitioned_join,
    join,
    lookup_join,
)
from tallymill.operators.layout import compute_bucket_id
from tallymill.operators.sets import union_by_name
from tallymill.operators.skew import HotKeys, drop_null_keys
from tallymill.plans.sizes import measured_bytes
from tallymill.plans.summary import summarize_plan
from tallymill.reporting import show_plan
from tallymill.session import run_concurrently
from tallymill.sources.catalog import unregister_table
from tallymill.sources.columnar import publish
from tallymill.sources.records import table_from_list
from tallymill.sources.tables import read_table
from tallymill.workspace import new_scratch_path

BUCKETED_ORDERS = "orders_by_product"
BUCKETED_FULL_ORDERS = "whole_orders_by_product"
BUCKETED_PRODUCTS = "products_by_product"
STORED_ORDERS = "stored_order_buckets"
STORED_PRODUCTS = "stored_product_buckets"

# Maps each request name to its SQL predicate on the orders.
REQUEST_FILTERS = {"all": "true", "returned": "returned = 1"}

_JOIN_KEY = "product_id"
# The join key is unique in the products table, so it needs no hot key detection.
_NO_HOT_KEYS = HotKeys([_JOIN_KEY], None)


def order_product_join(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    strategy: JoinStrategy = JoinStrategy.BROADCAST,
) -> DataFrame:
    """Inner join orders to products to add category and price, without pre-partitioning either table."""
    joined = join(
        _read_orders(spark, data_dir),
        _read_products(spark, data_dir),
        [_JOIN_KEY],
        strategy=strategy,
    )
    show_plan("Join of the unprepared tables", joined)
    return publish(joined, output)


def order_product_join_copartitioned(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    partitions: int = 8,
) -> DataFrame:
    """Join orders and products after co-partitioning them, so that each product is in a single partition."""
    joined = copartitioned_join(
        _read_orders(spark, data_dir),
        _read_products(spark, data_dir),
        [_JOIN_KEY],
        partitions,
    )
    show_plan("Join of the co-partitioned tables", joined)
    return publish(joined, output)


def order_product_join_bucketed(
    spark: SparkSession, data_dir: str, output: str | None = None, *, buckets: int = 8
) -> DataFrame:
    """Save orders and products bucketed and sorted by product, then join them without a shuffle or a sort.

    Replaces the catalog tables ``orders_by_product`` and ``products_by_product``, and writes ``joined``.
    """
    tables = {
        BUCKETED_ORDERS: _read_orders(spark, data_dir),
        BUCKETED_PRODUCTS: _read_products(spark, data_dir),
    }
    _save_bucketed_tables(spark, tables, buckets, output)
    joined = bucketed_join(spark, BUCKETED_ORDERS, BUCKETED_PRODUCTS)
    show_plan("Join of the bucketed tables", joined)
    return publish(joined, output and f"{output}/joined")


def bucketed_product_totals(
    spark: SparkSession, data_dir: str, output: str | None = None, *, buckets: int = 8
) -> DataFrame:
    """Save the orders bucketed by product, then aggregate that table per product without a shuffle.

    Replaces the catalog table ``whole_orders_by_product``, and writes ``totals``.
    """
    _save_bucketed_tables(
        spark,
        {BUCKETED_FULL_ORDERS: read_table(spark, data_dir, "shop_orders")},
        buckets,
        output,
    )
    n_orders = count("*").alias("n_orders")
    units = F.sum("quantity").alias("units")
    totals = bucketed_aggregate(spark, BUCKETED_FULL_ORDERS, n_orders, units)
    totals_with_bucket = totals.select(
        _JOIN_KEY,
        compute_bucket_id([_JOIN_KEY], buckets).alias("bucket_no"),
        "n_orders",
        "units",
    )
    return publish(totals_with_bucket, output and f"{output}/totals")


def store_product_buckets(
    spark: SparkSession, data_dir: str, output: str, *, buckets: int = 8
) -> None:
    """Save orders and products with all columns, bucketed and sorted by product, for reuse by `stored_buckets_joins`."""
    tables = {
        STORED_ORDERS: read_table(spark, data_dir, "shop_orders"),
        STORED_PRODUCTS: _read_products(spark, data_dir),
    }
    _save_bucketed_tables(spark, tables, buckets, output)


def stored_buckets_joins(
    spark: SparkSession, source: str, *, requests: Mapping[str, str] = REQUEST_FILTERS
) -> DataFrame:
    """Compute order count and list value per request and category from the output of `store_product_buckets`.

    The tables need not be registered in the catalog beforehand. They are not rewritten, reshuffled or re-sorted.
    """
    for table in (STORED_ORDERS, STORED_PRODUCTS):
        register_bucketed_table(spark, table, f"{source}/{table}")
    joined = bucketed_join(spark, STORED_ORDERS, STORED_PRODUCTS)

    def aggregate_request(name: str) -> DataFrame:
        filtered = joined.filter(requests[name])
        show_plan(f"Join for the request {name}", filtered, "formatted")
        return filtered.groupBy(lit(name).alias("request"), "category_id").agg(
            count("*").alias("n_orders"),
            F.sum(col("quantity") * col("price")).alias("list_value"),
        )

    return union_by_name(map(aggregate_request, requests))


def stored_buckets_repeated_joins(
    spark: SparkSession, data_dir: str, *, buckets: int = 8
) -> DataFrame:
    """Run `store_product_buckets` into scratch space, unregister the tables, then run `stored_buckets_joins`."""
    folder = new_scratch_path(spark, "stored-buckets")
    store_product_buckets(spark, data_dir, folder, buckets=buckets)
    for table in (STORED_ORDERS, STORED_PRODUCTS):
        unregister_table(spark, table)
    return stored_buckets_joins(spark, folder)


def bucket_size_report(
    spark: SparkSession, data_dir: str, *, buckets: int = 8
) -> DataFrame:
    """Bucket the orders temporarily and report files, bytes and rows per bucket, flagging those too large for a task."""
    with temporary_buckets(
        read_table(spark, data_dir, "shop_orders"), _JOIN_KEY, buckets
    ) as table:
        is_oversized = col("bucket_no").isin(find_oversized_buckets(spark, table))
        return get_bucket_sizes(spark, table).withColumn("oversized", is_oversized)


def join_execution_report(
    spark: SparkSession, data_dir: str, *, partitions: int = 8
) -> DataFrame:
    """Compare the shuffles, broadcasts and sorts in the join plan for each layout, without running the join.

    "as_is" is the plan for the current table sizes, and "as_is_large" the plan once products is too large to broadcast.
    "bucketed" is planned on tables with all orders of hot products (the only ones that may be shuffled) and one order
    for every other product. The bytes each operator type would process are measured uncompressed.
    """
    join_inputs = orders, products = _read_orders(spark, data_dir), _read_products(
        spark, data_dir
    )
    hot_keys = HotKeys.of(orders, [_JOIN_KEY], partitions)
    exchange_inputs = [
        drop_null_keys(df, [_JOIN_KEY])
        for df in (*join_inputs, *map(hot_keys.rows_of, join_inputs))
    ]
    sizes = run_concurrently(spark, measured_bytes, exchange_inputs)
    with (
        temporary_buckets(
            hot_keys.rows_of(orders).union(orders.dropDuplicates([_JOIN_KEY])),
            _JOIN_KEY,
            partitions,
            hot_keys,
        ) as left,
        temporary_buckets(products, _JOIN_KEY, partitions, _NO_HOT_KEYS) as right,
    ):
        costs = [
            (
                "as_is",
                *_estimate_join_costs(
                    lookup_join(*join_inputs, [_JOIN_KEY]), sizes[:2]
                ),
            ),
            (
                "as_is_large",
                *_estimate_join_costs(
                    join(*join_inputs, [_JOIN_KEY], strategy=JoinStrategy.MERGE),
                    sizes[:2],
                ),
            ),
            (
                "copartitioned",
                *_estimate_join_costs(
                    copartitioned_join(*join_inputs, [_JOIN_KEY], partitions), sizes[:2]
                ),
            ),
            (
                "bucketed",
                *_estimate_join_costs(bucketed_join(spark, left, right), sizes[2:]),
            ),
        ]
    schema = """
        layout string, joins string, n_shuffles int, n_broadcasts int, n_sorts int, n_bucketed_scans int,
        shuffled_bytes bigint, broadcast_bytes bigint, sorted_bytes bigint
    """
    return table_from_list(spark, costs, schema)


def _estimate_join_costs(joined: DataFrame, exchange_bytes: Sequence[int]) -> tuple:
    """Return the plan's join types and operator counts, and the estimated bytes shuffled, broadcast and sorted.

    ``exchange_bytes`` holds the sizes of the order and product rows that may be shuffled or broadcast.
    """
    plan = summarize_plan(joined)
    # If the plan has a shuffle, only the small list of hot keys is broadcast.
    broadcast_bytes = exchange_bytes[1] if plan.broadcasts and not plan.shuffles else 0
    plan_stats = (
        ", ".join(plan.joins),
        plan.shuffles,
        plan.broadcasts,
        plan.sorts,
        plan.bucketed_scans,
    )
    return (
        *plan_stats,
        sum(exchange_bytes) if plan.shuffles else 0,
        broadcast_bytes,
        sum(exchange_bytes) if plan.sorts else 0,
    )


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders", "order_id", _JOIN_KEY, "quantity")


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def _save_bucketed_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    buckets: int,
    output: str | None = None,
) -> None:
    output = output or new_scratch_path(spark, "bucketed")

    def save(name: str) -> None:
        hot_keys = (
            _NO_HOT_KEYS if name in (BUCKETED_PRODUCTS, STORED_PRODUCTS) else None
        )
        save_bucketed_table(
            tables[name], name, f"{output}/{name}", _JOIN_KEY, buckets, hot_keys
        )

    run_concurrently(spark, save, tables)


ORDERS_WITH_PRODUCT_SQL = """
SELECT product_id, order_id, quantity, category_id, price FROM shop_orders JOIN products USING (product_id)
"""

PRODUCT_TOTALS_SQL = """
SELECT product_id, count(*) AS n_orders, sum(quantity)::BIGINT AS units FROM shop_orders GROUP BY product_id
"""

LIST_VALUE_PER_REQUEST_SQL = """
SELECT request, category_id, count(*) AS n_orders, sum(quantity * price) AS list_value
FROM (SELECT 'all' AS request, * FROM shop_orders UNION ALL SELECT 'returned', * FROM shop_orders WHERE returned = 1)
JOIN products USING (product_id) GROUP BY ALL
"""
