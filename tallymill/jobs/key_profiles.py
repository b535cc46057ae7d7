"""Profile the order keys to inform the choice of join, aggregation and partitioning strategy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, greatest, lit

from tallymill.operators import profiling
from tallymill.operators.sets import union_by_name
from tallymill.session import PARTITIONS_PER_CORE, get_shuffle_partitions, size_in_bytes
from tallymill.sources.tables import read_table

CUSTOMER_KEY = ("customer_id",)
PRODUCT_KEY = ("product_id",)
CUSTOMER_PRODUCT_KEY = CUSTOMER_KEY + PRODUCT_KEY
CANDIDATE_KEYS = (
    ("order_id",),
    CUSTOMER_KEY,
    PRODUCT_KEY,
    ("dt",),
    CUSTOMER_PRODUCT_KEY,
)


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cardinality and skew of the customer, product and composite customer-product keys."""
    orders = read_table(spark, data_dir, "shop_orders")
    return union_by_name(
        profiling.measure_key_skew(orders, key)
        for key in (CUSTOMER_KEY, PRODUCT_KEY, CUSTOMER_PRODUCT_KEY)
    )


def hot_keys(spark: SparkSession, data_dir: str, *, percent: float = 1.0) -> DataFrame:
    """List the customers and products whose share of the orders is large enough to skew a join."""
    orders = read_table(spark, data_dir, "shop_orders")
    return union_by_name(
        profiling.find_frequent_values(orders, column, percent)
        for column in CUSTOMER_PRODUCT_KEY
    )


def key_load_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, quartiles and maximum of the order counts per customer and per product."""
    orders = read_table(spark, data_dir, "shop_orders")
    return union_by_name(
        profiling.compute_key_count_quartiles(orders, key)
        for key in (CUSTOMER_KEY, PRODUCT_KEY)
    )


def join_key_cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each candidate key in a single scan, to rule out low-cardinality keys."""
    return profiling.estimate_cardinalities(
        read_table(spark, data_dir, "shop_orders"), CANDIDATE_KEYS
    )


def shuffle_size_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    partitions: int | None = None,
    target_size: str = "128MB",
) -> DataFrame:
    """Estimate the shuffle partition sizes for each candidate key without running the shuffle.

    ``imbalance`` is the ratio of the largest partition to the average. ``advised_partitions`` reduces the
    average to the target size and gives each core at least two tasks; it cannot fix skew from a hot key.
    """
    orders = read_table(spark, data_dir, "shop_orders")
    sizes = profiling.estimate_shuffle_sizes(
        orders, CANDIDATE_KEYS, partitions or get_shuffle_partitions(spark)
    )
    partitions_for_size = ceil(col("total_bytes") / size_in_bytes(target_size))
    partitions_for_cores = lit(
        PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return sizes.withColumn(
        "advised_partitions", greatest(partitions_for_size, partitions_for_cores)
    )


def join_explosion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the output row count per product of joining orders to reviews, without running the join."""
    orders = read_table(spark, data_dir, "shop_orders")
    reviews = read_table(spark, data_dir, "product_reviews")
    sizes = profiling.compute_join_size_per_key(orders, reviews, PRODUCT_KEY)
    return sizes.withColumnsRenamed(
        {"left_rows": "order_rows", "right_rows": "review_rows"}
    )


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that the joins to customers and to products silently drop or duplicate."""
    orders = read_table(spark, data_dir, "shop_orders")
    join_keys = {"shop_customers": CUSTOMER_KEY, "products": PRODUCT_KEY}
    return union_by_name(
        profiling.profile_join_matches(orders, read_table(spark, data_dir, table), key)
        for table, key in join_keys.items()
    )


KEY_SKEW_SQL = """
WITH counts AS (
    SELECT 'customer_id' AS key_name, count(*) AS n, customer_id IS NULL AS is_null
    FROM shop_orders GROUP BY customer_id
    UNION ALL
    SELECT 'product_id', count(*), product_id IS NULL FROM shop_orders GROUP BY product_id
    UNION ALL
    SELECT 'customer_id+product_id', count(*), customer_id IS NULL OR product_id IS NULL
    FROM shop_orders GROUP BY customer_id, product_id
)
SELECT key_name,
       coalesce(sum(n) FILTER (is_null), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (NOT is_null), 0)::BIGINT AS n_rows,
       count(n) FILTER (NOT is_null) AS n_keys,
       coalesce(max(n) FILTER (NOT is_null), 0) AS max_rows,
       max_rows * n_keys / nullif(n_rows, 0) AS skew
FROM (VALUES ('customer_id'), ('product_id'), ('customer_id+product_id')) k(key_name)
LEFT JOIN counts USING (key_name) GROUP BY key_name
"""

HOT_KEYS_SQL = """
SELECT *, n_rows / (SELECT count(*) FROM shop_orders) AS share
FROM (
    SELECT 'customer_id' AS key_name, customer_id AS key_value, count(*) AS n_rows
    FROM shop_orders GROUP BY customer_id
    UNION ALL
    SELECT 'product_id', product_id, count(*) FROM shop_orders GROUP BY product_id
)
WHERE n_rows * 100 >= (SELECT count(*) FROM shop_orders)
"""

JOIN_EXPLOSION_SQL = """
SELECT *, order_rows * review_rows AS joined_rows,
       order_rows * review_rows / sum(order_rows * review_rows) OVER () AS share
FROM (SELECT product_id, count(*) AS order_rows FROM shop_orders GROUP BY ALL)
JOIN (SELECT product_id, count(*) AS review_rows FROM product_reviews GROUP BY ALL) USING (product_id)
"""

_JOIN_LOSSES_SQL_TEMPLATE = """
SELECT '{key}' AS key_name,
       count(*) FILTER ({key} IS NULL) AS null_key,
       count({key}) FILTER (partners = 0) AS unmatched,
       count(*) FILTER (partners = 1) AS matched_once,
       count(*) FILTER (partners > 1) AS matched_many,
       (SELECT count(*) FROM shop_orders JOIN {table} USING ({key})) AS joined_rows
FROM (SELECT {key}, (SELECT count(*) FROM {table} WHERE {key} = o.{key}) AS partners FROM shop_orders o)
"""

JOIN_LOSSES_SQL = f"""
{_JOIN_LOSSES_SQL_TEMPLATE.format(key="customer_id", table="shop_customers")}
UNION ALL
{_JOIN_LOSSES_SQL_TEMPLATE.format(key="product_id", table="products")}
"""
