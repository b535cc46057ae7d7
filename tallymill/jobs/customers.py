"""Customer spending and activity jobs. Orders are heavily skewed toward one shared guest account."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lag, lit

from tallymill.functions.dates import to_utc_date
from tallymill.operators.ordering import top_n
from tallymill.operators.sets import intersect_distinct, union_by_name
from tallymill.operators.skew import salted_join
from tallymill.sources.tables import read_table


def top_customers(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Rank the top customers by total order amount, including refunds."""
    orders = read_table(spark, data_dir, "shop_orders")
    valid_orders = orders.filter(
        col("customer_id").isNotNull() & col("amount").isNotNull()
    )
    totals = valid_orders.groupBy("customer_id").agg(
        F.sum("amount").alias("total_amount")
    )
    return top_n(totals, [desc("total_amount"), "customer_id"], count)


def hot_customer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's country, salting hot keys to spread them across tasks."""
    orders = read_table(
        spark, data_dir, "shop_orders", "customer_id", "order_id", "amount"
    )
    return salted_join(
        orders, read_table(spark, data_dir, "shop_customers"), ["customer_id"]
    )


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's longest gap between consecutive order dates.

    Orders are pre-aggregated to one row per customer and day, so the number of dates bounds each window partition.
    """
    orders = read_table(spark, data_dir, "shop_orders").filter(
        col("customer_id").isNotNull()
    )
    daily_counts = orders.groupBy("customer_id", "dt").agg(
        F.count("*").alias("n_orders")
    )
    previous_date = lag("dt").over(Window.partitionBy("customer_id").orderBy("dt"))
    return (
        daily_counts.withColumn("gap", datediff("dt", previous_date))
        .groupBy("customer_id")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.count("dt").cast("int").alias("n_days"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def customer_activity_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all orders and reviews into one customer activity table with UTC dates."""

    def read_activity(table: str, kind: str, activity_date: Column) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return df.select(
            lit(kind).alias("kind"),
            "customer_id",
            "product_id",
            activity_date.alias("activity_date"),
        )

    orders = read_activity("shop_orders", "order", col("dt"))
    return union_by_name(
        [
            orders,
            read_activity("product_reviews", "review", to_utc_date(col("reviewed_at"))),
        ]
    )


def ordered_and_reviewed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the distinct customer-product pairs present in both orders and reviews, using null-safe equality."""
    orders = read_table(spark, data_dir, "shop_orders", "customer_id", "product_id")
    return intersect_distinct(
        orders, read_table(spark, data_dir, "product_reviews", *orders.columns)
    )


TOP_CUSTOMERS_SQL = """
SELECT (row_number() OVER (ORDER BY sum(amount) DESC, customer_id))::INT AS position,
       customer_id, sum(amount) AS total_amount
FROM shop_orders WHERE customer_id IS NOT NULL AND amount IS NOT NULL
GROUP BY customer_id ORDER BY position LIMIT 10
"""

ORDERS_WITH_COUNTRY_SQL = """
SELECT customer_id, order_id, amount, country FROM shop_orders JOIN shop_customers USING (customer_id)
"""

CUSTOMER_ORDER_GAPS_SQL = """
SELECT customer_id, count(*) AS n_orders, count(DISTINCT dt)::INT AS n_days,
       nullif(max(gap), 0)::INT AS longest_gap_days
FROM (SELECT *, dt - lag(dt) OVER (PARTITION BY customer_id ORDER BY dt) AS gap FROM shop_orders)
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_ACTIVITY_SQL = """
SELECT 'order' AS kind, customer_id, product_id, dt AS activity_date FROM shop_orders
UNION ALL
SELECT 'review', customer_id, product_id, make_timestamp(epoch_us(reviewed_at))::DATE FROM product_reviews
"""

ORDERED_AND_REVIEWED_PAIRS_SQL = """
SELECT customer_id, product_id FROM shop_orders INTERSECT SELECT customer_id, product_id FROM product_reviews
"""
