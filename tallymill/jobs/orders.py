"""Clean, reshape and sort the orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, desc

from tallymill.functions.dates import typed_day
from tallymill.operators.groups import repeat_rows
from tallymill.operators.ordering import sort_with_position
from tallymill.operators.schemas import conform_to_schema
from tallymill.sources.tables import read_table, read_table_with_inferred_schema

ORDER_RECORD_SCHEMA = "order_id string, customer_id string, amount double"


def typed_order_records(
    spark: SparkSession, data_dir: str, *, schema: str = ORDER_RECORD_SCHEMA
) -> DataFrame:
    """Conform the orders to ``schema``, failing before any row is read if a column is missing."""
    return conform_to_schema(
        read_table_with_inferred_schema(spark, data_dir, "shop_orders"), schema
    )


def distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders on all columns. Rows that share an id but differ elsewhere are all kept."""
    return read_table(spark, data_dir, "shop_orders").distinct()


def payment_due_dates(
    spark: SparkSession, data_dir: str, *, days_to_pay: int = 30
) -> DataFrame:
    """Parse the manually entered shipping dates and derive payment due dates; null if a date cannot be parsed."""
    orders = read_table(spark, data_dir, "shop_orders", "order_id", "ship_date")
    parsed_orders = orders.withColumn("shipped_on", typed_day(col("ship_date")))
    return parsed_orders.withColumn("due_on", date_add("shipped_on", days_to_pay))


def order_units_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each order into one row per unit, splitting its amount evenly across the units."""
    orders = read_table(
        spark, data_dir, "shop_orders", "order_id", "product_id", "quantity", "amount"
    )
    unit_amount = (col("amount") / col("quantity")).alias("unit_amount")
    return repeat_rows(orders, "quantity", "unit_no").select(
        "order_id", "product_id", "unit_no", unit_amount
    )


def earliest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest order by date. The other columns break ties, so the result is deterministic."""
    orders = read_table(
        spark, data_dir, "shop_orders", "dt", "order_id", "customer_id", "amount"
    )
    return orders.filter(col("dt").isNotNull()).orderBy(*orders.columns).limit(1)


def orders_sorted_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all orders by amount descending, nulls last, and assign row numbers."""
    orders = read_table(
        spark, data_dir, "shop_orders", "order_id", "customer_id", "amount"
    )
    return sort_with_position(orders, [desc("amount"), "order_id", "customer_id"])


def orders_sorted_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all orders by customer and assign row numbers.

    The order id is part of the sort key, so a hot customer key can be split across range partitions.
    """
    orders = read_table(
        spark, data_dir, "shop_orders", "customer_id", "order_id", "amount"
    )
    return sort_with_position(orders, orders.columns)


TYPED_ORDER_RECORDS_SQL = """
SELECT order_id::VARCHAR AS order_id, customer_id::VARCHAR AS customer_id, amount FROM shop_orders
"""

DISTINCT_ORDERS_SQL = """
SELECT DISTINCT order_id, customer_id, product_id, quantity, amount, dt, ship_date, returned FROM shop_orders
"""

PAYMENT_DUE_DATES_SQL = r"""
WITH typed AS (
    SELECT order_id, ship_date,
           regexp_replace(ship_date, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS trimmed,
           regexp_extract(trimmed, '^(\d{4}-\d\d?-\d\d?)($|[ T])', 1) AS day
    FROM shop_orders
)
SELECT order_id, ship_date,
       CASE WHEN day NOT LIKE '0000%' THEN TRY_CAST(day AS DATE) END AS shipped_on, shipped_on + 30 AS due_on
FROM typed
"""

ORDER_UNITS_SQL = """
SELECT order_id, product_id, unnest(generate_series(1, quantity))::INT AS unit_no,
       amount / quantity AS unit_amount
FROM shop_orders WHERE quantity >= 1
"""

EARLIEST_ORDER_SQL = """
SELECT dt, order_id, customer_id, amount FROM shop_orders WHERE dt IS NOT NULL
ORDER BY dt, order_id, customer_id NULLS FIRST, amount NULLS FIRST LIMIT 1
"""

ORDERS_SORTED_BY_AMOUNT_SQL = """
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, order_id, customer_id NULLS FIRST) AS position,
       order_id, customer_id, amount
FROM shop_orders ORDER BY position
"""

ORDERS_SORTED_BY_CUSTOMER_SQL = """
SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, order_id, amount NULLS FIRST) AS position,
       customer_id, order_id, amount
FROM shop_orders ORDER BY position
"""
