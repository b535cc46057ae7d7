"""Revenue including tax from orders above the threshold, by country, category and day.

Inputs are not deduplicated. Duplicate orders are each counted, and duplicate customer rows fan out that
customer's orders in the join; `key_profiles.join_loss_audit` reports how often that happens.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when

from tallymill.functions.orders import counts_as_revenue, with_tax
from tallymill.operators.joins import lookup_join
from tallymill.operators.layout import get_planned_partition_count
from tallymill.reporting import log, show_rows
from tallymill.session import override_partition_conf
from tallymill.sources.columnar import publish, write_and_reload, write_and_reload_all
from tallymill.sources.records import table_from_list
from tallymill.sources.tables import read_table
from tallymill.workspace import checkpoint, new_scratch_path


def revenue_orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns of the orders that count as revenue."""
    orders = read_table(
        spark,
        data_dir,
        "shop_orders",
        *dict.fromkeys([*columns, "amount"]),
        keep_nan=True,
    )
    return orders.filter(counts_as_revenue(col("amount"))).select(*columns)


def apply_tax(orders: DataFrame) -> DataFrame:
    """Filter to orders that count as revenue and add ``amount_with_tax``. Supports batch and streaming input."""
    return orders.filter(counts_as_revenue(col("amount"))).withColumn(
        "amount_with_tax", with_tax(col("amount"))
    )


def customer_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer rows per customer id and country as ``listings``."""
    customers = read_table(spark, data_dir, "shop_customers")
    return customers.groupBy("customer_id", "country").agg(count("*").alias("listings"))


def revenue_by_country(orders: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute ``n_orders`` and ``total_amount`` including tax per country.

    Orders are pre-aggregated to one row per customer to avoid skew in the join.
    """
    subtotals = (
        apply_tax(orders)
        .groupBy("customer_id")
        .agg(count("*").alias("n_orders"), F.sum("amount_with_tax").alias("subtotal"))
    )
    return (
        subtotals.join(listings, "customer_id")
        .groupBy("country")
        .agg(
            F.sum(col("n_orders") * col("listings")).alias("n_orders"),
            F.sum(col("subtotal") * col("listings")).alias("total_amount"),
        )
    )


def taxed_revenue_by_country(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    partitions: int | None = None,
    split_size: str | None = None,
    target_size: str | None = None,
) -> DataFrame:
    """Report revenue including tax from orders above 50 per customer country, highest first.

    The shuffle partition count, input split size and target partition size default to the session config;
    4, "128MB" and "64MB" work well on a laptop. These settings do not affect the result.
    """
    with override_partition_conf(spark, partitions, split_size, target_size):
        orders = revenue_orders(spark, data_dir, "customer_id", "amount")
        log.info(
            "The orders are read in %d partitions", get_planned_partition_count(orders)
        )
        totals = revenue_by_country(orders, customer_listings(spark, data_dir)).drop(
            "n_orders"
        )
        report = publish(totals, output, [desc("total_amount")])
        if output is None and (partitions or split_size or target_size):
            # The config overrides are reverted on exit, so materialize the report inside this block.
            report = checkpoint(report)
    show_rows("Taxed revenue by country", report)
    return report


def revenue_by_country_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue including tax by customer country and product category.

    Only customers are joined at the order level. Products and category names are joined after aggregation.
    """
    orders = revenue_orders(spark, data_dir, "customer_id", "product_id", "amount")
    products = read_table(spark, data_dir, "products", "product_id", "category_id")
    categories = read_table(
        spark, data_dir, "categories", "category_id", "category_name"
    )

    orders_with_country = lookup_join(
        orders, read_table(spark, data_dir, "shop_customers"), ["customer_id"]
    )
    subtotals = orders_with_country.groupBy("product_id", "country").agg(
        count("*").alias("n_orders"), F.sum(with_tax(col("amount"))).alias("subtotal")
    )
    totals = (
        subtotals.join(products, "product_id")
        .groupBy("country", "category_id")
        .agg(
            F.sum("n_orders").alias("n_orders"), F.sum("subtotal").alias("total_amount")
        )
    )
    enriched_totals = totals.join(categories, "category_id", "left")
    return enriched_totals.select(
        "country", "category_id", "category_name", "n_orders", "total_amount"
    )


def shared_base_two_outputs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    country: str = "US",
) -> DataFrame:
    """Join taxed orders to customers once and reuse the result for a count, an extract and a daily summary.

    Writes ``extract`` (the orders for ``country``) and ``daily``. Returns ``daily``, whose ``us_orders`` column
    counts the extract's rows. The joined DataFrame is cached for these three actions and then unpersisted.
    """
    output = output or new_scratch_path(spark, "shared-base")
    orders = apply_tax(
        revenue_orders(spark, data_dir, "order_id", "customer_id", "dt", "amount")
    )
    in_extract = col("country") == country

    base_df = lookup_join(
        orders, read_table(spark, data_dir, "shop_customers"), ["customer_id"]
    )
    base_df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        base_row_count = base_df.count()
        log.info("The base holds %d rows", base_row_count)
        daily = base_df.groupBy("dt").agg(
            count("*").alias("n_orders"),
            F.sum("amount_with_tax").alias("total_amount"),
            count_if(in_extract).alias("us_orders"),
            lit(base_row_count).cast("bigint").alias("base_rows"),
        )
        return write_and_reload_all(
            spark, {"extract": base_df.filter(in_extract), "daily": daily}, output
        )["daily"]
    finally:
        base_df.unpersist()


def taxed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders above 50 with their amount including tax."""
    return apply_tax(
        revenue_orders(spark, data_dir, "order_id", "customer_id", "amount")
    )


def job_counters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the taxed orders and count the rows read, kept and dropped in the same pass.

    The metrics are collected in the write tasks. Spark counts each partition only once, even if its task
    is retried.
    """
    amount = col("amount")
    counters = {
        "rows_read": count("*"),
        "rows_kept": count_if(counts_as_revenue(amount)),
        "rows_null": count_if(amount.isNull()),
        "rows_small": count_if(~counts_as_revenue(amount)),
    }
    observation = Observation()
    orders = read_table(spark, data_dir, "shop_orders")
    observed_orders = orders.observe(
        observation, *(counter.alias(name) for name, counter in counters.items())
    )
    write_and_reload(
        apply_tax(observed_orders), output or new_scratch_path(spark, "taxed-orders")
    )
    metrics = observation.get
    schema = ", ".join(f"{name} bigint" for name in counters)
    return table_from_list(spark, [[metrics[name] for name in counters]], schema)


def order_amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order "large" if it counts as revenue, "small" if not, or "unknown" if its amount is null."""
    amount = col("amount")
    band = (
        when(amount.isNull(), "unknown")
        .when(counts_as_revenue(amount), "large")
        .otherwise("small")
    )
    return read_table(spark, data_dir, "shop_orders", "order_id", "amount").withColumn(
        "band", band
    )


TAXED_ORDERS_SQL = """
SELECT order_id, customer_id, amount, amount * 1.1 AS amount_with_tax FROM shop_orders WHERE amount > 50
"""

TAXED_REVENUE_BY_COUNTRY_SQL = """
SELECT country, sum(amount * 1.1) AS total_amount
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE amount > 50 GROUP BY country ORDER BY total_amount DESC
"""

REVENUE_BY_COUNTRY_AND_CATEGORY_SQL = """
SELECT country, category_id, category_name, count(*) AS n_orders, sum(amount * 1.1) AS total_amount
FROM shop_orders
JOIN shop_customers USING (customer_id)
JOIN products USING (product_id)
LEFT JOIN categories USING (category_id)
WHERE amount > 50 GROUP BY ALL
"""

DAILY_REVENUE_SQL = """
SELECT dt, count(*) AS n_orders, sum(amount * 1.1) AS total_amount,
       count(*) FILTER (country = 'US') AS us_orders, (sum(count(*)) OVER ())::BIGINT AS base_rows
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE amount > 50 GROUP BY dt
"""

JOB_COUNTERS_SQL = """
SELECT count(*) AS rows_read, count(*) FILTER (amount > 50) AS rows_kept,
       count(*) FILTER (amount IS NULL) AS rows_null, count(*) FILTER (amount <= 50) AS rows_small
FROM shop_orders
"""

ORDER_AMOUNT_BANDS_SQL = """
SELECT order_id, amount,
       CASE WHEN amount IS NULL THEN 'unknown' WHEN amount > 50 THEN 'large' ELSE 'small' END AS band
FROM shop_orders
"""
