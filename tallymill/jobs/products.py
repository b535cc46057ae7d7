"""Enrich products with their categories, sales and ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tallymill.operators.joins import lookup_join
from tallymill.sources.tables import read_table


def product_category_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join products to the small category lookup table; ``matched_id`` is null for unmatched products."""
    categories = read_table(spark, data_dir, "categories").withColumn(
        "matched_id", col("category_id")
    )
    enriched = lookup_join(
        read_table(spark, data_dir, "products"), categories, ["category_id"], "left"
    )
    return enriched.select(
        "product_id", "category_id", "price", "matched_id", "category_name", "division"
    )


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and rating metrics for every product.

    Orders and reviews are each aggregated to one row per product first, to avoid join fan-out.
    """
    order_metrics = read_table(spark, data_dir, "shop_orders").groupBy("product_id")
    order_metrics = order_metrics.agg(
        count("*").alias("n_orders"), F.sum("quantity").alias("units")
    )
    review_metrics = read_table(spark, data_dir, "product_reviews").groupBy(
        "product_id"
    )
    review_metrics = review_metrics.agg(
        count("*").alias("n_reviews"), avg("star_rating").alias("mean_stars")
    )

    products = read_table(spark, data_dir, "products")
    product_metrics = products.join(order_metrics, "product_id", "left").join(
        review_metrics, "product_id", "left"
    )
    list_value = (col("units") * col("price")).alias("list_value")
    return product_metrics.fillna(0, ["n_orders", "units", "n_reviews"]).select(
        "product_id", "n_orders", "units", list_value, "n_reviews", "mean_stars"
    )


PRODUCTS_WITH_CATEGORY_SQL = """
SELECT product_id, p.category_id, price, c.category_id AS matched_id, category_name, division
FROM products p LEFT JOIN categories c ON p.category_id = c.category_id
"""

PRODUCT_SCORECARD_SQL = """
SELECT product_id, n_orders, units, units * price AS list_value, n_reviews, mean_stars
FROM (
    SELECT *,
        (SELECT count(*) FROM shop_orders WHERE product_id = p.product_id) AS n_orders,
        (SELECT coalesce(sum(quantity), 0) FROM shop_orders WHERE product_id = p.product_id)::BIGINT AS units,
        (SELECT count(*) FROM product_reviews WHERE product_id = p.product_id) AS n_reviews,
        (SELECT avg(star_rating) FROM product_reviews WHERE product_id = p.product_id) AS mean_stars
    FROM products p
)
"""
