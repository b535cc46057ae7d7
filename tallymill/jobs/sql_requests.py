"""Spark SQL jobs. Each has a default query that can be overridden by passing SQL text as ``request``."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tallymill.operators.sql import answer, register_udf

CUSTOMER_TOTALS_QUERY = (
    "SELECT customer_id, sum(amount) AS total FROM shop_orders GROUP BY customer_id"
)

CATEGORY_LOOKUP_QUERY = """
SELECT /*+ BROADCAST(c) */ s.region, s.category, s.amount, c.category_id, c.division
FROM regional_sales s JOIN categories c ON s.category = c.category_name
"""

TITLE_KEYS_QUERY = (
    "SELECT review_id, title_key(product_title) AS title_key FROM product_reviews"
)

DAILY_TOTALS_QUERY = """
SELECT /*+ REPARTITION(2, dt) */ dt, count(*) AS n_orders, sum(amount) AS total_amount
FROM shop_orders GROUP BY dt
"""

_NOT_ALPHANUMERIC = re.compile("[^a-z0-9]+")


def title_key(title: str | None) -> str | None:
    """Normalize a product title to lowercase a-z and 0-9 so that formatting variants compare equal."""
    return None if title is None else _NOT_ALPHANUMERIC.sub("", title.lower())


def sql_customer_totals(
    spark: SparkSession, data_dir: str, *, request: str = CUSTOMER_TOTALS_QUERY
) -> DataFrame:
    """Run a query against the ``shop_orders`` view. The default query sums the amount per customer."""
    return answer(spark, request, data_dir, ["shop_orders"])


def sql_category_lookup_join(
    spark: SparkSession, data_dir: str, *, request: str = CATEGORY_LOOKUP_QUERY
) -> DataFrame:
    """Run a query joining the ``regional_sales`` view to ``categories``, which the default query broadcasts."""
    return answer(spark, request, data_dir, ["regional_sales", "categories"])


def sql_custom_scalar(
    spark: SparkSession,
    data_dir: str,
    *,
    request: str = TITLE_KEYS_QUERY,
    name: str = "title_key",
    rule: Callable = title_key,
    result_type: str = "string",
) -> DataFrame:
    """Register ``rule`` as a Python UDF and query ``product_reviews``. The default query computes title keys."""
    register_udf(spark, name, rule, result_type)
    return answer(spark, request, data_dir, ["product_reviews"])


def sql_output_partitions(
    spark: SparkSession, data_dir: str, *, request: str = DAILY_TOTALS_QUERY
) -> DataFrame:
    """Run a query that sets its partition count with a hint, and add each row's ``partition_no``.

    REPARTITION shuffles the result. COALESCE avoids that shuffle but reduces upstream parallelism.
    """
    result = answer(spark, request, data_dir, ["shop_orders"])
    return result.withColumn("partition_no", spark_partition_id())


CUSTOMER_TOTALS_SQL = (
    "SELECT customer_id, sum(amount) AS total FROM shop_orders GROUP BY ALL"
)

SALES_WITH_DIVISION_SQL = """
SELECT region, category, amount, category_id, division
FROM regional_sales JOIN categories ON category = category_name
"""

TITLE_KEYS_SQL = """
SELECT review_id, regexp_replace(lower(product_title), '[^a-z0-9]', '', 'g') AS title_key FROM product_reviews
"""

DAILY_TOTALS_SQL = "SELECT dt, count(*) AS n_orders, sum(amount) AS total_amount FROM shop_orders GROUP BY dt"
