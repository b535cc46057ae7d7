"""Validate the shop tables' schemas, and collect and use statistics for the cost-based optimizer (CBO)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.operators.schemas import as_struct, count_nulls, require_types
from tallymill.operators.sets import union_by_name
from tallymill.plans.requests import QueryPlan
from tallymill.reporting import show_plan
from tallymill.session import settings, run_concurrently
from tallymill.sources.catalog import analyze_columns, analyze_table, save_table
from tallymill.sources.columnar import write_and_reload
from tallymill.sources.records import table_from_list
from tallymill.sources.tables import read_table, read_table_with_inferred_schema
from tallymill.workspace import new_scratch_path

# Fields required by the revenue and product jobs.
REQUIRED_FIELDS = {
    "shop_orders": "order_id bigint, customer_id bigint, product_id bigint, quantity int, amount double",
    "shop_customers": "customer_id bigint, country string",
    "products": "product_id bigint, category_id bigint, price double",
}

# Join keys and filter columns for each table.
STATISTICS_COLUMNS = {
    "shop_orders": ["customer_id", "product_id", "dt"],
    "shop_customers": ["customer_id", "country"],
    "products": ["product_id", "category_id"],
}

LATE_US_ORDERS_QUERY = """
SELECT p.category_id, count(*) AS n_orders, count(DISTINCT c.customer_id) AS n_customers, sum(o.amount) AS total_amount
FROM stored_shop_orders o
JOIN stored_products p ON p.product_id = o.product_id
JOIN stored_shop_customers c ON c.customer_id = o.customer_id
WHERE o.dt >= DATE '2024-10-01' AND c.country = 'US'
GROUP BY p.category_id
"""

_CBO_CONFIG = {"spark.sql.cbo.enabled": True, "spark.sql.cbo.joinReorder.enabled": True}


def required_fields_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required field. Fails if a field is missing or has the wrong type."""
    null_counts = []
    for table, schema in REQUIRED_FIELDS.items():
        df = read_table_with_inferred_schema(spark, data_dir, table)
        require_types(df, schema, table)
        null_counts.append(
            count_nulls(df, as_struct(schema).names).select(
                lit(table).alias("table_name"), "*"
            )
        )
    return union_by_name(null_counts).withColumn("passed", col("n_nulls") == 0)


def catalog_table_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and analyze the orders, customers and products tables, and return their row counts and sizes in bytes.

    Each table is registered in the catalog as ``stored_<name>``.
    """
    warehouse_dir = output or new_scratch_path(spark, "warehouse")

    def save_and_analyze(table: str) -> tuple[str, int, int]:
        return table, *analyze_table(
            spark, _save_as_table(spark, data_dir, table, warehouse_dir)
        )

    table_stats = run_concurrently(spark, save_and_analyze, REQUIRED_FIELDS)
    return table_from_list(
        spark, table_stats, "table_name string, n_rows bigint, size_bytes bigint"
    )


def catalog_column_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the orders to the catalog, then compute and return column statistics for the join keys and date."""
    catalog_table = _save_as_table(
        spark, data_dir, "shop_orders", output or new_scratch_path(spark, "warehouse")
    )
    return analyze_columns(spark, catalog_table, ["customer_id", "product_id", "dt"])


def statistics_planned_join(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    request: str = LATE_US_ORDERS_QUERY,
) -> DataFrame:
    """Save and analyze the orders, customers and products tables, then run a SQL join with CBO enabled.

    The query references the tables as ``stored_<name>``; the default aggregates US orders from Q4 2024 on by category.
    Shows the query plan without and with statistics. Writes ``answer``, whose ``estimated_rows`` column is
    the estimated cardinality of the whole join, or 0 if no estimate is available.
    """
    output = output or new_scratch_path(spark, "warehouse")
    catalog_tables = run_concurrently(
        spark,
        lambda table: _save_as_table(spark, data_dir, table, output),
        STATISTICS_COLUMNS,
    )
    show_plan("Without statistics", spark.sql(request), "simple")
    run_concurrently(
        spark,
        lambda args: analyze_columns(spark, *args),
        zip(catalog_tables, STATISTICS_COLUMNS.values()),
    )
    with settings(spark, _CBO_CONFIG):
        estimated_rows = min(
            QueryPlan(spark, request).estimated_join_rows() or 0, 2**63 - 1
        )
        result = spark.sql(request).withColumn(
            "estimated_rows", lit(estimated_rows).cast("bigint")
        )
        show_plan("With statistics", result, "simple")
        return write_and_reload(result, f"{output}/answer")


def _save_as_table(
    spark: SparkSession, data_dir: str, table: str, warehouse_dir: str
) -> str:
    catalog_table = f"stored_{table}"
    save_table(
        read_table(spark, data_dir, table),
        catalog_table,
        f"{warehouse_dir}/{catalog_table}",
    )
    return catalog_table


REQUIRED_FIELDS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) FILTER ({column} IS NULL) AS n_nulls, n_nulls = 0 AS passed
    FROM {table}
    """
    for table, columns in [
        (
            "shop_orders",
            ["order_id", "customer_id", "product_id", "quantity", "amount"],
        ),
        ("shop_customers", ["customer_id", "country"]),
        ("products", ["product_id", "category_id", "price"]),
    ]
    for column in columns
)

TABLE_ROW_COUNTS_SQL = """
SELECT 'shop_orders' AS table_name, count(*) AS n_rows FROM shop_orders
UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers
UNION ALL SELECT 'products', count(*) FROM products
"""

COLUMN_RANGES_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, min({column})::VARCHAR AS min_value,
           max({column})::VARCHAR AS max_value, count(*) - count({column}) AS n_nulls
    FROM shop_orders
    """ for column in ["customer_id", "product_id", "dt"])

LATE_US_ORDERS_SQL = """
SELECT category_id, count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers, sum(amount) AS total_amount
FROM shop_orders JOIN shop_customers USING (customer_id) JOIN products USING (product_id)
WHERE dt >= DATE '2024-10-01' AND country = 'US' GROUP BY ALL
"""
