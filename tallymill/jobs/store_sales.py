"""Store sales jobs. Regions and categories are compared exactly: "us" and "US " do not match "US"."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymill.operators.joins import lookup_join
from tallymill.operators.skew import salted_sums
from tallymill.sources.records import table_from_list
from tallymill.sources.tables import read_table

# Tax multiplier for each region that charges tax.
REGION_TAX_FACTORS = (("US", 1.1), ("EU", 1.2), ("APAC", 1.05))


def us_sales_by_category(
    spark: SparkSession, data_dir: str, *, region: str = "US"
) -> DataFrame:
    """Sum sales per category for the given region."""
    sales = read_table(spark, data_dir, "regional_sales").filter(
        col("region") == region
    )
    return sales.groupBy("category").agg(F.sum("amount").alias("total_sales"))


def hot_key_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum sales per region, using salting to distribute hot keys across tasks."""
    sales = read_table(spark, data_dir, "regional_sales")
    return salted_sums(
        sales, ["region"], {"n_sales": lit(1), "total_amount": col("amount")}
    )


def inline_lookup_join(
    spark: SparkSession,
    data_dir: str,
    *,
    factors: Sequence[tuple[str, float]] = REGION_TAX_FACTORS
) -> DataFrame:
    """Apply regional tax factors from an inline lookup table, dropping sales with no matching region."""
    tax_lookup = table_from_list(
        spark, factors, "region string not null, factor double not null"
    )
    sales_with_factor = lookup_join(
        read_table(spark, data_dir, "regional_sales"), tax_lookup, ["region"]
    )
    return sales_with_factor.withColumn(
        "amount_with_tax", col("amount") * col("factor")
    )


US_SALES_BY_CATEGORY_SQL = """
SELECT category, sum(amount) AS total_sales FROM regional_sales WHERE region = 'US' GROUP BY category
"""

REGION_TOTALS_SQL = """
SELECT region, count(*) AS n_sales, sum(amount) AS total_amount FROM regional_sales GROUP BY region
"""

TAXED_SALES_SQL = """
SELECT region, category, amount, factor::DOUBLE AS factor, amount * factor AS amount_with_tax
FROM regional_sales JOIN (VALUES ('US', 1.1), ('EU', 1.2), ('APAC', 1.05)) f(region, factor) USING (region)
"""
