"""Jobs that apply user-defined logic per batch, per partition, per key or as an aggregation."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pandas_udf

from tallymill.functions.orders import TAX_FACTOR
from tallymill.operators.custom import (
    BatchTransform,
    Combiner,
    map_daily_series,
    map_partitions,
    reduce_by_key,
)
from tallymill.operators.joins import lookup_join
from tallymill.operators.schemas import as_struct
from tallymill.sources.tables import read_table

LINE_MEASURES_SCHEMA = (
    "file_name string, line_no bigint, n_chars int, n_bytes int, n_tokens int"
)
TREND_SCHEMA = "n_days int, units_per_day_change double"


@dataclass(frozen=True)
class AggregationRule:
    """A custom aggregation, defined with SQL expressions so that it runs natively in Spark.

    ``combine`` holds the aggregate expressions, which are partially aggregated before the shuffle;
    ``finish`` derives additional columns from their results.
    """

    combine: Mapping[str, str]
    finish: Mapping[str, str]


WEIGHTED_UNIT_PRICE = AggregationRule(
    combine={"units": "sum(quantity)", "revenue": "sum(amount)"},
    finish={"unit_price": "revenue / units"},
)


def taxed_unit_price(amount: pd.Series, quantity: pd.Series) -> pd.Series:
    """Return the unit price including tax, or NaN unless the amount is present and the quantity is positive."""
    return amount * TAX_FACTOR / quantity.where(quantity > 0)


def line_measurer() -> BatchTransform:
    """Create a batch transform that counts the characters, bytes and tokens in each line."""
    token_options = pc.MatchSubstringOptions(r"[^ \t\n\x0B\f\r]+")

    def compute_line_metrics(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "file_name": batch["file_name"],
                "line_no": batch["line_no"],
                "n_chars": pc.utf8_length(batch["line"]).cast(pa.int32()),
                "n_bytes": pc.binary_length(batch["line"]).cast(pa.int32()),
                "n_tokens": pc.count_substring_regex(
                    batch["line"], options=token_options
                ).cast(pa.int32()),
            }
        )

    return compute_line_metrics


def linear_trend(daily: pd.Series) -> tuple[int, float | None]:
    """Return the number of days in a series and its least-squares slope per day (None for fewer than two days)."""
    if len(daily) < 2:
        return len(daily), None
    return len(daily), float(
        np.polyfit((daily.index - daily.index[0]).days, daily, 1)[0]
    )


def batch_custom_scalar(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: Callable[[pd.Series, pd.Series], pd.Series] = taxed_unit_price,
    result_type: str = "double",
    name: str = "taxed_unit_price",
) -> DataFrame:
    """Apply a pandas UDF to order amounts and quantities; by default, compute the unit price including tax.

    Missing and NaN results become null.
    """

    @pandas_udf(result_type)
    def apply_rule(amount: pd.Series, quantity: pd.Series) -> pd.Series:
        return rule(amount, quantity)

    orders = read_table(
        spark, data_dir, "shop_orders", "order_id", "quantity", "amount"
    )
    return orders.withColumn(name, apply_rule("amount", "quantity"))


def partition_wise_line_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    set_up: Callable[[], BatchTransform] = line_measurer,
    schema: str = LINE_MEASURES_SCHEMA,
) -> DataFrame:
    """Apply a transform, initialized once per partition, to all text lines; by default, compute line metrics."""
    return map_partitions(read_table(spark, data_dir, "text_lines"), set_up, schema)


def custom_fold_unit_price(
    spark: SparkSession, data_dir: str, *, fold: AggregationRule = WEIGHTED_UNIT_PRICE
) -> DataFrame:
    """Aggregate paid orders per product; by default, compute the quantity-weighted unit price."""
    paid_orders = _read_valid_orders(spark, data_dir).where(col("amount").isNotNull())
    return (
        paid_orders.groupBy("product_id")
        .agg(*_to_aliased_columns(fold.combine))
        .select("*", *_to_aliased_columns(fold.finish))
    )


def product_pack_sizes(
    spark: SparkSession, data_dir: str, *, combine: Combiner = np.gcd
) -> DataFrame:
    """Find the largest pack size that evenly divides every order quantity of each product.

    This is the greatest common divisor of the quantities, for which Spark has no built-in aggregate.
    """
    pack_sizes = reduce_by_key(
        _read_valid_orders(spark, data_dir), "product_id", "quantity", combine
    )
    return pack_sizes.withColumnRenamed("quantity", "pack_size")


def category_sales_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: Callable[[pd.Series], tuple] = linear_trend,
    schema: str = TREND_SCHEMA,
) -> DataFrame:
    """Apply a function to each category's time series of units per order date; by default, fit a linear trend."""
    products = read_table(spark, data_dir, "products", "product_id", "category_id")
    orders = lookup_join(
        _read_valid_orders(spark, data_dir).select("product_id", "dt", "quantity"),
        products,
        ["product_id"],
    )
    return map_daily_series(
        orders, "category_id", "dt", F.sum("quantity"), rule, as_struct(schema)
    )


def _read_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "shop_orders")
    return orders.where(col("product_id").isNotNull() & (col("quantity") >= 1))


def _to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    return [expr(expression).alias(name) for name, expression in expressions.items()]


TAXED_UNIT_PRICES_SQL = """
SELECT order_id, quantity, amount,
       CASE WHEN quantity > 0 AND NOT isnan(amount) THEN amount * 1.1 / quantity END AS taxed_unit_price
FROM shop_orders
"""

LINE_MEASURES_SQL = r"""
SELECT file_name, line_no, length(line)::INT AS n_chars, strlen(line)::INT AS n_bytes,
       len(regexp_extract_all(line, '[^ \t-\r]+'))::INT AS n_tokens
FROM text_lines
"""

WEIGHTED_UNIT_PRICES_SQL = """
SELECT product_id, sum(quantity)::BIGINT AS units, sum(amount) AS revenue, revenue / units AS unit_price
FROM shop_orders WHERE product_id IS NOT NULL AND amount IS NOT NULL AND quantity >= 1 GROUP BY product_id
"""

PRODUCT_PACK_SIZES_SQL = """
SELECT product_id, list_reduce(list(quantity), lambda a, b: gcd(a, b))::INT AS pack_size
FROM shop_orders WHERE product_id IS NOT NULL AND quantity >= 1 GROUP BY product_id
"""

CATEGORY_SALES_TREND_SQL = """
SELECT category_id, count(*)::INT AS n_days,
       CASE WHEN count(*) > 1 THEN regr_slope(units, dt - DATE '2024-01-01') END AS units_per_day_change
FROM (
    SELECT category_id, dt, sum(quantity) AS units FROM shop_orders JOIN products USING (product_id)
    WHERE quantity >= 1 AND dt IS NOT NULL GROUP BY ALL
)
GROUP BY category_id
"""
