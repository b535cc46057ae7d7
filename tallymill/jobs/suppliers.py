"""Enrich purchased line items with supplier data."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.joins import lookup_join
from tallymill.sources.tables import read_parquet_with_schema, table_path


def differently_named_key_join(
    spark: SparkSession,
    data_dir: str,
    *,
    item_supplier: str = "l_suppkey",
    supplier_key: str = "s_suppkey",
    supplier_nation: str = "s_nationkey",
    nation_key: str = "n_nationkey",
) -> DataFrame:
    """Left join line items to suppliers and nations, keeping the join key columns of all three tables.

    The keyword arguments name the join keys in the source tables. A missing column fails the job before any row is read.
    """
    schemas = {
        "lineitem": f"l_orderkey bigint, l_linenumber int, l_extendedprice double, `{item_supplier}` bigint",
        "supplier": f"`{supplier_key}` bigint, s_name string, `{supplier_nation}` int",
        "nation": f"`{nation_key}` int, n_name string",
    }
    items, suppliers, nations = (
        read_parquet_with_schema(spark, table_path(data_dir, name), schemas[name])
        for name in schemas
    )
    suppliers_with_nation = lookup_join(
        suppliers, nations, {supplier_nation: nation_key}, "left"
    )
    return lookup_join(
        items, suppliers_with_nation, {item_supplier: supplier_key}, "left"
    )


ITEMS_WITH_SUPPLIER_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice, l_suppkey, s_suppkey, s_name, s_nationkey, n_nationkey, n_name
FROM lineitem LEFT JOIN supplier ON s_suppkey = l_suppkey LEFT JOIN nation ON n_nationkey = s_nationkey
"""
