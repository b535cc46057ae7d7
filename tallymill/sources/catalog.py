"""Manage tables and their statistics in the session catalog.

Spark's in-memory catalog is sufficient within a session; use a metastore to persist tables across sessions.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.records import table_from_list
from tallymill.workspace import qualify_path, require_safe_overwrite

COLUMN_STATS_SCHEMA = "column_name string, min_value string, max_value string, n_nulls bigint, distinct_estimate bigint"


def save_table(df: DataFrame, table_name: str, folder: str) -> None:
    """Create or replace an external Parquet table.

    The table has an explicit location, so files left there by an interrupted run are overwritten too, even if
    they were never registered in the catalog.
    """
    require_safe_overwrite(df.sparkSession, folder)
    df.write.saveAsTable(
        table_name,
        format="parquet",
        mode="overwrite",
        path=qualify_path(df.sparkSession, folder),
    )


def unregister_table(spark: SparkSession, table_name: str) -> None:
    """Drop an external table if it exists. Raise for a view, or for a managed table, whose files would be deleted."""
    if spark.catalog.tableExists(table_name):
        if describe_table(spark, table_name)["type"] != "EXTERNAL":
            raise ValueError(
                f"the name {table_name} is taken by a view, or by a table that the catalog manages"
            )
        spark.sql("DROP TABLE IDENTIFIER(?)", [table_name])


def describe_table(spark: SparkSession, table_name: str) -> dict:
    """Return a table's catalog metadata, such as ``location``, ``num_buckets`` and ``statistics``."""
    return json.loads(
        spark.sql("DESCRIBE EXTENDED IDENTIFIER(?) AS JSON", [table_name]).first()[0]
    )


def analyze_table(spark: SparkSession, table_name: str) -> tuple[int, int]:
    """Compute table statistics for the optimizer and return the stored row count and size in bytes."""
    spark.sql("ANALYZE TABLE IDENTIFIER(?) COMPUTE STATISTICS", [table_name])
    stats = describe_table(spark, table_name)["statistics"]
    return stats["num_rows"], stats["size_in_bytes"]


def analyze_columns(
    spark: SparkSession, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Compute min, max, null count and distinct count per column in one pass, and return the stored statistics."""
    quoted = ["`" + column.replace("`", "``") + "`" for column in columns]
    spark.sql(
        f"ANALYZE TABLE IDENTIFIER(?) COMPUTE STATISTICS FOR COLUMNS {', '.join(quoted)}",
        [table_name],
    )
    return table_from_list(
        spark,
        [_get_column_stats(spark, table_name, column) for column in quoted],
        COLUMN_STATS_SCHEMA,
    )


def _get_column_stats(spark: SparkSession, table_name: str, column: str) -> tuple:
    describe_rows = spark.sql(
        f"DESCRIBE EXTENDED IDENTIFIER(?) {column}", [table_name]
    ).collect()
    stats = {name: None if value == "NULL" else value for name, value in describe_rows}
    return (
        stats["col_name"],
        stats["min"],
        stats["max"],
        int(stats["num_nulls"]),
        int(stats["distinct_count"]),
    )
