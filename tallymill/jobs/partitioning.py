"""Repartition and compact the orders, and report the resulting partition and file layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tallymill.jobs.revenue import revenue_orders
from tallymill.operators.layout import (
    limit_partitions,
    count_rows_per_partition,
    get_planned_partition_count,
)
from tallymill.reporting import log
from tallymill.session import get_shuffle_partitions, override_partition_conf
from tallymill.sources.columnar import (
    source_file_name,
    write_and_reload,
    write_and_reload_by_key,
    file_partition_id,
)
from tallymill.sources.tables import read_table
from tallymill.sources.text_files import read_splits
from tallymill.workspace import materialize, new_scratch_path


def even_redistribution(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    partitions: int = 32
) -> DataFrame:
    """Write the orders with round-robin partitioning and report the row count per partition."""
    orders = read_table(spark, data_dir, "shop_orders").repartition(partitions)
    stored = write_and_reload(orders, output or new_scratch_path(spark, "even-orders"))
    return count_rows_per_partition(stored, file_partition_id(), partitions)


def partition_by_customer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    partitions: int | None = 4
) -> DataFrame:
    """Write the orders partitioned by customer, and report each customer's partition and row count.

    Each partition is a subdirectory written by many tasks, so a hot customer key does not cause a straggler.
    If ``partitions`` is None, the session's shuffle partition count is used.
    """
    orders = read_table(spark, data_dir, "shop_orders")
    output = output or new_scratch_path(spark, "orders-by-customer")
    stored = write_and_reload_by_key(
        orders, output, "customer_id", partitions or get_shuffle_partitions(spark)
    )
    return stored.groupBy("customer_id", "partition_no").agg(count("*").alias("n_rows"))


def range_partition_by_amount(
    spark: SparkSession, data_dir: str, *, partitions: int = 8
) -> DataFrame:
    """Range-partition the orders by ascending amount, with roughly equal row counts per partition."""
    orders = read_table(spark, data_dir, "shop_orders", "order_id", "amount")
    return orders.repartitionByRange(partitions, "amount").withColumn(
        "partition_no", spark_partition_id()
    )


def filter_and_compact(
    spark: SparkSession, data_dir: str, output: str | None = None, *, max_files: int = 8
) -> DataFrame:
    """Write the orders with an amount above 50, compacted to avoid small files, and return them with their file name.

    Each file is written by one task, so ``max_files`` should scale with the order volume.
    """
    filtered = revenue_orders(spark, data_dir, "order_id", "customer_id", "amount")
    compacted = limit_partitions(filtered, max_files)
    log.info(
        "Partitions: %d before merging, %d after",
        get_planned_partition_count(filtered),
        get_planned_partition_count(compacted),
    )
    return write_and_reload(
        compacted, output or new_scratch_path(spark, "compacted")
    ).withColumn("file_name", source_file_name())


def input_split_report(
    spark: SparkSession, folder: str, *, split_size: str = "128MB"
) -> DataFrame:
    """Report the file, byte and line counts per input partition for a folder of text or CSV files.

    ``split_size`` is an upper bound: Spark uses smaller splits when that improves parallelism.
    """
    with override_partition_conf(spark, split_size=split_size):
        report = (
            read_splits(spark, folder)
            .groupBy("partition_no")
            .agg(
                count_distinct("path").alias("n_files"),
                count("*").alias("n_splits"),
                F.sum("n_bytes").alias("n_bytes"),
                F.sum("n_rows").alias("n_rows"),
            )
        )
        return materialize(report, "splits")


LARGE_ORDERS_SQL = (
    "SELECT order_id, customer_id, amount FROM shop_orders WHERE amount > 50"
)

ORDERS_PER_CUSTOMER_SQL = (
    "SELECT customer_id, count(*) AS n_rows FROM shop_orders GROUP BY customer_id"
)
