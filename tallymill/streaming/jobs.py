"""The shop's streaming jobs.

Each job processes the available input, stops and returns its stored result; with ``follow`` it runs
continuously. Rerunning with the same ``output`` resumes from the checkpoint without data loss or duplicates.
No watermarks are set, so late data is never dropped.
"""

from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, make_valid_utf8

from tallymill.functions.orders import (
    is_order_line,
    parse_order_fields,
    parse_order_record,
)
from tallymill.jobs.order_files import ORDER_FIELDS_SQL
from tallymill.jobs.revenue import apply_tax, customer_listings, revenue_by_country
from tallymill.jobs.words import count_words, explode_words
from tallymill.operators.buckets import temporary_buckets
from tallymill.operators.skew import HotKeys
from tallymill.session import get_shuffle_partitions
from tallymill.sources.columnar import read_or_empty
from tallymill.streaming.running import run_streaming_queries
from tallymill.streaming.sinks import (
    UpsertTable,
    RunningTotals,
    append_to_console,
    append_to_folder,
)
from tallymill.streaming.sources import (
    read_table_stream,
    read_text_stream,
    read_topic_stream,
)
from tallymill.workspace import new_scratch_path

_MESSAGE_ID_COLUMNS = ["topic", "msg_partition", "msg_offset"]


def stream_topic_append(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    sink: Literal["folder", "console"] = "folder",
    batch_limit: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Subscribe to a topic and append every raw message to ``messages`` or to the console."""
    output = output or new_scratch_path(spark, "topic")
    messages = read_topic_stream(spark, source, batch_limit)
    folder = f"{output}/messages"
    writers = {
        "folder": append_to_folder(messages, folder),
        "console": append_to_console(messages),
    }
    run_streaming_queries(spark, {sink: writers[sink]}, output, follow)
    return read_or_empty(spark, folder, messages.schema)


def stream_topic_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batch_limit: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Parse a topic's messages as order lines into ``orders``, routing invalid messages to ``quarantine``."""
    output = output or new_scratch_path(spark, "topic-orders")
    messages = read_topic_stream(spark, source, batch_limit)
    line = make_valid_utf8(col("msg_value").cast("string"))
    record = parse_order_record(line)
    orders = (
        messages.filter(is_order_line(line))
        .withColumns(record)
        .select(*_MESSAGE_ID_COLUMNS, *record)
    )
    invalid_messages = messages.withColumn(
        "reason", parse_order_fields(line)["reason"]
    ).filter(col("reason").isNotNull())
    outputs = {"orders": orders, "quarantine": invalid_messages}
    run_streaming_queries(
        spark,
        {
            name: append_to_folder(df, f"{output}/{name}")
            for name, df in outputs.items()
        },
        output,
        follow,
    )
    return read_or_empty(spark, f"{output}/orders", orders.schema)


def stream_taxed_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    batch_limit: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Append incoming orders with an amount above 50 to ``orders``, applying the same tax rule as the batch jobs."""
    output = output or new_scratch_path(spark, "taxed-stream")
    taxed_orders = apply_tax(
        read_table_stream(
            spark,
            data_dir,
            "shop_orders",
            batch_limit,
            ["order_id", "customer_id", "amount"],
        )
    )
    run_streaming_queries(
        spark,
        {"orders": append_to_folder(taxed_orders, f"{output}/orders")},
        output,
        follow,
    )
    return read_or_empty(spark, f"{output}/orders", taxed_orders.schema)


def stream_word_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    text_files: bool = False,
    batch_limit: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain running counts of normalised words in the ``counts`` table as lines arrive.

    The source is a data directory with a ``text_lines`` table or, with ``text_files``, a directory of text files.
    """
    output = output or new_scratch_path(spark, "word-stream")
    if text_files:
        lines = read_text_stream(spark, source, batch_limit)
    else:
        lines = read_table_stream(spark, source, "text_lines", batch_limit, ["line"])
    table = word_counts_table(output)
    run_streaming_queries(
        spark,
        {"counts": table.writer(count_words(explode_words(lines, "line")))},
        output,
        follow,
    )
    return table.read(spark)


def stream_customer_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    batch_limit: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain each customer's order count and total amount in the ``totals`` table as orders arrive."""
    output = output or new_scratch_path(spark, "customer-stream")
    orders = read_table_stream(
        spark, data_dir, "shop_orders", batch_limit, ["customer_id", "amount"]
    )
    totals = orders.groupBy("customer_id").agg(
        count("*").alias("n_orders"), F.sum("amount").alias("total_amount")
    )
    table = customer_totals_table(output)
    run_streaming_queries(spark, {"totals": table.writer(totals)}, output, follow)
    return table.read(spark)


def stream_revenue_by_country(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    batch_limit: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain revenue per country, sorted descending, in the ``revenue`` table as orders arrive.

    Customers are bucketed once at startup to avoid shuffling them in every micro-batch.
    """
    output = output or new_scratch_path(spark, "revenue-stream")
    orders = read_table_stream(
        spark, data_dir, "shop_orders", batch_limit, ["customer_id", "amount"]
    )
    table = revenue_table(output)
    listings = customer_listings(spark, data_dir)
    no_hot_keys = HotKeys(["customer_id"], None)
    with temporary_buckets(
        listings, "customer_id", get_shuffle_partitions(spark), no_hot_keys
    ) as bucketed_table:
        compute_revenue = partial(
            revenue_by_country, listings=spark.table(bucketed_table)
        )
        run_streaming_queries(
            spark, {"revenue": table.writer(orders, compute_revenue)}, output, follow
        )
    return table.read(spark)


def word_counts_table(output: str) -> UpsertTable:
    """Return the output table of `stream_word_counts`, which can be read while the job runs."""
    return UpsertTable(f"{output}/counts", "word string, n bigint", "word")


def customer_totals_table(output: str) -> UpsertTable:
    """Return the output table of `stream_customer_totals`, which can be read while the job runs."""
    return UpsertTable(
        f"{output}/totals",
        "customer_id bigint, n_orders bigint, total_amount double",
        "customer_id",
    )


def revenue_table(output: str) -> RunningTotals:
    """Return the output table of `stream_revenue_by_country`, which can be read while the job runs."""
    return RunningTotals(f"{output}/revenue", "country string, total_amount double")


ALL_MESSAGES_SQL = "SELECT topic, msg_partition, msg_offset, msg_time, msg_key, msg_value FROM order_topic"

TOPIC_ORDERS_SQL = f"""
SELECT topic, msg_partition, msg_offset, order_id, customer_id, amount
FROM ({ORDER_FIELDS_SQL.format(lines="SELECT *, decode(msg_value) AS line FROM order_topic")})
WHERE amount IS NOT NULL
"""

RUNNING_CUSTOMER_TOTALS_SQL = """
SELECT customer_id, count(*) AS n_orders, sum(amount) AS total_amount FROM shop_orders GROUP BY customer_id
"""
