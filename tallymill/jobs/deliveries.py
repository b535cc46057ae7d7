"""Load Parquet order deliveries that may have schema drift."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring_index
from pyspark.sql.types import StructType

from tallymill.operators.schemas import SchemaError, as_struct
from tallymill.session import run_concurrently
from tallymill.sources.columnar import (
    relative_file_path,
    write_and_reload,
    percent_decode,
)
from tallymill.sources.records import table_from_list
from tallymill.sources.tables import SCHEMAS, missing_columns
from tallymill.workspace import get_escaped_root, new_scratch_path

REQUIRED_COLUMNS = ("order_id", "customer_id", "amount")


def drifted_deliveries_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    needed: Sequence[str] = REQUIRED_COLUMNS,
    strict: bool = False,
) -> DataFrame:
    """Load the required columns from order deliveries, rejecting and reporting deliveries with missing columns.

    Each subdirectory is a delivery, rejected if any of its files lacks a column; the check reads only Parquet footers.
    Writes ``orders`` and ``report``. With ``strict``, any rejection raises SchemaError before output is written.
    """
    output = output or new_scratch_path(spark, "deliveries")
    schema = as_struct(SCHEMAS["shop_orders"])
    df = spark.read.schema(StructType([schema[name] for name in needed])).parquet(
        folder, recursiveFileLookup=True
    )
    missing_by_delivery = _find_missing_columns(spark, folder, df)
    rejected = sorted(name for name in missing_by_delivery if missing_by_delivery[name])
    if strict and rejected:
        raise SchemaError(
            "; ".join(
                f"delivery {name} has no column {', '.join(missing_by_delivery[name])}"
                for name in rejected
            )
        )

    orders = df.withColumn(
        "delivery",
        percent_decode(substring_index(relative_file_path(spark, folder), "/", 1)),
    )
    loaded_orders = write_and_reload(
        orders.filter(~col("delivery").isin(rejected)), f"{output}/orders"
    )
    amount = col("amount") if "amount" in needed else lit(None).cast("double")
    totals = loaded_orders.groupBy("delivery").agg(
        count("*").alias("n_loaded"), F.sum(amount).alias("total_amount")
    )

    validation_results = [
        (name, missing, not missing) for name, missing in missing_by_delivery.items()
    ]
    report = (
        table_from_list(
            spark,
            validation_results,
            "delivery string, missing_columns array<string>, accepted boolean",
        )
        .join(
            orders.groupBy("delivery").agg(count("*").alias("n_rows")),
            "delivery",
            "left",
        )
        .join(totals, "delivery", "left")
    )
    return write_and_reload(
        report.fillna(0, ["n_rows", "n_loaded"]), f"{output}/report"
    )


def _find_missing_columns(
    spark: SparkSession, folder: str, df: DataFrame
) -> dict[str, list[str]]:
    files, missing_by_delivery = df.inputFiles(), {}
    root_depth = len(_split_path_segments(get_escaped_root(spark, folder)))
    missing_per_file = run_concurrently(
        spark, lambda file: missing_columns(spark, file, df.columns), files
    )
    for file, missing in zip(files, missing_per_file):
        missing_by_delivery.setdefault(
            unquote(_split_path_segments(file)[root_depth]), set()
        ).update(missing)
    return {
        delivery: [name for name in df.columns if name in names]
        for delivery, names in missing_by_delivery.items()
    }


def _split_path_segments(uri: str) -> list[str]:
    return [segment for segment in uri.split("/") if segment]
