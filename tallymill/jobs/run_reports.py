"""Reports that run and profile a job: scan metrics per file format and task metrics per stage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallymill.jobs.revenue import taxed_revenue_by_country
from tallymill.plans.measured import (
    collect_task_metrics,
    measure_scan,
    compute_stage_quartiles,
)
from tallymill.reporting import log
from tallymill.session import run_concurrently
from tallymill.sources.columnar import write_and_reload
from tallymill.sources.records import table_from_list
from tallymill.sources.tables import read_table
from tallymill.workspace import new_scratch_path

# CSV options that preserve leading and trailing whitespace, quotes and line breaks within fields.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Each format's options and a description of how its reader handles pushed-down predicates.
_FORMATS = {
    "csv": (
        _LOSSLESS_CSV_OPTIONS,
        "reads every byte, and drops rows as it parses them",
    ),
    "parquet": ({}, "skips row groups and pages by their ranges"),
    "orc": ({}, "skips stripes and row groups by their ranges"),
}


def scan_pruning_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    first_day: date = date(2024, 3, 1),
    last_day: date = date(2024, 3, 31),
) -> DataFrame:
    """Write the orders as CSV, Parquet and ORC, aggregate a date range from each, and report the scan metrics.

    Writes ``csv``, ``parquet``, ``orc`` and ``report``.
    """
    output = output or new_scratch_path(spark, "formats")
    orders = read_table(spark, data_dir, "shop_orders")
    reloaded_dfs = run_concurrently(
        spark,
        lambda fmt: write_and_reload(
            orders, f"{output}/{fmt}", fmt, **_FORMATS[fmt][0]
        ),
        _FORMATS,
    )
    in_date_range = col("dt").between(
        *(lit(day.isoformat()).cast("date") for day in (first_day, last_day))
    )

    scan_metrics = []
    for (fmt, (_, pushdown_behavior)), df in zip(_FORMATS.items(), reloaded_dfs):
        scan = measure_scan(df.filter(in_date_range).agg(count("*"), F.sum("amount")))
        log.info(
            "%s: given %s, the reader %s",
            fmt,
            scan.pushed_conditions,
            pushdown_behavior,
        )
        log.info("%s: after reading, Spark applies %s", fmt, scan.all_conditions)
        scan_metrics.append(
            (fmt, *scan.result, scan.columns, scan.n_rows, scan.stored_bytes)
        )
    schema = """
        format string, n_matched bigint, total_amount double, columns_read array<string>, rows_scanned bigint,
        stored_bytes bigint
    """
    return write_and_reload(
        table_from_list(spark, scan_metrics, schema).coalesce(1), f"{output}/report"
    )


def stage_task_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the revenue report and return per-stage quartiles of task time, shuffle bytes and spill.

    A maximum far above the upper quartile indicates a straggler.
    """
    task_metrics = collect_task_metrics(
        spark,
        lambda: taxed_revenue_by_country(
            spark, data_dir, new_scratch_path(spark, "revenue")
        ),
    )
    return compute_stage_quartiles(task_metrics).orderBy("stage_id", "metric")


MARCH_TOTALS_PER_FORMAT_SQL = """
SELECT unnest(['csv', 'parquet', 'orc']) AS format, count(*) AS n_matched, sum(amount) AS total_amount,
       ['amount', 'dt'] AS columns_read
FROM shop_orders WHERE dt BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""
