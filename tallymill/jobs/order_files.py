"""Validate, load, quarantine and aggregate order exports using strict line-by-line parsing.

A file's first line is its header, and every line equal to it is skipped. The other lines are parsed by
`functions.orders.parse_order_fields`.
"""

import logging

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from tallymill.functions.numbers import whole_number
from tallymill.functions.orders import (
    is_order_line,
    parse_order_fields,
    parse_order_record,
)
from tallymill.jobs.orders import ORDER_RECORD_SCHEMA
from tallymill.jobs.revenue import customer_listings, revenue_by_country
from tallymill.operators.headers import Headers
from tallymill.operators.joins import lookup_join
from tallymill.reporting import log, show_schema
from tallymill.sources.columnar import publish, write_and_reload, write_and_reload_all
from tallymill.sources.records import table_from_records
from tallymill.sources.tables import read_table
from tallymill.sources.text_files import number_lines, read_lines, filter_lines
from tallymill.workspace import new_scratch_path

_MAX_LOGGED_ERRORS = 20
# Below this many failed files, exclude them with an IN filter on the name; otherwise use an anti join.
_MANY_FAULTS = 1000


class MalformedLineError(ValueError):
    """Raised in strict mode when a line cannot be parsed as an order."""


def parse_order_lines(lines: DataFrame, headers: Headers | None = None) -> DataFrame:
    """Add ``header``, ``is_header`` and the parsed order columns to lines read from a folder or a table.

    ``reason`` is set for malformed lines only, and ``amount`` for well-formed orders only. If ``headers``
    is not given, detecting them requires an extra scan of the lines.
    """
    lines_with_header = (headers or Headers.of(lines)).attach(lines)
    is_header = col("line") == col("header")
    fields = {
        name: when(~is_header, field)
        for name, field in parse_order_fields(col("line")).items()
    }
    return lines_with_header.withColumns({"is_header": is_header, **fields})


def parse_and_validate_order_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a folder's parsed lines and its malformed lines (``file_name``, ``line_no``, ``line``, ``reason``).

    A single scan selects all non-order lines. These include both the headers and the malformed lines, so
    neither needs a separate scan.
    """
    non_order_lines = filter_lines(lines, ~is_order_line(col("line")))
    headers = Headers.of(lines, non_order_lines)
    return parse_order_lines(lines, headers), _select_malformed_lines(
        parse_order_lines(number_lines(non_order_lines), headers)
    )


def extract_order_records(parsed: DataFrame) -> DataFrame:
    """Return the well-formed orders in the parsed lines as typed records."""
    return _to_order_records(parsed.filter(is_order_line(col("line"))))


def customer_totals(records: DataFrame) -> DataFrame:
    """Sum the order amounts per customer as ``total_amount``."""
    return records.groupBy("customer_id").agg(F.sum("amount").alias("total_amount"))


def order_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived order file passes strict validation, and its first malformed line number."""
    parsed = parse_order_lines(read_table(spark, data_dir, "order_csv_lines"))
    lines = parsed.select(
        "file_name", "header", "line_no", "is_header", _is_malformed().alias("is_bad")
    )
    counts = lines.groupBy("file_name", "header").agg(
        count_if("is_header").alias("n_headers"),
        count_if(~col("is_header") & ~col("is_bad")).alias("n_good"),
        count_if("is_bad").alias("n_bad"),
        F.min(when(col("is_bad"), col("line_no"))).alias("first_bad_line"),
    )
    return counts.withColumn("accepted", col("n_bad") == 0)


def order_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split archived order lines into typed records and malformed lines, and return the latter for repair.

    Writes ``orders`` and ``quarantine``.
    """
    output = output or new_scratch_path(spark, "order-lines")
    parsed = parse_order_lines(read_table(spark, data_dir, "order_csv_lines"))
    outputs = {
        "orders": extract_order_records(parsed),
        "quarantine": _select_malformed_lines(parsed),
    }
    return write_and_reload_all(spark, outputs, output)["quarantine"]


def order_records_from_lines(
    spark: SparkSession, folder: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Load order files as typed records, skipping any file that contains a malformed line.

    Writes ``orders`` and ``failed_files``. With ``strict``, such a file fails the job before anything is written.
    """
    records = _read_records_from_valid_files(spark, folder, output, strict)
    show_schema("Order records", records)
    return publish(records, output and f"{output}/orders")


def customer_totals_from_lines(
    spark: SparkSession, folder: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Sum order amounts per customer id (as a string), skipping any file that contains a malformed line.

    Writes ``totals`` and ``failed_files``. With ``strict``, such a file fails the job before anything is written.
    """
    totals = customer_totals(
        _read_records_from_valid_files(spark, folder, output, strict)
    )
    return publish(totals, output and f"{output}/totals", ["customer_id"])


def customer_totals_from_records(spark: SparkSession, records: RDD) -> DataFrame:
    """Sum amounts per customer from an RDD of parsed orders, sorted lexicographically by customer id."""
    return customer_totals(
        table_from_records(spark, records, ORDER_RECORD_SCHEMA)
    ).orderBy("customer_id")


def csv_orders_to_country_revenue(
    spark: SparkSession, folder: str, output: str | None = None, *, data_dir: str
) -> DataFrame:
    """Compute the taxed revenue per country from raw order files, quarantining only the malformed lines.

    Customers are read from ``data_dir``. Writes ``report`` and ``quarantine``.
    """
    output = output or new_scratch_path(spark, "country-revenue")
    parsed, malformed = parse_and_validate_order_files(read_lines(spark, folder))
    orders = parsed.select(
        whole_number(col("customer_id")).alias("customer_id"), "amount"
    )
    outputs = {
        "report": revenue_by_country(orders, customer_listings(spark, data_dir)),
        "quarantine": malformed,
    }
    return write_and_reload_all(spark, outputs, output)["report"]


def _read_records_from_valid_files(
    spark: SparkSession, folder: str, output: str | None, strict: bool
) -> DataFrame:
    parsed, malformed = parse_and_validate_order_files(read_lines(spark, folder))
    first_errors = malformed.groupBy("file_name").agg(
        F.min(struct("line_no", "line", "reason")).alias("fault")
    )
    failed_files = first_errors.select("file_name", "fault.*")
    errors = failed_files.orderBy("file_name").take(_MANY_FAULTS)
    if strict and errors:
        raise MalformedLineError(_format_line_error(errors[0]))

    if errors:
        log.warning(
            "Files are left out:\n%s",
            "\n".join(map(_format_line_error, errors[:_MAX_LOGGED_ERRORS])),
        )
    if output or len(errors) > _MAX_LOGGED_ERRORS:
        failed_files_path = (
            f"{output or new_scratch_path(spark, 'order-files')}/failed_files"
        )
        failed_files = write_and_reload(failed_files, failed_files_path)
        log.log(
            logging.WARNING if errors else logging.INFO,
            "%s lists all files that are left out",
            failed_files_path,
        )
    if len(errors) < _MANY_FAULTS:
        return _to_order_records(
            parsed.filter(~col("file_name").isin([error.file_name for error in errors]))
        )
    return _to_order_records(
        lookup_join(parsed, failed_files.select("file_name"), ["file_name"], "anti")
    )


def _format_line_error(fault: Row) -> str:
    return f"{fault.file_name}, line {fault.line_no}: {fault.reason} in {fault.line!r}"


def _to_order_records(sound: DataFrame) -> DataFrame:
    """Convert parsed lines to order records without revalidating. The input must contain no malformed lines."""
    orders = sound.filter(~col("is_header")).withColumns(
        parse_order_record(col("line"))
    )
    return table_from_records(sound.sparkSession, orders, ORDER_RECORD_SCHEMA)


def _select_malformed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(_is_malformed()).select(
        "file_name", "line_no", "line", "reason"
    )


def _is_malformed() -> Column:
    return col("reason").isNotNull()


# Adds the parsed order columns to any relation that has a column named line.
ORDER_FIELDS_SQL = r"""
SELECT * EXCLUDE (fields), fields[1] AS order_id, fields[2] AS customer_id,
       CASE WHEN regexp_full_match(fields[3], '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)')
            THEN TRY_CAST(fields[3] AS DOUBLE) END AS amount,
       CASE WHEN len(fields) < 3 THEN 'short_line' WHEN amount IS NULL THEN 'bad_amount' END AS reason
FROM (
    SELECT *, list_transform(
        string_split(line, ','), lambda field: regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
    ) AS fields
    FROM ({lines})
)
"""

PARSED_ORDER_LINES_SQL = ORDER_FIELDS_SQL.format(
    lines="SELECT *, arg_min(line, line_no) OVER (PARTITION BY file_name) AS header FROM order_csv_lines"
)

ORDER_FILE_VALIDATION_SQL = f"""
SELECT file_name, header,
       count(*) FILTER (line = header) AS n_headers,
       count(*) FILTER (line <> header AND reason IS NULL) AS n_good,
       count(reason) FILTER (line <> header) AS n_bad,
       min(line_no) FILTER (line <> header AND reason IS NOT NULL) AS first_bad_line,
       n_bad = 0 AS accepted
FROM ({PARSED_ORDER_LINES_SQL}) GROUP BY file_name, header
"""

MALFORMED_ORDER_LINES_SQL = f"""
SELECT file_name, line_no, line, reason
FROM ({PARSED_ORDER_LINES_SQL}) WHERE line <> header AND reason IS NOT NULL
"""
