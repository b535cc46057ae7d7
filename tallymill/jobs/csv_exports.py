"""Jobs that process CSV exports of orders, employees and payments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    btrim,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    posexplode,
    when,
)

from tallymill.functions.fields import csv_field_count, parse_csv_fields
from tallymill.functions.numbers import (
    decimal_number,
    is_finite,
    infer_narrowest_type,
    whole_number,
)
from tallymill.functions.orders import parse_order_fields
from tallymill.functions.text import PADDING, has_content
from tallymill.jobs.order_files import customer_totals
from tallymill.operators.headers import Headers
from tallymill.operators.schemas import require_columns
from tallymill.operators.sets import union_by_name
from tallymill.reporting import show_schema
from tallymill.sources.columnar import publish, write_and_reload
from tallymill.sources.csv_files import (
    read_csv_fields,
    read_csv_with_header,
    read_csv_with_schema,
)
from tallymill.sources.tables import read_table
from tallymill.sources.text_files import read_lines
from tallymill.workspace import new_scratch_path

PAYMENT_SCHEMA = "id bigint, amount double, country string"

# Tolerance for comparing two totals, relative to the larger magnitude.
MATCH_TOLERANCE = 1e-9

_BLANKS = " \t"


def customer_totals_from_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the inferred schema of order CSV files and sum their amounts per numeric customer id.

    Totals are computed from the raw strings rather than the inferred types: a single padded id makes
    Spark infer a double, which loses precision for large ids. Non-numeric values are treated as null.
    """
    orders = read_csv_with_header(spark, folder)
    require_columns(orders, ["orderId", "customerId", "amount"], folder)
    show_schema(
        "Inferred schema of the orders",
        read_csv_with_header(spark, folder, infer_types=True),
    )
    records = orders.select(
        whole_number(col("customerId"), padding=_BLANKS).alias("customer_id"),
        decimal_number(col("amount"), padding=_BLANKS).alias("amount"),
    )
    return publish(customer_totals(records), output, ["customer_id"])


def customer_totals_reconciled(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reconcile customer totals from order files parsed as plain lines and as CSV, flagging mismatches.

    Quoted fields cause mismatches because only the CSV parser strips quotes.
    """
    lines = read_lines(spark, folder)
    headers = Headers.of(lines)
    data_lines = headers.attach(lines.drop("place")).filter(
        col("line") != col("header")
    )
    fields = parse_order_fields(col("line"))
    line_orders = data_lines.select(
        whole_number(fields["customer_id"]).alias("customer_id"),
        fields["amount"].alias("lines_total"),
    )
    csv_orders = _extract_csv_orders(
        headers.attach(read_csv_fields(spark, folder, 3)), data_lines
    )

    by_customer = line_orders.unionByName(csv_orders, allowMissingColumns=True).groupBy(
        "customer_id"
    )
    totals = by_customer.agg(
        F.sum("lines_total").alias("lines_total"), F.sum("csv_total").alias("csv_total")
    )
    non_null_totals = totals.filter(coalesce("lines_total", "csv_total").isNotNull())
    return publish(
        non_null_totals.withColumn(
            "agree", _is_close(col("lines_total"), col("csv_total"))
        ),
        output,
    )


def csv_to_parquet_overwrite(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert CSV files with a header to Parquet, with all columns as strings, and return the reloaded data."""
    return write_and_reload(
        read_csv_with_header(spark, folder),
        output or new_scratch_path(spark, "converted"),
    )


def csv_declared_schema_load(
    spark: SparkSession, folder: str, *, schema: str = PAYMENT_SCHEMA
) -> DataFrame:
    """Load headerless CSV files, such as payments, replacing values that do not match the schema with null."""
    return read_csv_with_schema(spark, folder, schema)


def dept_salary_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute headcount and total, mean, minimum and maximum salary per department from employee CSV files."""
    employees = read_csv_with_header(spark, folder)
    require_columns(employees, ["dept", "salary"], folder)
    salary = decimal_number(col("salary"), padding=" ")
    salaries = employees.select("dept", when(is_finite(salary), salary).alias("salary"))
    return salaries.groupBy("dept").agg(
        count("*").alias("n_employees"),
        count("salary").alias("n_salaries"),
        F.sum("salary").alias("total_salary"),
        avg("salary").alias("mean_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each archived CSV file to find the files that widen their folder's schema."""
    tables = {"orders": "order_csv_lines", "employees": "employee_csv_lines"}
    return union_by_name(
        infer_file_types(read_table(spark, data_dir, table)).select(
            lit(folder).alias("folder"), "*"
        )
        for folder, table in tables.items()
    )


def infer_file_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each header column of each file.

    All files are handled in a single aggregation, whereas Spark's schema inference would need one job per file.
    """
    headers = Headers.of(lines)
    max_fields = headers.most_commas() + 1
    is_data = has_content(col("line")) & (col("line") != col("header"))
    parsed = headers.attach(lines).withColumn(
        "values", when(is_data, parse_csv_fields(col("line"), max_fields))
    )
    cells = parsed.select(
        "file_name", "header", posexplode(array("values.*")).alias("index", "value")
    )
    by_column = cells.withColumn("value", btrim("value", lit(_BLANKS))).groupBy(
        "file_name", "header", "index"
    )
    column_types = by_column.agg(infer_narrowest_type(col("value")).alias("type"))

    header_columns = column_types.filter(col("index") < csv_field_count(col("header")))
    return header_columns.withColumn(
        "names", parse_csv_fields(col("header"), max_fields)
    ).select(
        "file_name",
        (col("index") + 1).alias("column_no"),
        get(array("names.*"), "index").alias("column_name"),
        coalesce("type", lit("string")).alias("inferred_type"),
    )


def _extract_csv_orders(records: DataFrame, data_lines: DataFrame) -> DataFrame:
    """Extract ``customer_id`` and the amount, as ``csv_total``, from each CSV record.

    A header has no numeric amount, so repeated headers do not affect totals. If a file starts with an order
    instead, duplicates of that line can only be identified by their raw text, so the file is parsed from its lines.
    """

    def parse_amount(fields: Column) -> Column:
        return decimal_number(fields["_3"], padding=PADDING)

    header_is_order = parse_amount(parse_csv_fields(col("header"), 3)).isNotNull()
    parsed_lines = data_lines.filter(header_is_order).select(
        parse_csv_fields(col("line"), 3).alias("fields")
    )
    orders = union_by_name(
        [records.filter(~header_is_order).select("fields"), parsed_lines]
    )
    customer_id = whole_number(col("fields._2"), padding=PADDING)
    return orders.select(
        customer_id.alias("customer_id"), parse_amount(col("fields")).alias("csv_total")
    )


def _is_close(left: Column, right: Column) -> Column:
    within_tolerance = F.abs(left - right) <= MATCH_TOLERANCE * greatest(
        F.abs(left), F.abs(right)
    )
    return coalesce(is_finite(left) & is_finite(right) & within_tolerance, lit(False))


# Split a CSV line into a list of unquoted fields, with null for empty fields.
CSV_FIELDS_SQL = """
list_transform(
    regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: nullif(
        CASE WHEN regexp_full_match(field, '"(?:[^"]|"")*"') THEN replace(field[2:-2], '""', '"')
             ELSE field END,
        ''
    )
)
"""

INFERRED_CSV_TYPES_SQL = rf"""
WITH files AS (
    SELECT 'orders' AS folder, * FROM order_csv_lines
    UNION ALL SELECT 'employees', * FROM employee_csv_lines
), headed AS (
    SELECT *, arg_min(line, line_no) OVER (PARTITION BY folder, file_name) AS header FROM files
), split AS (
    SELECT *, {CSV_FIELDS_SQL.format(line="header")} AS names, {CSV_FIELDS_SQL.format(line="line")} AS fields
    FROM headed
), cells AS (
    SELECT folder, file_name, column_no::INT AS column_no, names[column_no] AS column_name,
           CASE WHEN line <> header AND regexp_matches(line, '[^\x00-\x20]')
                THEN nullif(trim(fields[column_no], ' ' || chr(9)), '') END AS value
    FROM (SELECT *, generate_subscripts(names, 1) AS column_no FROM split)
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(value, '[+-]?\d+') THEN value END AS whole FROM cells
)
SELECT folder, file_name, column_no, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count(TRY_CAST(whole AS INT)) = count(value) THEN 'int'
            WHEN count(TRY_CAST(whole AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)'))
            THEN 'double'
            ELSE 'string' END AS inferred_type
FROM typed GROUP BY folder, file_name, column_no, column_name
"""
