"""Tests for parsing CSV exports. All names and malformed lines are synthetic."""

from datetime import date
from math import inf, nan

import pytest
from py4j.protocol import Py4JJavaError

from tallymill.jobs import csv_exports
from tallymill.operators.schemas import SchemaError
from tallymill.sources.csv_files import read_csv_with_header, read_csv_with_schema
from tallymill.sources.records import table_from_list
from tests.awkward import HIGHEST, ORDER_FILES, ORDER_HEADER, PAYMENT_FILES, STAFF_FILES
from tests.support import assert_rows, write_files


def test_type_inference_is_opt_in(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": [ORDER_HEADER, "1,101,50.5"]})
    assert [dtype for _, dtype in read_csv_with_header(spark, input_dir).dtypes] == [
        "string"
    ] * 3
    inferred_df = read_csv_with_header(spark, input_dir, infer_types=True)
    assert inferred_df.dtypes == [
        ("orderId", "int"),
        ("customerId", "int"),
        ("amount", "double"),
    ]


def test_customer_totals_preserve_id_precision(spark, tmp_path, report):
    totals_df = csv_exports.customer_totals_from_csv(
        spark, write_files(tmp_path / "in", ORDER_FILES), f"{tmp_path}/out"
    )
    # Only spaces and tabs are trimmed, so the ID ending in a control character (amount 100) parses as null.
    expected = [
        (None, 100.0 + 80 + 53 + 54),
        (7, 60.5 + 60.5 + 70 + 99 + 75),
        (8, 65.5),
        (9, nan),
        (10, -inf),
        (11, None),
        (HIGHEST - 1, 52.0),
        (HIGHEST, 51.0),
    ]
    assert_rows(totals_df, expected, ordered=True)
    assert "customerId: double" in report.text


def test_missing_column_fails_before_writing_output(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.csv": ["customerId,amount", "7,1.5"]})
    with pytest.raises(SchemaError, match="no column orderId"):
        csv_exports.customer_totals_from_csv(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rejects_files_with_mismatched_column_order(spark, tmp_path):
    files = {
        "a.csv": [ORDER_HEADER, "1,7,2"],
        "b.csv": ["orderId,amount,customerId", "1,2,7"],
    }
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        csv_exports.customer_totals_from_csv(
            spark, write_files(tmp_path, files)
        ).collect()


def test_reconciliation_reports_mismatches_for_quoted_fields(spark, tmp_path):
    expected = [
        (None, 70.0 + 80 + 53 + 54 + 8, 80.0 + 53 + 54, False),
        (7, 320.0, 320.0 + 70 + 75, False),
        (8, 0.5, 65.5, False),
        (9, nan, nan, False),
        (10, -inf, -inf, False),
        (HIGHEST - 1, 52.0, 52.0, True),
        (HIGHEST, 51.0, 51.0, True),
    ]
    assert_rows(
        csv_exports.customer_totals_reconciled(
            spark, write_files(tmp_path, ORDER_FILES)
        ),
        expected,
    )


def test_both_parsers_skip_only_exact_matches_of_first_line_when_header_is_missing(
    spark, tmp_path
):
    files = {
        "a": ["1,7,5", "1,7,5", "1,7,5,extra", '1,"8",0'],
        "b": [ORDER_HEADER, "1,7,5"],
    }
    expected = [(7, 10.0, 10.0, True), (8, None, 0.0, False), (None, 0.0, None, False)]
    assert_rows(
        csv_exports.customer_totals_reconciled(spark, write_files(tmp_path, files)),
        expected,
    )


def test_csv_to_parquet_preserves_strings_and_overwrites_output(spark, tmp_path):
    expected = [
        ("Tech", "Ana", "90000"),
        ("Tech", "Bo, Jr.", " 1e3 "),
        ("Returns, Repairs", 'Cy "C" Dø', "40000.5"),
        ("Tech ", "Di", "tbd"),
        (None, "Ed", None),
        (None, "Fay", None),
        ("Sales", "Gus\\", "NaN"),
        ("Tech", "Hal", "3000000000"),
        ("tech", "Ivy", "-5"),
    ]
    input_dir = write_files(tmp_path / "in", STAFF_FILES)
    for _ in range(2):
        assert_rows(
            csv_exports.csv_to_parquet_overwrite(
                spark, input_dir, str(tmp_path / "out")
            ),
            expected,
        )


def test_salary_summary(spark, tmp_path):
    empty_stats = (0, None, None, None, None)
    expected = [
        ("Tech", 3, 3, 3_000_091_000.0, 3_000_091_000 / 3, 1000.0, 3e9),
        ("Returns, Repairs", 1, 1, 40000.5, 40000.5, 40000.5, 40000.5),
        ("tech", 1, 1, -5.0, -5.0, -5.0, -5.0),
        ("Tech ", 1, *empty_stats),
        ("Sales", 1, *empty_stats),
        (None, 2, *empty_stats),
    ]
    assert_rows(
        csv_exports.dept_salary_summary(spark, write_files(tmp_path, STAFF_FILES)),
        expected,
    )


def test_malformed_field_does_not_affect_other_fields(spark, tmp_path):
    expected = [
        (2**53 + 1, 1.5, "NA"),
        (2**53 + 1, 1.5, "NA"),
        (2, 20.0, " us"),
        (None, None, "Vrélou, Isle of"),
        (None, nan, "DE"),
        (None, -inf, None),
        (6, None, None),
        (None, None, "FR"),
        (None, None, None),
    ]
    assert_rows(
        csv_exports.csv_declared_schema_load(
            spark, write_files(tmp_path, PAYMENT_FILES)
        ),
        expected,
    )


def test_reads_csv_with_custom_schema(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": ["n,day,ok", "127,2024-03-05,true", "128,soon,perhaps"]}
    )
    df = read_csv_with_schema(
        spark, input_dir, "n tinyint, day date, ok boolean", header=True
    )
    assert_rows(df, [(127, date(2024, 3, 5), True), (None, None, None)])


def test_infers_types_for_files_with_different_column_counts(spark):
    lines = [
        ("a", 1, "x"),
        ("a", 2, "1,extra"),
        ("b", 1, '"p,q",,r'),
        ("b", 2, "1.5,text"),
        ("b", 3, '"p,q",,r'),
    ]
    types_df = csv_exports.infer_file_types(
        table_from_list(spark, lines, "file_name string, line_no int, line string")
    )
    expected = [
        ("a", 1, "x", "int"),
        ("b", 1, "p,q", "double"),
        ("b", 2, None, "string"),
        ("b", 3, "r", "string"),
    ]
    assert_rows(types_df, expected)
