"""Tests for column expressions, using explicit cases and exhaustive checks against Python on short edge-case strings."""

import csv
import re
from datetime import date
from itertools import product
from math import inf, nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat_ws, timestamp_micros

from tallymill.functions.dates import typed_day, to_utc_date
from tallymill.functions.fields import csv_field_count, parse_csv_fields
from tallymill.functions.numbers import (
    decimal_number,
    infer_narrowest_type,
    whole_number,
)
from tallymill.functions.orders import counts_as_revenue, parse_order_fields
from tallymill.functions.text import (
    PADDING,
    PADDING,
    has_content,
    split_at_spaces,
    split_normalized,
)
from tallymill.session import settings
from tallymill.sources.records import table_from_list
from tests.support import assert_rows


def assert_column_function(spark, function, cases, input_type="string"):
    input_df = table_from_list(
        spark, [(value,) for value in cases], f"value {input_type}"
    ).repartition(4)
    assert_rows(input_df.select("value", function(col("value"))), cases.items())


def generate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def any_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_split_at_spaces(spark):
    cases = {
        "": [""],
        "   ": [],
        "  a b": ["", "a", "b"],
        "a  b ": ["a", "b"],
        "a\tb c": ["a\tb", "c"],
        None: None,
    }
    assert_column_function(spark, split_at_spaces, cases)


def test_split_at_spaces_against_python(spark):
    def reference_split(line):
        tokens = re.split(" +", line)
        while line and tokens and not tokens[-1]:
            tokens.pop()
        return tokens

    assert_column_function(
        spark,
        split_at_spaces,
        {line: reference_split(line) for line in generate_strings("a \t\xa0", 5)},
    )


def test_split_normalized(spark):
    cases = {
        "Été, DATA!": ["t", "data"],
        "A-b a\xa0b": ["ab", "ab"],
        "... 7up\n": ["7up"],
        "": [],
        None: None,
    }
    assert_column_function(spark, split_normalized, cases)


def test_split_normalized_against_python(spark):
    def reference_split(text):
        tokens = [
            re.sub("[^a-z0-9]", "", token.lower())
            for token in re.split("[ \t\n\x0b\f\r]", text)
        ]
        return [token for token in tokens if token]

    texts = generate_strings("Z9éİḰ \x0b\x1c　", 3) + [
        f"a{chr(code_point)}b" for code_point in range(0x3100)
    ]
    assert_column_function(
        spark, split_normalized, {text: reference_split(text) for text in texts}
    )


def test_has_content(spark):
    assert_column_function(
        spark,
        has_content,
        {"": False, " \t\x00\x1f": False, "\xa0": True, "\x7f": True, " . ": True},
    )


def test_whole_number(spark, any_mode):
    cases = {
        "007": 7,
        "+7": 7,
        "-9223372036854775808": -(2**63),
        "9007199254740993": 2**53 + 1,
    }
    invalid_inputs = [
        "9223372036854775808",
        "7.0",
        "1e2",
        " 7",
        "7\n",
        "",
        "-",
        "٧",
        None,
    ]
    assert_column_function(spark, whole_number, cases | dict.fromkeys(invalid_inputs))


def test_number_parsers_accept_only_specified_padding(spark, any_mode):
    invalid_cases = dict.fromkeys(["7 7", "- 7", "\xa07", "7\x7f", " "])
    assert_column_function(
        spark,
        lambda text: whole_number(text, padding=PADDING),
        {f"{PADDING}-7{PADDING}": -7} | invalid_cases,
    )
    decimal_cases = {f"{PADDING}7.5{PADDING}": 7.5, "\x00-Infinity\x1f": float("-inf")}
    assert_column_function(
        spark,
        lambda text: decimal_number(text, padding=PADDING),
        decimal_cases | invalid_cases,
    )
    assert_column_function(
        spark, lambda text: decimal_number(text, padding=" "), {" 7 ": 7.0, "\t7": None}
    )


def test_decimal_number(spark, any_mode):
    cases = {
        "1": 1.0,
        "-.5": -0.5,
        "+2.": 2.0,
        "1E-2": 0.01,
        "1e999": inf,
        "NaN": nan,
        "-Infinity": -inf,
    }
    invalid_inputs = [
        "1.5d",
        "1f",
        "0x1p3",
        "inf",
        "nan",
        "1,204.50",
        "1_0",
        ".",
        "e5",
        "1e",
        " 1",
        "",
        None,
    ]
    assert_column_function(spark, decimal_number, cases | dict.fromkeys(invalid_inputs))


def test_infer_narrowest_type(spark):
    values_by_type = {
        "int": ["-2147483648", "+2147483647", "", None],
        "bigint": ["1", "2147483648"],
        "double": ["1", "9223372036854775808"],
        "string": ["1", "1.5", "tbd"],
        None: ["", None],
    }
    rows = [
        (expected, value)
        for expected, values in values_by_type.items()
        for value in values
    ]
    grouped = table_from_list(spark, rows, "expected string, value string").groupBy(
        "expected"
    )
    assert_rows(
        grouped.agg(infer_narrowest_type(col("value"))),
        [(expected, expected) for expected in values_by_type],
    )


def test_typed_day(spark, any_mode):
    valid_inputs = [
        "2024-03-05",
        "2024-3-5",
        "\t2024-03-05\r\n",
        "2024-03-05 any\ntext",
        "2024-03-05T23:10:00-08:00",
    ]
    invalid_inputs = [
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "05/03/2024",
        "2024",
        "2024-03",
        "24-03-05",
        "2024-03-051",
    ]
    assert_column_function(
        spark,
        typed_day,
        dict.fromkeys(valid_inputs, date(2024, 3, 5))
        | dict.fromkeys([*invalid_inputs, "", None]),
    )


def test_to_utc_date(spark):
    micros_per_day = 86_400_000_000
    cases = {
        0: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        micros_per_day - 1: date(1970, 1, 1),
        micros_per_day: date(1970, 1, 2),
        None: None,
    }
    assert_column_function(
        spark, lambda micros: to_utc_date(timestamp_micros(micros)), cases, "bigint"
    )


def test_counts_as_revenue(spark):
    assert_column_function(
        spark,
        counts_as_revenue,
        {50.0: False, 50.01: True, nan: True, -inf: False, None: None},
        "double",
    )


def test_parse_order_fields_against_python(spark, any_mode):
    def reference_parse(line):
        fields = [field.strip(PADDING) for field in line.split(",")]
        if len(fields) < 3:
            return "short_line"
        try:
            return f"{fields[0]}|{fields[1]}|{round(float(fields[2]) * 1000)}"
        except ValueError:
            return "bad_amount"

    def parse_with_spark(line):
        fields = parse_order_fields(line)
        scaled_amount = F.round(fields["amount"] * 1000).cast("bigint")
        return coalesce(
            fields["reason"],
            concat_ws("|", fields["order_id"], fields["customer_id"], scaled_amount),
        )

    lines = generate_strings(',1.-" \x01', 5) + [
        f",,{padding}5{padding}" for padding in PADDING
    ]
    assert_column_function(
        spark,
        parse_with_spark,
        {line: reference_parse(line) for line in lines} | {None: "short_line"},
    )


def test_parse_csv_fields_against_python(spark):
    raw_fields = ["", "a", " a ", '""', '"a,b"', '"a""b"', 'a"b', "a\\"]
    lines = [
        ",".join(fields)
        for count in (2, 3, 4)
        for fields in product(raw_fields, repeat=count)
    ]
    records = {line: next(csv.reader([line])) for line in lines}
    expected_fields = {
        line: [field or None for field in [*fields, ""][:3]]
        for line, fields in records.items()
    }

    assert_column_function(
        spark,
        lambda line: array(
            *(parse_csv_fields(line, 3)[name] for name in ("_1", "_2", "_3"))
        ),
        expected_fields,
    )
    assert_column_function(
        spark, csv_field_count, {line: len(fields) for line, fields in records.items()}
    )
