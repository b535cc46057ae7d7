"""Tests for strict, line-by-line parsing of order exports. The malformed lines are synthetic test data."""

from math import inf, nan

import pytest

from tallymill.jobs import order_files
from tallymill.jobs.order_files import MalformedLineError
from tallymill.session import settings, override_partition_conf
from tests.awkward import HIGHEST, ORDER_FILES, ORDER_HEADER, write_tables
from tests.support import LARGE_INPUT_CONF, assert_rows, write_files

MALFORMED_FILE_NAME = "broken #1%.csv"


@pytest.fixture
def folder(tmp_path):
    return write_files(tmp_path / "in", ORDER_FILES)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


def test_records_preserve_ids_as_strings(spark, folder, output, report):
    expected = [
        ("1", "7", 60.5),
        ("1", "7", 60.5),
        ("2", "007", 100.0),
        ('"3"', '"7"', 70.0),
        ("4", "", 80.0),
        ("5", "8", 0.5),
        ("6", str(HIGHEST), 51.0),
        ("7", str(HIGHEST - 1), 52.0),
        ("8", str(HIGHEST + 1), 53.0),
        ("9", "9", nan),
        ("10", "10", -inf),
        ("11", "7.0", 54.0),
    ]
    records_df = order_files.order_records_from_lines(spark, folder, str(output))
    assert records_df.dtypes == [
        ("order_id", "string"),
        ("customer_id", "string"),
        ("amount", "double"),
    ]
    assert_rows(spark.read.parquet(str(output / "orders")), expected)
    assert "customer_id: string" in report.text


def test_failed_file_is_excluded_from_totals_and_reported(
    spark, folder, output, report
):
    totals_df = order_files.customer_totals_from_lines(spark, folder, str(output))
    expected_first_rows = [
        ("", 80.0),
        ('"7"', 70.0),
        ("007", 100.0),
        ("10", -inf),
        ("7", 121.0),
        ("7.0", 54.0),
    ]
    assert_rows(totals_df.limit(6), expected_first_rows, ordered=True)
    assert_rows(
        spark.read.parquet(str(output / "failed_files")),
        [(MALFORMED_FILE_NAME, 3, "2,7", "short_line")],
    )
    assert MALFORMED_FILE_NAME in report.text


def test_malformed_line_in_last_split_fails_entire_file(spark, tmp_path, output):
    files = {
        "hot.csv": [ORDER_HEADER, *["1,7,1"] * 400, "2,7,x", "3,7"],
        "fine.csv": [ORDER_HEADER, *["1,8,1"] * 90],
    }
    with settings(spark, LARGE_INPUT_CONF), override_partition_conf(
        spark, split_size="300b"
    ):
        totals_df = order_files.customer_totals_from_lines(
            spark, write_files(tmp_path / "in", files), str(output)
        )
    assert_rows(totals_df, [("8", 90.0)])
    assert_rows(
        spark.read.parquet(str(output / "failed_files")),
        [("hot.csv", 402, "2,7,x", "bad_amount")],
    )


@pytest.mark.parametrize(
    "limits", [{}, LARGE_INPUT_CONF], ids=["broadcast", "shuffled"]
)
def test_failed_files_are_excluded_when_count_exceeds_filter_limit(
    spark, tmp_path, monkeypatch, limits
):
    monkeypatch.setattr(order_files, "_MANY_FAULTS", 2)
    files = {name: [ORDER_HEADER, *["1,7,1"] * 50, "2,7"] for name in "abc"} | {
        "d": [ORDER_HEADER, "1,8,1"]
    }
    with settings(spark, limits):
        assert_rows(
            order_files.customer_totals_from_lines(spark, write_files(tmp_path, files)),
            [("8", 1.0)],
        )


def test_files_with_same_basename_are_validated_independently(spark, tmp_path, output):
    files = {
        "day=1/orders.csv": [ORDER_HEADER, "1,7,5"],
        "day=2/orders.csv": [ORDER_HEADER, "2,7,6", "3,7"],
        "file_name=__HIVE_DEFAULT_PARTITION__/part-0": [ORDER_HEADER, "4,8,1"],
    }
    totals_df = order_files.customer_totals_from_lines(
        spark, write_files(tmp_path / "in", files), str(output)
    )
    assert_rows(totals_df, [("7", 5.0), ("8", 1.0)])
    assert_rows(
        spark.read.parquet(str(output / "failed_files")),
        [("day=2/orders.csv", 3, "3,7", "short_line")],
    )


def test_header_is_detected_per_file(spark, tmp_path):
    files = {
        "a": ["1,7,5", "1,7,5", "2,7,6"],
        "b": ["id,who,paid", "1,7,5"],
        "c": [ORDER_HEADER, "id,who,paid"],
    }
    assert_rows(
        order_files.customer_totals_from_lines(spark, write_files(tmp_path, files)),
        [("7", 11.0)],
    )


@pytest.mark.parametrize(
    "job",
    [order_files.customer_totals_from_lines, order_files.order_records_from_lines],
)
def test_strict_mode_raises_without_writing_output(spark, folder, output, job):
    with pytest.raises(
        MalformedLineError, match=f"{MALFORMED_FILE_NAME}, line 3: short_line in '2,7'"
    ):
        job(spark, folder, str(output), strict=True)
    assert not output.exists()


def test_strict_mode_accepts_valid_files(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": [ORDER_HEADER, "4,5,1.5,zzz"]})
    assert_rows(
        order_files.customer_totals_from_lines(spark, input_dir, strict=True),
        [("5", 1.5)],
    )


def test_revenue_job_quarantines_only_malformed_lines(spark, folder, output, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        shop_customers=[(7, "US"), (7, None), (HIGHEST, "DE"), (8, "FR")],
    )
    for _ in range(2):
        order_files.csv_orders_to_country_revenue(
            spark, folder, str(output), data_dir=data_dir
        )

    customer_7_revenue = (60.5 + 60.5 + 100 + 99) * 1.1
    assert_rows(
        spark.read.parquet(str(output / "report")),
        [("US", 4, customer_7_revenue), (None, 4, customer_7_revenue), ("DE", 1, 56.1)],
    )
    quarantined_df = spark.read.parquet(str(output / "quarantine")).select(
        "file_name", "line_no", "line"
    )
    malformed_line_numbers = [3, 4, 5, 6, 7, 8, 9, 10, 11, 13]
    assert_rows(
        quarantined_df,
        [
            (
                MALFORMED_FILE_NAME,
                line_no,
                ORDER_FILES[MALFORMED_FILE_NAME][line_no - 1],
            )
            for line_no in malformed_line_numbers
        ],
    )


def test_every_archived_line_is_header_loaded_or_quarantined(spark, shop_dir, output):
    for _ in range(2):
        order_files.order_line_quarantine(spark, shop_dir, str(output))
    file_stats = order_files.order_file_validation(spark, shop_dir).collect()
    n_loaded, n_quarantined = (
        spark.read.parquet(str(output / name)).count()
        for name in ("orders", "quarantine")
    )

    assert (n_loaded, n_quarantined) == (
        sum(row.n_good for row in file_stats),
        sum(row.n_bad for row in file_stats),
    )
    n_lines = spark.read.parquet(f"{shop_dir}/order_csv_lines.parquet").count()
    assert (
        n_loaded + n_quarantined + sum(row.n_headers for row in file_stats) == n_lines
    )


def test_archived_file_uses_lowest_numbered_line_as_header(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        order_csv_lines=[("f", 30, "x"), ("f", 12, "head"), ("f", 20, "1,2,3")],
    )
    assert_rows(
        order_files.order_file_validation(spark, data_dir),
        [("f", "head", 1, 1, 1, 30, False)],
    )
