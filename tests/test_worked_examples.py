"""Tests for the main jobs on inputs small enough to verify by hand."""

import pytest

from tallymill.jobs import csv_exports, order_files, product_joins, revenue, words
from tests.awkward import ORDER_HEADER, write_tables
from tests.support import assert_rows, write_files


@pytest.fixture
def text(tmp_path):
    return write_files(
        tmp_path, {"text.txt": ["hello spark spark java big data big spark"]}
    )


@pytest.fixture
def export(tmp_path):
    lines = [
        ORDER_HEADER,
        "1,101,50.5",
        "2,101,20.0",
        "3,102,75.0",
        "4,103,10.0",
        "5,102,5.0",
    ]
    return write_files(tmp_path, {"export.csv": lines})


def test_word_count(spark, text):
    assert_rows(
        words.word_count(spark, text),
        [("big", 2), ("data", 1), ("hello", 1), ("java", 1), ("spark", 3)],
    )


def test_words_by_frequency(spark, text):
    expected = [(1, ["data", "hello", "java"], 3), (2, ["big"], 1), (3, ["spark"], 1)]
    assert_rows(words.words_by_frequency(spark, text), expected)


def test_customer_totals_match_across_csv_readers(spark, export):
    expected = [(101, 70.5), (102, 80.0), (103, 10.0)]
    expected_with_string_ids = [
        (str(customer_id), total) for customer_id, total in expected
    ]
    orders_df = order_files.order_records_from_lines(spark, export)

    assert_rows(
        csv_exports.customer_totals_from_csv(spark, export), expected, ordered=True
    )
    assert_rows(
        order_files.customer_totals_from_lines(spark, export),
        expected_with_string_ids,
        ordered=True,
    )
    assert_rows(
        order_files.customer_totals_from_records(spark, orders_df.rdd),
        expected_with_string_ids,
        ordered=True,
    )
    assert_rows(
        csv_exports.customer_totals_reconciled(spark, export),
        [(*row, row[1], True) for row in expected],
    )


def test_taxed_revenue_by_country(spark, tmp_path):
    orders = [
        (101, 50.0),
        (102, 200.0),
        (101, 300.0),
        (103, 20.0),
        (104, 500.0),
        (102, 150.0),
        (105, 80.0),
        (101, 60.0),
    ]
    data_dir = write_tables(
        tmp_path,
        shop_orders=[
            (order_id, customer_id, None, None, amount)
            for order_id, (customer_id, amount) in enumerate(orders, 1)
        ],
        shop_customers=[
            (101, "US"),
            (102, "CA"),
            (103, "US"),
            (104, "UK"),
            (105, "IN"),
        ],
    )
    expected = [("UK", 550.0), ("US", 396.0), ("CA", 385.0), ("IN", 88.0)]
    assert_rows(
        revenue.taxed_revenue_by_country(spark, data_dir), expected, ordered=True
    )


@pytest.mark.parametrize(
    "job",
    [
        product_joins.order_product_join,
        product_joins.order_product_join_copartitioned,
        product_joins.order_product_join_bucketed,
    ],
)
def test_join_results_match_across_partitioning_strategies(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path,
        shop_orders=[
            (1, None, 101, 2),
            (2, None, 102, 1),
            (3, None, 101, 5),
            (4, None, 103, 3),
            (5, None, 104, 4),
        ],
        products=[
            (101, 10, 19.99),
            (102, 20, 5.49),
            (103, 10, 7.99),
            (104, 30, 49.99),
            (105, 40, 99.99),
        ],
    )
    expected = [
        (101, 1, 2, 10, 19.99),
        (102, 2, 1, 20, 5.49),
        (101, 3, 5, 10, 19.99),
        (103, 4, 3, 10, 7.99),
        (104, 5, 4, 30, 49.99),
    ]
    assert_rows(job(spark, data_dir).drop("partition_no"), expected)
