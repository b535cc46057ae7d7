"""Tests for key and product reports against hand-computed results, and for runtime metrics reports."""

from datetime import date

import pytest

from tallymill.jobs import customers, key_profiles, products, run_reports
from tallymill.plans.measured import collect_task_metrics, compute_stage_quartiles
from tests.awkward import write_tables
from tests.support import query_duckdb, assert_matches_sql, assert_rows, rows_of


@pytest.fixture(scope="module")
def five_orders(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("five"),
        shop_orders=[
            (1, 7, 1, 2, 1.0, date(2024, 1, 1)),
            (2, 7, 1, 3, 1.0, date(2024, 1, 11)),
            (3, 7, 1, None, 1.0, date(2024, 1, 14)),
            (4, 8, 404, 1, 1.0, date(2024, 2, 1)),
            (5, None, 2, -1, 1.0, date(2024, 3, 1)),
        ],
        shop_customers=[(7, "US"), (7, "DE"), (8, "US")],
        products=[(1, 1, 10.0), (2, 1, 4.0), (3, 1, None)],
        product_reviews=[
            (1, 1, 7, 1, "", 5.0),
            (2, 1, 7, 1, "", 2.0),
            (3, 1, 7, 1),
            (4, 3, 8, None, "", 1.0),
        ],
    )


def test_join_losses(spark, five_orders):
    expected = [("customer_id", 1, 0, 1, 3, 7), ("product_id", 0, 1, 4, 0, 4)]
    assert_rows(key_profiles.join_loss_audit(spark, five_orders), expected)


def test_key_skew(spark, five_orders):
    expected = [("customer_id", 1, 4, 2, 3, 1.5), ("product_id", 0, 5, 3, 3, 1.8)]
    expected += [("customer_id+product_id", 1, 4, 2, 3, 1.5)]
    assert_rows(key_profiles.key_skew_report(spark, five_orders), expected)


def test_scorecard(spark, five_orders):
    expected = [
        (1, 3, 5, 50.0, 3, 3.5),
        (2, 1, -1, -4.0, 0, None),
        (3, 0, 0, None, 1, 1.0),
    ]
    assert_rows(products.product_scorecard(spark, five_orders), expected)


def test_order_gaps(spark, five_orders):
    gaps = rows_of(customers.customer_order_gaps(spark, five_orders))
    assert_rows(
        [(customer_id, max_gap) for customer_id, *_, max_gap in gaps],
        [(7, 10), (8, None)],
    )


def test_pruned_scans_return_same_result_for_every_format(
    spark, data_dir, tmp_path, report
):
    scans_df = run_reports.scan_pruning_report(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        scans_df.drop("rows_scanned", "stored_bytes"),
        data_dir,
        run_reports.MARCH_TOTALS_PER_FORMAT_SQL,
    )
    [(n_orders,)] = rows_of(query_duckdb(data_dir, "SELECT count(*) FROM shop_orders"))
    for scan in scans_df.collect():
        assert scan.n_matched <= scan.rows_scanned <= n_orders
        assert scan.stored_bytes == sum(
            file.stat().st_size for file in tmp_path.glob(f"{scan.format}/part-*")
        )
    assert report.text.count("GreaterThanOrEqual(dt,2024-03-01)") == 3


def test_stage_quartiles_expose_straggler_task(spark):
    skewed_df = spark.range(0, 40, 1, 4).union(spark.range(0, 160, 1, 1))
    quartiles_df = compute_stage_quartiles(
        collect_task_metrics(spark, skewed_df.write.format("noop").mode("append").save)
    )
    assert_rows(
        quartiles_df.filter("metric = 'input_rows'").drop("stage_id", "metric"),
        [(5, 200, *[10.0] * 4, 160.0, 0.8)],
    )


def test_revenue_job_metrics_are_reported_per_stage(spark, shop_dir):
    stage_metrics = run_reports.stage_task_metrics_report(spark, shop_dir).collect()
    assert len({row.stage_id for row in stage_metrics}) >= 3
    for metric in (
        "run_time_ms",
        "input_rows",
        "shuffle_read_bytes",
        "shuffle_write_bytes",
    ):
        assert sum(row.total for row in stage_metrics if row.metric == metric) > 0
