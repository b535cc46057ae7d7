"""Tests for the side effects of revenue jobs, including output files and reports."""

from pyspark import TaskContext

from tallymill.jobs import revenue
from tallymill.session import SHUFFLE_PARTITIONS
from tallymill.sources.tables import read_table
from tests.support import assert_matches_sql


def test_partition_settings_are_scoped_to_run_and_do_not_change_result(
    spark, shop_dir, tmp_path, report
):
    revenue.taxed_revenue_by_country(
        spark,
        shop_dir,
        str(tmp_path),
        partitions=3,
        split_size="64kb",
        target_size="1kb",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)),
        shop_dir,
        revenue.TAXED_REVENUE_BY_COUNTRY_SQL,
        ordered=True,
    )
    assert "The orders are read in 5 partitions" in report.text
    assert "|US " in report.text
    assert spark.conf.get(SHUFFLE_PARTITIONS) == "8"


def test_cached_base_feeds_both_outputs_and_is_unpersisted(
    spark, awkward_dir, tmp_path, report
):
    revenue.shared_base_two_outputs(spark, awkward_dir, str(tmp_path))
    extract_sql = """
        SELECT customer_id, order_id, dt, amount, amount * 1.1 AS amount_with_tax, country
        FROM shop_orders JOIN shop_customers USING (customer_id) WHERE amount > 50 AND country = 'US'
    """
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "extract")), awkward_dir, extract_sql
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "daily")),
        awkward_dir,
        revenue.DAILY_REVENUE_SQL,
    )
    assert "The base holds 14 rows" in report.text
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_task_retry_does_not_duplicate_counts_or_output(
    spark, shop_dir, tmp_path, monkeypatch
):
    failure_marker = tmp_path / "failed-once"

    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise RuntimeError("made-up task failure")

    orders_df = read_table(spark, shop_dir, "shop_orders")
    failing_df = orders_df.mapInArrow(fail_at_end_of_first_attempt, orders_df.schema)
    monkeypatch.setattr(revenue, "read_table", lambda *_: failing_df)
    counters_df = revenue.job_counters(spark, shop_dir, str(tmp_path / "out"))

    assert failure_marker.exists()
    assert_matches_sql(counters_df, shop_dir, revenue.JOB_COUNTERS_SQL)
    output_df = spark.read.parquet(str(tmp_path / "out")).select(
        "order_id", "customer_id", "amount", "amount_with_tax"
    )
    assert_matches_sql(output_df, shop_dir, revenue.TAXED_ORDERS_SQL)
