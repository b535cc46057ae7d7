"""Tests for query plan properties that matter at scale: shuffle counts, predicate pushdown and column pruning."""

import pytest

from tallymill.jobs import (
    custom_rules,
    customers,
    key_profiles,
    orders,
    products,
    revenue,
    reviews,
    store_sales,
    words,
)
from tallymill.plans.summary import get_plan_text, summarize_plan
from tallymill.session import settings
from tallymill.sources.tables import read_table

EXPECTED_SHUFFLE_COUNTS = {
    custom_rules.custom_fold_unit_price: 1,
    custom_rules.product_pack_sizes: 1,
    customers.customer_activity_union: 0,
    customers.customer_order_gaps: 2,
    customers.ordered_and_reviewed_pairs: 1,
    customers.top_customers: 1,
    key_profiles.join_key_cardinality_estimate: 2,
    key_profiles.shuffle_size_forecast: 2,
    orders.distinct_orders: 1,
    orders.earliest_order: 0,
    orders.payment_due_dates: 0,
    products.product_category_left_join: 0,
    products.product_scorecard: 3,
    reviews.composite_key_join: 2,
    reviews.review_order_join: 2,
    store_sales.inline_lookup_join: 0,
    store_sales.us_sales_by_category: 1,
    words.normalized_words: 0,
    words.top_words: 1,
}


@pytest.fixture(autouse=True)
def no_automatic_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.mark.parametrize("job", EXPECTED_SHUFFLE_COUNTS)
def test_number_of_shuffles(spark, shop_dir, job):
    plan = summarize_plan(job(spark, shop_dir))
    assert plan.shuffles == EXPECTED_SHUFFLE_COUNTS[job]
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(plan.joins)


def test_filter_and_projection_are_pushed_down_through_join(spark, shop_dir):
    plan = summarize_plan(reviews.well_rated_reviews_with_category(spark, shop_dir))
    assert "GreaterThanOrEqual(star_rating,4.0)" in plan.pushed_filters[0]
    assert plan.read_columns == [
        "product_id:bigint,product_title:string,star_rating:double",
        "product_id:bigint,category_id:bigint",
    ]


def test_key_skew_report_scans_only_key_columns(spark, shop_dir):
    plan = summarize_plan(key_profiles.key_skew_report(spark, shop_dir))
    assert plan.read_columns == [
        "customer_id:bigint",
        "product_id:bigint",
        "customer_id:bigint,product_id:bigint",
    ]


def test_region_filter_is_pushed_down_to_scan(spark, shop_dir):
    plan = summarize_plan(
        store_sales.us_sales_by_category(spark, shop_dir, region="EU")
    )
    assert "EqualTo(region,EU)" in plan.pushed_filters[0]


def test_revenue_is_preaggregated_by_customer_before_shuffle(spark, shop_dir):
    orders_df = read_table(spark, shop_dir, "shop_orders")
    totals_df = revenue.revenue_by_country(
        orders_df, revenue.customer_listings(spark, shop_dir)
    )
    plan = summarize_plan(totals_df)
    plan_lines = get_plan_text(totals_df, "simple").splitlines()
    assert plan.read_columns[0] == "customer_id:bigint,amount:double"
    assert "GreaterThan(amount,50.0)" in plan.pushed_filters[0]
    assert all(
        "HashAggregate" in child
        for node, child in zip(plan_lines, plan_lines[1:])
        if "Exchange" in node
    )


def test_plan_summary_is_unchanged_after_execution(spark, shop_dir):
    scorecard_df = products.product_scorecard(spark, shop_dir)
    initial_summary = summarize_plan(scorecard_df)
    scorecard_df.collect()
    assert summarize_plan(scorecard_df) == initial_summary
