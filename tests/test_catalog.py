"""Tests for catalog tables: bucketing, bucketed joins and aggregations, and statistics."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, regexp_extract

from tallymill.jobs import product_joins, table_checks
from tallymill.operators.buckets import (
    register_bucketed_table,
    get_bucket_sizes,
    bucketed_aggregate,
    bucketed_join,
    find_oversized_buckets,
    save_bucketed_table,
)
from tallymill.operators.skew import MIN_SLICE_ROWS
from tallymill.plans.summary import summarize_plan
from tallymill.session import settings, override_partition_conf
from tallymill.sources.catalog import describe_table, unregister_table, save_table
from tests.support import (
    LARGE_INPUT_CONF,
    query_duckdb,
    assert_matches_sql,
    assert_rows,
    largest_partition_fraction,
    rows_of,
)


@pytest.mark.parametrize("split_size", ["128MB", "1kb"])
def test_bucketed_tables_are_registered_and_join_without_shuffle_or_sort(
    spark, shop_dir, report, split_size
):
    with override_partition_conf(spark, split_size=split_size):
        plan = summarize_plan(
            product_joins.order_product_join_bucketed(spark, shop_dir)
        )
    assert plan.sorts == 0 and ("8 buckets are too few" in report.text) == (
        split_size == "1kb"
    )
    assert (plan.joins, plan.shuffles, plan.broadcasts, plan.bucketed_scans) == (
        ["SortMergeJoin"],
        0,
        0,
        2,
    )
    assert "== Physical Plan ==" in report.text
    for table in (product_joins.BUCKETED_ORDERS, product_joins.BUCKETED_PRODUCTS):
        metadata = describe_table(spark, table)
        assert metadata["num_buckets"] == 8
        assert metadata["bucket_columns"] == metadata["sort_columns"] == ["product_id"]


def test_overwrites_table_files_after_catalog_entry_is_dropped(
    spark, shop_dir, awkward_dir, tmp_path
):
    product_joins.order_product_join_bucketed(spark, shop_dir, str(tmp_path))
    spark.sql(f"DROP TABLE {product_joins.BUCKETED_ORDERS}")
    assert any((tmp_path / product_joins.BUCKETED_ORDERS).glob("part-*"))

    joined_df = product_joins.order_product_join_bucketed(
        spark, awkward_dir, str(tmp_path), buckets=3
    )
    assert_matches_sql(joined_df, awkward_dir, product_joins.ORDERS_WITH_PRODUCT_SQL)


def test_product_totals_avoid_shuffle_and_report_stored_bucket_number(spark, shop_dir):
    totals_df = product_joins.bucketed_product_totals(spark, shop_dir)
    assert summarize_plan(totals_df).shuffles == 0
    file_bucket_no = regexp_extract(input_file_name(), r"_(\d{5})\.c000", 1).cast("int")
    stored_df = spark.table(product_joins.BUCKETED_FULL_ORDERS)
    assert_matches_sql(stored_df, shop_dir, "SELECT * FROM shop_orders")
    assert_rows(
        totals_df.select("product_id", "bucket_no"),
        rows_of(stored_df.select("product_id", file_bucket_no).distinct()),
    )


@pytest.mark.parametrize(
    "limits", [{MIN_SLICE_ROWS: 20}, LARGE_INPUT_CONF], ids=["broadcast", "salted"]
)
def test_bucketed_join_splits_hot_key_without_shuffling_other_keys(
    spark, tmp_path, limits
):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1, id % 500) AS key", "xxhash64(id) AS v"
    )
    lookup_df = spark.range(600).selectExpr("if(id < 500, id, 2) AS key", "-id AS name")
    with settings(spark, limits), override_partition_conf(spark, split_size="64kb"):
        save_bucketed_table(facts_df, "hot_facts", str(tmp_path / "facts"), "key", 8)
        save_bucketed_table(lookup_df, "hot_lookup", str(tmp_path / "lookup"), "key", 8)
        joined_df = bucketed_join(spark, "hot_facts", "hot_lookup")
        plan = summarize_plan(joined_df)
        assert plan.bucketed_scans == 2 and (
            limits is LARGE_INPUT_CONF or plan.shuffles == plan.sorts == 0
        )
        assert largest_partition_fraction(joined_df) < 0.2
        assert_rows(joined_df, rows_of(facts_df.join(lookup_df, "key")))
        assert_rows(
            bucketed_aggregate(spark, "hot_facts", F.max("v")),
            rows_of(facts_df.groupBy("key").max("v")),
        )


def test_bucketed_join_supports_externally_written_tables(spark, tmp_path):
    spark.range(100, numPartitions=5).write.bucketBy(2, "id").saveAsTable(
        "foreign_buckets", path=str(tmp_path / "a")
    )
    save_bucketed_table(
        spark.range(50, 150), "own_buckets", str(tmp_path / "b"), "id", 2
    )
    joined_df = bucketed_join(spark, "foreign_buckets", "own_buckets")
    assert summarize_plan(joined_df).shuffles == 0
    assert_rows(joined_df, [(key,) for key in range(50, 100)])


def test_new_session_joins_stored_buckets_without_rewriting_files(
    spark, shop_dir, tmp_path, report
):
    def get_file_mtimes():
        return {(file, file.stat().st_mtime_ns) for file in tmp_path.rglob("*")}

    product_joins.store_product_buckets(spark, shop_dir, str(tmp_path), buckets=5)
    unregister_table(spark, product_joins.STORED_ORDERS)
    original_mtimes = get_file_mtimes()
    for _ in range(2):
        result_df = product_joins.stored_buckets_joins(
            spark.newSession(), str(tmp_path)
        )
        assert_matches_sql(
            result_df, shop_dir, product_joins.LIST_VALUE_PER_REQUEST_SQL
        )
    plan = summarize_plan(result_df)
    # The only shuffle in each request is the aggregation by category.
    assert (plan.joins, plan.bucketed_scans, plan.sorts, plan.shuffles) == (
        ["SortMergeJoin"] * 2,
        4,
        0,
        2,
    )
    assert (
        get_file_mtimes() == original_mtimes
        and describe_table(spark, product_joins.STORED_ORDERS)["num_buckets"] == 5
    )
    assert "Join for the request returned" in report.text


def test_register_bucketed_table_does_not_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("managed")
    save_bucketed_table(spark.range(5), "adopted", str(tmp_path), "id", 2)
    with pytest.raises(ValueError, match="name managed is taken"):
        register_bucketed_table(spark, "managed", str(tmp_path))
    assert spark.table("managed").count() == 3


def test_detects_oversized_bucket_of_duplicates_despite_normal_file_size(
    spark, tmp_path
):
    df = spark.range(60_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 1, xxhash64(id)) AS key"
    )
    save_bucketed_table(df, "copies", str(tmp_path), "key", 8)
    n_bytes = [size.n_bytes for size in get_bucket_sizes(spark, "copies").collect()]
    assert max(n_bytes) < 1.5 * min(n_bytes)
    with settings(spark, LARGE_INPUT_CONF):
        assert len(find_oversized_buckets(spark, "copies")) == 1


def test_writes_one_file_per_bucket(spark, tmp_path):
    save_bucketed_table(
        spark.range(5000, numPartitions=6), "many_buckets", str(tmp_path), "id", 40
    )
    assert_rows(
        get_bucket_sizes(spark, "many_buckets").select("bucket_no", "n_files"),
        [(bucket_no, 1) for bucket_no in range(40)],
    )


def test_bucketed_join_requires_matching_bucket_specs(spark, tmp_path):
    save_table(spark.range(5), "unbucketed", str(tmp_path / "plain"))
    save_bucketed_table(spark.range(5), "in_two", str(tmp_path / "two"), "id", 2)
    save_bucketed_table(spark.range(5), "in_three", str(tmp_path / "three"), "id", 3)
    with pytest.raises(ValueError, match="not bucketed alike"):
        bucketed_join(spark, "in_two", "in_three")
    with pytest.raises(ValueError, match="unbucketed is not bucketed"):
        bucketed_join(spark, "in_two", "unbucketed")


def test_execution_report_compares_layouts_and_cleans_up_tables(spark, shop_dir):
    original_tables = rows_of(spark.sql("SHOW TABLES"))
    size_query = "SELECT 32 * count(*) AS own, own + (SELECT 32 * count(product_id) FROM shop_orders) FROM products"
    [(product_bytes, total_bytes)] = rows_of(query_duckdb(shop_dir, size_query))
    expected = [
        ("as_is", "BroadcastHashJoin", 0, 1, 0, 0, 0, product_bytes, 0),
        ("as_is_large", "SortMergeJoin", 2, 0, 2, 0, total_bytes, 0, total_bytes),
        ("copartitioned", "SortMergeJoin", 2, 0, 2, 0, total_bytes, 0, total_bytes),
        ("bucketed", "SortMergeJoin", 0, 0, 0, 2, 0, 0, 0),
    ]
    assert_rows(product_joins.join_execution_report(spark, shop_dir), expected)
    assert_rows(spark.sql("SHOW TABLES"), original_tables)


@pytest.mark.parametrize(
    "limits", [{MIN_SLICE_ROWS: 20}, LARGE_INPUT_CONF], ids=["broadcast", "salted"]
)
def test_execution_report_matches_job_plans_with_hot_keys(spark, shop_dir, limits):
    jobs = {
        "as_is": product_joins.order_product_join,
        "bucketed": product_joins.order_product_join_bucketed,
    }
    with settings(spark, limits):
        report_df = product_joins.join_execution_report(spark, shop_dir)
        metrics_by_layout = {layout: metrics for layout, *metrics in rows_of(report_df)}
        for layout, job in jobs.items():
            plan = summarize_plan(job(spark, shop_dir))
            assert metrics_by_layout[layout][:4] == [
                ", ".join(plan.joins),
                plan.shuffles,
                plan.broadcasts,
                plan.sorts,
            ]
    assert (
        len(plan.joins) > 1
        and 0
        < max(metrics_by_layout["bucketed"][5:])
        < metrics_by_layout["copartitioned"][5] / 4
    )


def test_catalog_statistics_reorder_joins_and_estimate_row_count(
    spark, shop_dir, report
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5kb"}):
        rows = table_checks.statistics_planned_join(spark, shop_dir).collect()
    # Plans list the last join first. The optimizer needs statistics to know that the customer join is selective.
    join_keys = [
        re.findall(r"Join \[(\w+)#", plan)
        for plan in report.text.split("With statistics")
    ]
    assert join_keys == [["customer_id", "product_id"], ["product_id", "customer_id"]]
    [estimate] = {row.estimated_rows for row in rows}
    assert 0 < estimate < 20_000


def test_bucket_size_report(spark, shop_dir):
    sizes = product_joins.bucket_size_report(spark, shop_dir, buckets=4).collect()
    assert_rows(
        [(size.bucket_no, size.n_files, size.oversized) for size in sizes],
        [(bucket_no, 1, False) for bucket_no in range(4)],
    )
    with override_partition_conf(
        spark, split_size=str(min(size.n_bytes for size in sizes) // 10)
    ):
        assert all(
            size.oversized
            for size in product_joins.bucket_size_report(
                spark, shop_dir, buckets=4
            ).collect()
        )


def test_table_statistics_match_stored_files(spark, shop_dir, awkward_dir, tmp_path):
    table_checks.catalog_table_statistics(spark, awkward_dir, str(tmp_path))
    for table, n_rows, size in rows_of(
        table_checks.catalog_table_statistics(spark, shop_dir, str(tmp_path))
    ):
        assert size == sum(
            part_file.stat().st_size
            for part_file in (tmp_path / f"stored_{table}").glob("part-*")
        )
        assert n_rows == spark.table(f"stored_{table}").count() >= 1000
        assert describe_table(spark, f"stored_{table}")["statistics"] == {
            "size_in_bytes": size,
            "num_rows": n_rows,
        }


def test_distinct_count_estimates_are_within_tolerance(spark, data_dir):
    for column_stats in table_checks.catalog_column_statistics(
        spark, data_dir
    ).collect():
        [(exact_count,)] = rows_of(
            query_duckdb(
                data_dir,
                f"SELECT count(DISTINCT {column_stats.column_name}) FROM shop_orders",
            )
        )
        assert column_stats.distinct_estimate == pytest.approx(
            exact_count, rel=0.2, abs=2
        )
