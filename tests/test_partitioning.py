"""Tests for the order partitioning and key profiling jobs."""

from itertools import pairwise
from math import ceil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, raise_error, spark_partition_id

from tallymill.jobs import key_profiles, partitioning
from tallymill.operators.layout import (
    compute_bucket_id,
    limit_partitions,
    get_planned_partition_count,
    ensure_parallelism,
)
from tallymill.plans.sizes import row_bytes
from tallymill.plans.summary import summarize_plan
from tallymill.session import override_partition_conf
from tallymill.sources.columnar import write_and_reload_by_key
from tallymill.sources.tables import read_table
from tests.awkward import write_tables
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    assert_rows,
    largest_partition_fraction,
    rows_of,
)


def test_even_redistribution(spark, data_dir, tmp_path):
    partition_sizes = dict(
        rows_of(partitioning.even_redistribution(spark, data_dir, str(tmp_path)))
    )
    n_orders = read_table(spark, data_dir, "shop_orders").count()
    assert sorted(partition_sizes) == list(range(32))
    assert sum(partition_sizes.values()) == n_orders
    assert all(
        size == pytest.approx(n_orders / 32, abs=2) for size in partition_sizes.values()
    )
    assert_matches_sql(spark.read.parquet(str(tmp_path)), data_dir, "FROM shop_orders")


def test_customer_partition_matches_bucket_id(spark, shop_dir, tmp_path):
    partitioned_df = partitioning.partition_by_customer(spark, shop_dir, str(tmp_path))
    assignments_df = partitioned_df.select(
        "partition_no", compute_bucket_id(["customer_id"], 4)
    ).distinct()
    assert_rows(
        assignments_df, [(partition_no, partition_no) for partition_no in range(4)]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/partition_no=*/*"), shop_dir, "FROM shop_orders"
    )


def test_hot_key_is_written_to_one_partition_by_multiple_tasks(spark, tmp_path):
    df = spark.range(3000, numPartitions=10).selectExpr("if(id % 3 = 0, -1, id) AS key")
    reloaded_df = write_and_reload_by_key(df, str(tmp_path), "key", 4)
    file_stats = (
        reloaded_df.filter("key = -1")
        .groupBy("partition_no", "_metadata.file_path")
        .count()
        .collect()
    )
    assert len({row.partition_no for row in file_stats}) == 1
    assert [row["count"] for row in file_stats] == [100] * 10


def test_partitioned_write_limits_file_count_and_overwrites_stale_partitions(
    spark, tmp_path
):
    df = spark.range(3000, numPartitions=10)
    assert len(write_and_reload_by_key(df, str(tmp_path), "id", 40).inputFiles()) == 40
    assert_rows(
        write_and_reload_by_key(df, str(tmp_path), "id", 2).select("id"), rows_of(df)
    )


def test_customer_rows_are_colocated_with_session_partition_count(spark, shop_dir):
    partitioned_df = partitioning.partition_by_customer(
        spark, shop_dir, partitions=None
    )
    assert_matches_sql(
        partitioned_df.drop("partition_no"),
        shop_dir,
        partitioning.ORDERS_PER_CUSTOMER_SQL,
    )


def test_range_partitions_are_ordered_and_balanced(spark, data_dir):
    rows = rows_of(partitioning.range_partition_by_amount(spark, data_dir))
    assert_rows(
        [row[:2] for row in rows],
        rows_of(query_duckdb(data_dir, "SELECT order_id, amount FROM shop_orders")),
    )

    assignments_df = spark.createDataFrame(
        rows, "order_id bigint, amount double, partition_no int"
    )
    amount_stats = assignments_df.groupBy("amount").agg(
        collect_set("partition_no").alias("lies_in"), F.count("*").alias("n")
    )
    amount_stats = amount_stats.orderBy("amount").collect()
    assert all(
        len(row.lies_in) == 1 and 0 <= row.lies_in[0] < 8 for row in amount_stats
    )
    assert all(
        lower.lies_in <= higher.lies_in for lower, higher in pairwise(amount_stats)
    )
    for _, size in rows_of(assignments_df.groupBy("partition_no").count()):
        assert size <= 1.5 * len(rows) / 8 + max(row.n for row in amount_stats)


def test_compaction_merges_many_partitions_into_few_files(
    spark, shop_dir, tmp_path, report
):
    read_table(spark, shop_dir, "shop_orders").repartition(12).write.parquet(
        f"{tmp_path}/shop_orders.parquet"
    )
    with override_partition_conf(spark, split_size="1MB"):
        for _ in range(2):
            compacted_df = partitioning.filter_and_compact(
                spark, str(tmp_path), f"{tmp_path}/out", max_files=3
            )
    files = [(part.name,) for part in (tmp_path / "out").glob("part-*")]
    assert len(files) == 3
    assert_rows(compacted_df.select("file_name").distinct(), files)
    assert_matches_sql(
        compacted_df.drop("file_name"), shop_dir, partitioning.LARGE_ORDERS_SQL
    )
    assert "12 before merging, 3 after" in report.text


def test_get_planned_partition_count_does_not_execute_query(spark):
    failing_df = spark.range(10).select(
        raise_error("computed").cast("int").alias("value")
    )
    assert get_planned_partition_count(failing_df.repartition(4)) == 4
    assert get_planned_partition_count(failing_df.repartition(4).coalesce(2)) == 2
    assert get_planned_partition_count(failing_df.repartition(4).coalesce(64)) == 4


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=cores)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        get_planned_partition_count(
            ensure_parallelism(spark.range(100, numPartitions=1))
        )
        == cores
    )


def test_ensure_parallelism_repartitions_single_row_group_with_many_splits(
    spark, tmp_path
):
    path = tmp_path / "one-group.parquet"
    pq.write_table(pa.table({"id": range(50_000)}), path)
    cores = spark.sparkContext.defaultParallelism
    with override_partition_conf(spark, split_size=str(path.stat().st_size // cores)):
        df = spark.read.parquet(str(path))
        assert (
            get_planned_partition_count(df) >= cores
            and largest_partition_fraction(df) == 1
        )
        assert largest_partition_fraction(ensure_parallelism(df)) == pytest.approx(
            1 / cores, abs=0.001
        )


@pytest.mark.parametrize(("cores", "shuffles"), [(8, 0), (1000, 1)])
def test_limit_partitions_shuffles_only_to_preserve_parallelism_on_large_cluster(
    spark, monkeypatch, cores, shuffles
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    result_df = limit_partitions(spark.range(100, numPartitions=50), 4)
    assert (
        get_planned_partition_count(result_df),
        summarize_plan(result_df).shuffles,
    ) == (4, shuffles)


def test_shuffle_size_forecast_matches_actual_shuffle(spark, data_dir):
    forecast = key_profiles.shuffle_size_forecast(
        spark, data_dir, partitions=20, target_size="1kb"
    ).collect()
    assert len(forecast) == len(key_profiles.CANDIDATE_KEYS)
    for key_name, *metrics in forecast:
        shuffled_df = read_table(spark, data_dir, "shop_orders").repartition(
            20, *key_name.split("+")
        )
        partition_stats = shuffled_df.withColumn("at", spark_partition_id()).groupBy(
            "at"
        )
        partition_stats = rows_of(
            partition_stats.agg(F.count("*"), F.sum(row_bytes(shuffled_df)))
        )
        _, row_counts, byte_sizes = zip(*partition_stats or [(None, 0, 0)])
        skew_ratio = max(byte_sizes) / sum(byte_sizes) * 20 if partition_stats else None
        recommended_partitions = max(
            ceil(sum(byte_sizes) / 1024), 2 * spark.sparkContext.defaultParallelism
        )
        assert_rows(
            [metrics],
            [
                (
                    20,
                    20 - len(partition_stats),
                    max(row_counts),
                    max(byte_sizes),
                    sum(byte_sizes),
                    skew_ratio,
                    recommended_partitions,
                )
            ],
        )


def test_cardinality_estimates_are_within_tolerance(spark, data_dir):
    estimates = rows_of(key_profiles.join_key_cardinality_estimate(spark, data_dir))
    assert [row[0] for row in estimates] == [
        "order_id",
        "customer_id",
        "product_id",
        "dt",
        "customer_id+product_id",
    ]
    for key_name, n_rows, estimate in estimates:
        values = rows_of(
            query_duckdb(
                data_dir, f"SELECT {key_name.replace('+', ',')} FROM shop_orders"
            )
        )
        non_null_values = [value for value in values if None not in value]
        assert n_rows == len(non_null_values)
        assert estimate == pytest.approx(len(set(non_null_values)), rel=0.06)


def test_key_load_quartiles_are_within_rank_tolerance(spark, data_dir):
    summaries = rows_of(key_profiles.key_load_percentiles(spark, data_dir))
    assert sorted(row[0] for row in summaries) == ["customer_id", "product_id"]
    for key, n_keys, min_count, *quartiles, max_count in summaries:
        key_counts = query_duckdb(
            data_dir,
            f"SELECT count(*) FROM shop_orders WHERE {key} IS NOT NULL GROUP BY {key}",
        )
        counts = sorted(count for (count,) in rows_of(key_counts))
        assert (n_keys, min_count, max_count) == (
            len(counts),
            min(counts, default=None),
            max(counts, default=None),
        )
        for fraction, quartile in zip([0.25, 0.5, 0.75], quartiles):
            allowed_counts = [
                count
                for rank, count in enumerate(counts, 1)
                if abs(rank - fraction * n_keys) <= n_keys / 100 + 1
            ]
            assert quartile in (allowed_counts or [None])


def test_hot_key_threshold_is_inclusive(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        shop_orders=[(n, None if n < 7 else n, 0 if n < 6 else n) for n in range(100)],
    )
    assert_rows(
        key_profiles.hot_keys(spark, data_dir, percent=7),
        [("customer_id", None, 7, 0.07)],
    )
