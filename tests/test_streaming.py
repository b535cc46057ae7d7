"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or interruptions."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from tallymill.jobs import revenue, words
from tallymill.plans.summary import summarize_plan
from tallymill.session import settings
from tallymill.sources.records import table_from_list
from tallymill.streaming import jobs, versions
from tallymill.streaming.running import run_streaming_queries
from tallymill.streaming.sinks import UpsertTable, RunningTotals, append_to_folder
from tallymill.streaming.sources import (
    normalize_kafka_records,
    build_kafka_options,
    read_table_stream,
)
from tests.awkward import TABLES, write_table
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    assert_rows,
    rows_of,
    write_files,
)

STREAMS = {
    jobs.stream_topic_append: ("order_topic", jobs.ALL_MESSAGES_SQL),
    jobs.stream_topic_orders: ("order_topic", jobs.TOPIC_ORDERS_SQL),
    jobs.stream_taxed_orders: ("shop_orders", revenue.TAXED_ORDERS_SQL),
    jobs.stream_word_counts: ("text_lines", words.LINE_WORD_COUNTS_SQL),
    jobs.stream_customer_totals: ("shop_orders", jobs.RUNNING_CUSTOMER_TOTALS_SQL),
    jobs.stream_revenue_by_country: (
        "shop_orders",
        revenue.TAXED_REVENUE_BY_COUNTRY_SQL,
    ),
}


@pytest.fixture
def inbox(spark, tmp_path):
    write_table(
        tmp_path / "inbox/shop_customers.parquet",
        "shop_customers",
        TABLES["shop_customers"],
    )
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


def write_input_batch(input_dir, table_name, batch_index):
    path = input_dir / f"{table_name}.parquet" / f"delivery-{batch_index}.parquet"
    write_table(path, table_name, TABLES[table_name][batch_index::3])
    return path


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_result_across_restarts_and_late_files(
    spark, inbox, output, job
):
    table_name, reference_sql = STREAMS[job]

    def run_and_compare():
        assert_matches_sql(
            job(spark, str(inbox), str(output), batch_limit=1),
            str(inbox),
            reference_sql,
        )

    write_input_batch(inbox, table_name, 0)
    write_input_batch(inbox, table_name, 1)
    run_and_compare()
    one_month_ago = time.time() - 30 * 24 * 3600
    os.utime(write_input_batch(inbox, table_name, 2), (one_month_ago, one_month_ago))
    run_and_compare()
    run_and_compare()
    assert {commit.name for commit in output.glob("checkpoints/*/commits/[0-9]*")} == {
        "0",
        "1",
        "2",
    }


@pytest.mark.parametrize("job", STREAMS)
def test_replaying_uncommitted_batch_is_idempotent(spark, inbox, output, job):
    table_name, reference_sql = STREAMS[job]
    write_input_batch(inbox, table_name, 0)
    write_input_batch(inbox, table_name, 1)
    job(spark, str(inbox), str(output), batch_limit=1)
    commit_files = list(output.glob("checkpoints/*/commits/*1*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()

    write_input_batch(inbox, table_name, 2)
    assert_matches_sql(job(spark, str(inbox), str(output)), str(inbox), reference_sql)


def test_append_does_not_rewrite_existing_files(spark, inbox, output):
    def snapshot_part_files():
        return {
            (file, file.stat().st_mtime_ns) for file in output.glob("messages/part-*")
        }

    write_input_batch(inbox, "order_topic", 0)
    jobs.stream_topic_append(spark, str(inbox), str(output))
    files_before = snapshot_part_files()
    write_input_batch(inbox, "order_topic", 1)
    jobs.stream_topic_append(spark, str(inbox), str(output))
    assert set() < files_before < snapshot_part_files()


def test_console_sink_prints_each_message_once_without_storing_it(
    spark, shop_dir, output, capsys
):
    for _ in range(2):
        assert jobs.stream_topic_append(
            spark, shop_dir, str(output), sink="console"
        ).isEmpty()
    messages = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    expected = rows_of(
        query_duckdb(
            shop_dir,
            "SELECT msg_partition, msg_offset, to_base64(msg_value) FROM order_topic",
        )
    )
    assert_rows(
        [
            (msg["msg_partition"], msg["msg_offset"], msg["msg_value"])
            for msg in messages
        ],
        expected,
    )


def test_malformed_messages_are_quarantined(spark, awkward_dir, output):
    jobs.stream_topic_orders(spark, awkward_dir, str(output))
    quarantined_df = spark.read.parquet(str(output / "quarantine")).select(
        "msg_key", "msg_value", "reason"
    )
    expected = [(b"", b"", "short_line"), (b"\xff\x00", None, "short_line")]
    assert_rows(
        quarantined_df, [*expected, (b"8", b"orderId,customerId,amount", "bad_amount")]
    )


def test_follow_mode_updates_word_counts_as_files_arrive(spark, tmp_path, output):
    input_dir = write_files(tmp_path / "text", {"first.txt": ["To be, or"]})
    counts_table = jobs.word_counts_table(str(output))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_word_counts,
            spark,
            input_dir,
            str(output),
            text_files=True,
            follow=True,
        )
        try:
            wait_until((output / "checkpoints/counts/commits/0").exists)
            assert_rows(counts_table.read(spark), [("to", 1), ("be", 1), ("or", 1)])
            write_files(tmp_path, {"second.txt": ["not to be"]})
            os.link(tmp_path / "second.txt", tmp_path / "text/second.txt")
            wait_until((output / "checkpoints/counts/commits/1").exists)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert_rows(future.result(), [("to", 2), ("be", 2), ("or", 1), ("not", 1)])


def test_query_failure_stops_other_queries(spark, awkward_dir, output):
    orders_df = read_table_stream(spark, awkward_dir, "shop_orders")
    failing_df = orders_df.select(
        raise_error("made-up failure").cast("int").alias("value")
    )
    writers = {
        "sound": append_to_folder(orders_df, f"{output}/a"),
        "failing": append_to_folder(failing_df, f"{output}/b"),
    }
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_streaming_queries(spark, writers, str(output), follow=True)
    assert spark.streams.active == []


def test_upsert_writes_only_changed_rows(spark, output):
    table = UpsertTable(str(output), "key bigint, n int", "key")
    table.upsert(spark.range(200_000).selectExpr("id AS key", "0 AS n"), 0)
    files_before = {
        (file, file.stat().st_mtime_ns) for file in output.rglob("*.parquet")
    }
    table.upsert(spark.range(199_950, 200_050).selectExpr("id AS key", "1 AS n"), 1)
    [(new_file, _)] = {
        (file, file.stat().st_mtime_ns) for file in output.rglob("*.parquet")
    } ^ files_before
    assert spark.read.parquet(str(new_file)).count() == 100
    assert_rows(table.read(spark).groupBy("n").count(), [(0, 199_950), (1, 100)])


def test_snapshot_is_isolated_from_later_compaction_and_directory_reuse(spark, output):
    table = UpsertTable(str(output), "key int, n int", "key", max_parts=2)
    state = {}
    snapshots = []
    for batch_id in range(9):
        updates = {None: batch_id, batch_id % 4: None if batch_id % 3 else batch_id}
        table.upsert(
            table_from_list(spark, list(updates.items()), table.schema), batch_id
        )
        state = state | updates
        snapshots.append((table.read(spark), state))
        snapshot_df, expected = snapshots[max(batch_id - 3, 0)]
        assert_rows(snapshot_df, expected.items())
    assert_rows(table.read(spark), state.items())
    assert len(list(output.glob("part-*"))) < 9


def test_incomplete_commit_falls_back_to_previous_version(spark, output):
    table = UpsertTable(str(output), "key int, n int", "key")
    for batch_id in (0, 1):
        table.upsert(table_from_list(spark, [(7, batch_id)], table.schema), batch_id)
    (output / "_version-1.json").write_text('{"batch": 1, "par')
    assert_rows(table.read(spark), [(7, 0)])
    with pytest.raises(ValueError, match="batch 2 does not follow batch 0"):
        table.upsert(table_from_list(spark, [], table.schema), 2)
    table.upsert(table_from_list(spark, [(7, 1)], table.schema), 1)
    assert_rows(table.read(spark), [(7, 1)])


def test_version_is_not_overwritten_on_manifest_read_error(spark, output, monkeypatch):
    totals = RunningTotals(str(output), "key string, total bigint")
    original_read_note = versions.read_note
    batch_df = table_from_list(spark, [("a", 1)], totals.schema)
    totals.add(batch_df, 0)
    snapshot_df = totals.read(spark)
    totals.add(batch_df, 1)

    def fail_on_first_manifest(spark, location):
        closed_stream = getattr(spark._jvm, "java.io.InputStream").nullInputStream()
        closed_stream.close()
        return (
            closed_stream.read()
            if location.endswith("-0.json")
            else original_read_note(spark, location)
        )

    monkeypatch.setattr(versions, "read_note", fail_on_first_manifest)
    with pytest.raises(Py4JJavaError, match="IOException"):
        totals.add(batch_df, 2)
    assert_rows(snapshot_df, [("a", 1)])


def test_running_totals_are_sorted_descending_after_each_batch(spark, output):
    totals = RunningTotals(str(output), "key string, total bigint")
    snapshots = []
    batches = [[("a", 1), ("b", 2)], [("a", 5)], [], [(None, 3)]]
    expected = [
        [("b", 2), ("a", 1)],
        [("a", 6), ("b", 2)],
        [("a", 6), ("b", 2)],
        [("a", 6), (None, 3), ("b", 2)],
    ]
    for batch_id, batch in enumerate(batches):
        totals.add(table_from_list(spark, batch, totals.schema), batch_id)
        snapshots.append(totals.read(spark))
    for snapshot_df, expected_rows in zip(snapshots, expected):
        assert_rows(snapshot_df, expected_rows, ordered=True)


def test_micro_batch_join_does_not_shuffle_customers(spark, awkward_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        RunningTotals,
        "add",
        lambda _, totals_df, batch_id: plans.append(summarize_plan(totals_df)),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        jobs.stream_revenue_by_country(spark, awkward_dir)
    # The micro-batch subtotals are shuffled twice: by customer, then by country.
    assert [(plan.bucketed_scans, plan.shuffles) for plan in plans] == [(1, 2)]


def test_builds_kafka_options_from_url():
    # The hosts are placeholders; no connection is made.
    assert build_kafka_options(
        "kafka://one.invalid:9092,two.invalid:9092/orders", batch_limit=500
    ) == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    with pytest.raises(ValueError, match="host:port/topic"):
        build_kafka_options("kafka://one.invalid:9092")


def test_normalizes_kafka_records_to_topic_table_schema(spark, awkward_dir):
    kafka_df = spark.read.parquet(f"{awkward_dir}/order_topic.parquet").selectExpr(
        "msg_key AS key",
        "msg_value AS value",
        "topic",
        "msg_partition AS partition",
        "msg_offset AS offset",
        "msg_time AS timestamp",
        "0 AS timestampType",
    )
    assert_matches_sql(
        normalize_kafka_records(kafka_df), awkward_dir, jobs.ALL_MESSAGES_SQL
    )
