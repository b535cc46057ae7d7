"""Tests for session configuration, scratch storage and the CLI."""

import inspect
import os
import pkgutil
import subprocess
import sys
from datetime import date
from importlib import import_module
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pytest

import tallymill.jobs
from tallymill import cli, workspace
from tallymill.jobs import partitioning, revenue, words
from tallymill.session import (
    SHUFFLE_PARTITIONS,
    SPLIT_SIZE,
    run_concurrently,
    size_in_bytes,
    configure_shuffle_partitions,
    override_partition_conf,
)
from tests.support import assert_matches_sql, assert_rows, write_files


def parse_cli_args(*args):
    options = vars(cli.build_parser().parse_args(args))
    del options["conf"]
    return options


def session_without_checkpoint_folder(master, configured_dir=None):
    session = Mock()
    session.conf.get.return_value = configured_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_partition_conf_is_restored_after_failure(spark):
    with pytest.raises(ZeroDivisionError), override_partition_conf(
        spark, partitions=3, split_size="1MB"
    ):
        assert (spark.conf.get(SHUFFLE_PARTITIONS), spark.conf.get(SPLIT_SIZE)) == (
            "3",
            "1MB",
        )
        raise ZeroDivisionError
    assert (spark.conf.get(SHUFFLE_PARTITIONS), spark.conf.get(SPLIT_SIZE, None)) == (
        "8",
        None,
    )


def test_actions_run_concurrently_and_inherit_job_description(spark):
    start_barrier = Barrier(3, timeout=60)

    def action(num_rows):
        start_barrier.wait()
        return spark.range(num_rows).count(), spark.sparkContext.getLocalProperty(
            "spark.job.description"
        )

    spark.sparkContext.setJobDescription("nightly")
    try:
        assert run_concurrently(spark, action, [3, 1, 2]) == [
            (3, "nightly"),
            (1, "nightly"),
            (2, "nightly"),
        ]
    finally:
        spark.sparkContext.setJobDescription(None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda x: 1 / x, [1, 0])


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    for input_bytes, expected in {
        0: 2 * spark.sparkContext.defaultParallelism,
        2**40: 8192,
        2**50: 32768,
    }.items():
        with override_partition_conf(spark, partitions=1):
            spark.conf.unset(SHUFFLE_PARTITIONS)
            configure_shuffle_partitions(spark, Mock(return_value=input_bytes))
            assert spark.conf.get(SHUFFLE_PARTITIONS) == str(expected)
    configure_shuffle_partitions(spark, Mock(side_effect=AssertionError))
    assert spark.conf.get(SHUFFLE_PARTITIONS) == "8"


def test_stored_bytes(spark, tmp_path):
    data_dir = write_files(
        tmp_path, {"a.txt": ["123"], "b.csv": ["1"], "deeper/c.txt": ["12345"]}
    )
    assert [
        workspace.stored_bytes(spark, f"{data_dir}/{pattern}")
        for pattern in ("", "*.txt", "absent")
    ] == [12, 4, 0]


def test_size_in_bytes_parses_size_strings():
    assert [size_in_bytes(size) for size in ("12", "12b", "2k", "64MB", "1 GB")] == [
        12,
        12,
        2048,
        2**26,
        2**30,
    ]
    with pytest.raises(ValueError, match="not a size"):
        size_in_bytes("large")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_df = workspace.materialize(spark.range(3), "numbers")
    checkpoint_dir = workspace.get_checkpoint_folder(spark).removeprefix("file:")
    assert all(
        file.startswith(f"file://{checkpoint_dir}/") for file in scratch_df.inputFiles()
    )
    assert_rows(scratch_df, [(0,), (1,), (2,)])


def test_cluster_session_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(session_without_checkpoint_folder("yarn"))
    assert (
        workspace.get_checkpoint_folder(
            session_without_checkpoint_folder("yarn", "hdfs:///shared")
        )
        == "hdfs:///shared"
    )


def test_local_session_sets_default_checkpoint_dir():
    session = session_without_checkpoint_folder("local[2]")
    workspace.get_checkpoint_folder(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_every_job_is_registered_in_cli():
    module_names = [
        f"tallymill.jobs.{module.name}"
        for module in pkgutil.iter_modules(tallymill.jobs.__path__)
    ]
    for module in map(import_module, [*module_names, "tallymill.streaming.jobs"]):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            takes_input_path = list(signature.parameters)[1:2] in (
                ["data_dir"],
                ["folder"],
                ["source"],
            )
            if (
                function.__module__ == module.__name__
                and takes_input_path
                and not name.startswith("_")
            ):
                assert function in cli.JOBS or name in (
                    "customer_listings",
                    "deliver_ratings",
                    "revenue_orders",
                )


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (["top_words"], {}),
        (["top_words", "--count", "3"], {"count": 3}),
        (["partition_by_customer", "--partitions", "none"], {"partitions": None}),
        (["customer_totals_from_lines", "--strict"], {"strict": True}),
        (
            ["drifted_deliveries_load", "--needed", "dt", "amount"],
            {"needed": ["dt", "amount"]},
        ),
        (["review_order_join", "--strategy", "salted"], {"strategy": "salted"}),
        (
            ["order_return_forest", "--cut-off", "2024-06-01"],
            {"cut_off": date(2024, 6, 1)},
        ),
        (
            ["stream_topic_append", "--sink", "console", "--batch-limit", "2"],
            {"sink": "console", "batch_limit": 2},
        ),
    ],
)
def test_cli_options_map_to_job_parameters(arguments, expected):
    options = parse_cli_args(arguments[0], "in", "out", *arguments[1:])
    assert options.pop("job").__name__ == arguments[0]
    assert options == {"source": "in", "output": "out", **expected}


def test_cli_writes_result_of_job_without_own_output(
    spark, awkward_dir, tmp_path, report
):
    cli.run_job(spark, **parse_cli_args("top_words", awkward_dir, str(tmp_path)))
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), awkward_dir, words.TOP_WORDS_SQL
    )
    assert "|position|word" in report.text


def test_rejects_output_path_overlapping_input(spark, tmp_path):
    for output_path in (
        tmp_path / "data",
        tmp_path,
        tmp_path / "data/shop_orders.parquet",
    ):
        with pytest.raises(ValueError, match="input"):
            cli.run_job(
                spark,
                revenue.taxed_orders,
                str(tmp_path / "data"),
                f"file://{output_path}/",
            )


@pytest.mark.parametrize(
    "job", [revenue.taxed_orders, partitioning.partition_by_customer, words.word_count]
)
def test_output_does_not_overwrite_unrelated_files(spark, awkward_dir, tmp_path, job):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    for output_path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError, match="notes.txt"):
            cli.run_job(spark, job, awkward_dir, str(output_path))
    assert unrelated_file.read_text() == "keep me"


def test_overwrite_check_detects_unrelated_file_among_many_part_files(spark, tmp_path):
    part_files = {f"part-{i:05d}": [] for i in range(300)}
    for name in ("a, part-1", "notes.txt", "zebra"):
        output_dir = write_files(tmp_path / name[0], part_files)
        workspace.require_safe_overwrite(spark, output_dir)
        with pytest.raises(FileExistsError, match=name):
            workspace.require_safe_overwrite(
                spark, write_files(Path(output_dir), {name: []})
            )


def test_only_scratch_tables_from_current_run_can_be_dropped(spark, awkward_dir):
    scratch_df = workspace.materialize(spark.range(3), "numbers")
    workspace.drop_scratch_table(scratch_df)
    assert not any(workspace.exists(spark, file) for file in scratch_df.inputFiles())
    with pytest.raises(ValueError, match="no scratch table"):
        workspace.drop_scratch_table(
            spark.read.parquet(f"{awkward_dir}/products.parquet")
        )


def test_end_to_end_run_writes_output_and_cleans_up_only_own_scratch_dir(
    spark, awkward_dir, tmp_path
):
    checkpoint_dir = tmp_path / "shared"
    (checkpoint_dir / "tallymill-of-another-run").mkdir(parents=True)
    command = ["-m", "tallymill", "orders_sorted_by_amount", awkward_dir, "out"]
    command += ["--conf", f"spark.checkpoint.dir={checkpoint_dir}"]
    env = os.environ | {"PYTHONPATH": str(Path(tallymill.__file__).parent.parent)}
    result = subprocess.run(
        [sys.executable, *command],
        cwd=tmp_path,
        env=env,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr
    assert "|position|" in result.stdout
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
    assert [path.name for path in checkpoint_dir.glob("tallymill-*")] == [
        "tallymill-of-another-run"
    ]
    assert not [path for path in checkpoint_dir.rglob("*") if path.is_file()]
