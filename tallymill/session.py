"""SparkSession creation, concurrent actions and partition configuration."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

ADAPTIVE = "spark.sql.adaptive.enabled"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
TARGET_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

DEFAULT_SPARK_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

PARTITIONS_PER_CORE = 2

# Above this count, the overhead of many small shuffle blocks outweighs the cost of larger partitions.
_MAX_SHUFFLE_PARTITIONS = 2**15
_SIZE_PATTERN = re.compile(r"(\d+)\s*([kmgt]?)b?")

Item = TypeVar("Item")
Result = TypeVar("Result")


def start_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. The master and resources are left to the launcher."""
    conf = SparkConf().setAll(list({**DEFAULT_SPARK_CONF, **(overrides or {})}.items()))
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run the action on each item concurrently to use otherwise idle cores, and return the results in order.

    The actions must not depend on each other or modify the session config.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override runtime config and restore it on exit. None values are ignored.

    Spark reads most settings at execution time, so only queries executed inside the block are affected.
    """
    previous_values = {
        key: spark.conf.get(key, None)
        for key, value in values.items()
        if value is not None
    }
    try:
        for key in previous_values:
            spark.conf.set(key, str(values[key]))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_partition_conf(
    spark: SparkSession,
    partitions: int | None = None,
    split_size: str | None = None,
    target_size: str | None = None,
) -> AbstractContextManager[None]:
    """Temporarily override the shuffle partition count, input split size and target partition size.

    Sizes use Spark's size string format, such as ``"128MB"``. Omitted settings are left unchanged.
    """
    return settings(
        spark,
        {
            SHUFFLE_PARTITIONS: partitions,
            SPLIT_SIZE: split_size,
            TARGET_SIZE: target_size,
        },
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(INITIAL_PARTITIONS, None)
    return int(initial_partitions or spark.conf.get(SHUFFLE_PARTITIONS))


def configure_shuffle_partitions(
    spark: SparkSession, get_input_bytes: Callable[[], int]
) -> None:
    """Use one shuffle partition per input split and at least two per core, unless a count is already configured."""
    if (
        spark.conf.get(SHUFFLE_PARTITIONS, None) is None
        and spark.conf.get(INITIAL_PARTITIONS, None) is None
    ):
        n_splits = min(
            get_input_bytes() // size_in_bytes(spark.conf.get(SPLIT_SIZE)),
            _MAX_SHUFFLE_PARTITIONS,
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS,
            max(n_splits, PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism),
        )


def size_in_bytes(size: str) -> int:
    """Parse a size string such as ``"64MB"``, ``"1g"`` or ``"4096"`` into a number of bytes."""
    match = _SIZE_PATTERN.fullmatch(size.strip().lower())
    if match is None:
        raise ValueError(f"{size!r} is not a size; write it like '64MB'")
    return int(match[1]) * 1024 ** ["", "k", "m", "g", "t"].index(match[2])
