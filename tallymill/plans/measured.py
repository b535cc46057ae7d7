"""Runtime query metrics: scan output rows, and task timings and byte counts."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, percentile, try_divide

from tallymill.session import ADAPTIVE, settings
from tallymill.workspace import resolve_hadoop_path, new_scratch_path

# The subset of Spark's event log schema that describes jobs and tasks.
_EVENT_LOG_SCHEMA = """
    Event string, `Stage IDs` array<int>, Properties struct<`spark.job.tags`: string>, `Stage ID` int,
    `Task End Reason` struct<Reason: string>,
    `Task Metrics` struct<
        `Executor Run Time`: bigint, `JVM GC Time`: bigint, `Disk Bytes Spilled`: bigint,
        `Input Metrics`: struct<`Records Read`: bigint>,
        `Shuffle Read Metrics`: struct<`Remote Bytes Read`: bigint, `Local Bytes Read`: bigint>,
        `Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: bigint>
    >
"""
_METRICS = {
    "run_time_ms": "`Executor Run Time`",
    "gc_time_ms": "`JVM GC Time`",
    "input_rows": "`Input Metrics`.`Records Read`",
    "shuffle_read_bytes": "`Shuffle Read Metrics`.`Remote Bytes Read` + `Shuffle Read Metrics`.`Local Bytes Read`",
    "shuffle_write_bytes": "`Shuffle Write Metrics`.`Shuffle Bytes Written`",
    "spilled_bytes": "`Disk Bytes Spilled`",
}
_QUARTILES = {
    "minimum": 0.0,
    "lower_quartile": 0.25,
    "median": 0.5,
    "upper_quartile": 0.75,
    "maximum": 1.0,
}


@dataclass(frozen=True)
class MeasuredScan:
    """The single result row of a query, with the metrics of its one file scan."""

    result: Row
    columns: list[str]
    n_rows: int
    stored_bytes: int
    pushed_conditions: str
    all_conditions: str


def measure_scan(agg_df: DataFrame) -> MeasuredScan:
    """Run a query that aggregates one file scan to a single row, and return that row with the scan metrics."""
    # Disable AQE so that the scan is the only leaf of the executed plan.
    with settings(agg_df.sparkSession, {ADAPTIVE: False}):
        query_df = agg_df.select("*")
        [result] = query_df.collect()
    scan = query_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return MeasuredScan(
        result,
        sorted(scan.requiredSchema().fieldNames()),
        scan.metrics().apply("numOutputRows").value(),
        scan.relation().location().sizeInBytes(),
        scan.metadata().apply("PushedFilters"),
        scan.metadata().apply("DataFilters"),
    )


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> DataFrame:
    """Run the action with a dedicated event log in scratch space, and return ``stage_id`` and metrics per task.

    Includes only successful task attempts from jobs started by the action.
    """
    sc = spark.sparkContext
    job_tag = f"measured-{uuid4().hex}"
    log_dir = new_scratch_path(spark, "events")
    file_system, path = resolve_hadoop_path(spark, log_dir)
    file_system.mkdirs(path)
    jvm_sc = sc._jsc.sc()
    event_log_conf = jvm_sc.getConf().set("spark.eventLog.compress", "false")
    event_log_conf.set("spark.eventLog.rolling.enabled", "false")
    listener = getattr(spark._jvm, "org.apache.spark.scheduler.EventLoggingListener")(
        job_tag,
        spark._jvm.scala.Option.empty(),
        file_system.makeQualified(path).toUri(),
        event_log_conf,
    )
    listener.start()
    jvm_sc.addSparkListener(listener)
    sc.addJobTag(job_tag)
    try:
        action()
        jvm_sc.listenerBus().waitUntilEmpty(600_000)
    finally:
        sc.removeJobTag(job_tag)
        jvm_sc.removeSparkListener(listener)
        listener.stop()

    events_df = spark.read.schema(_EVENT_LOG_SCHEMA).json(log_dir)
    jobs_df = events_df.filter(col("Properties.`spark.job.tags`").contains(job_tag))
    stages_df = jobs_df.select(explode("Stage IDs").alias("stage_id"))
    tasks_df = events_df.filter(col("Task End Reason.Reason") == "Success")
    tasks_df = tasks_df.select(
        col("Stage ID").alias("stage_id"), "Task Metrics.*"
    ).join(stages_df, "stage_id", "semi")
    return tasks_df.selectExpr(
        "stage_id", *(f"{expr} AS {name}" for name, expr in _METRICS.items())
    )


def compute_stage_quartiles(tasks_df: DataFrame) -> DataFrame:
    """Compute ``n_tasks``, ``total``, quartiles and the maximum's ``share`` of the total per stage and ``metric``."""
    metrics_df = tasks_df.unpivot("stage_id", list(_METRICS), "metric", "value")
    quartiles = [
        percentile("value", quantile).alias(name)
        for name, quantile in _QUARTILES.items()
    ]
    max_share = try_divide(F.max("value"), F.sum("value")).alias("share")
    return metrics_df.groupBy("stage_id", "metric").agg(
        count("*").alias("n_tasks"),
        F.sum("value").alias("total"),
        *quartiles,
        max_share,
    )
