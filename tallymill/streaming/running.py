"""Start streaming queries and await their termination."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymill.session import settings

# Aggregation state never expires, so keep it in RocksDB rather than on the heap, and checkpoint only the changelog.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 1


def run_streaming_queries(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    output: str,
    follow: bool = False,
) -> None:
    """Run the named queries concurrently until the available input is processed, or indefinitely with ``follow``.

    Progress is checkpointed to ``output/checkpoints/<name>``, so a later run resumes where this one stopped.
    If one query fails, the others are stopped and its error is raised.
    """
    default_conf = {
        key: value
        for key, value in _STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    queries: list[StreamingQuery] = []
    try:
        with settings(spark, default_conf):
            for name, writer in writers.items():
                configured_writer = (
                    writer if follow else writer.trigger(availableNow=True)
                )
                queries.append(
                    configured_writer.option(
                        "checkpointLocation", f"{output}/checkpoints/{name}"
                    ).start()
                )
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
