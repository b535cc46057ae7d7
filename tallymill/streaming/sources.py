"""Streaming sources for tables, text files and Kafka topics, each with a declared schema.

``batch_limit`` caps the number of files or Kafka messages per micro-batch; the rest go to later batches.
Without it, file sources read up to 1 TiB per batch, which bounds the work to redo after a restart.
"""

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallymill.operators.schemas import conform_to_schema
from tallymill.sources.tables import KEEP_NAN_OPTIONS, SCHEMAS, read_table, table_path
from tallymill.workspace import exists

# A high-volume Kafka partition is split across several tasks, each reading at most this many messages.
_MESSAGES_PER_TASK = 1_000_000

_KAFKA_COLUMN_MAPPING = {
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_time",
    "key": "msg_key",
    "value": "msg_value",
}


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_limit: int | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Stream a table's existing and newly added files. Columns missing at startup raise `SchemaError`."""
    if exists(spark, table_path(data_dir, name)):
        read_table(spark, data_dir, name, *columns)
    reader = (
        _build_file_reader(spark, batch_limit)
        .options(**KEEP_NAN_OPTIONS)
        .schema(SCHEMAS[name])
    )
    # File streams reject a path to a single file unless it is written as a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}").select(*columns or "*")


def read_text_stream(
    spark: SparkSession, folder: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream existing and newly added text files under ``folder`` into a ``line`` column."""
    return (
        _build_file_reader(spark, batch_limit)
        .text(folder, recursiveFileLookup=True)
        .withColumnRenamed("value", "line")
    )


def read_topic_stream(
    spark: SparkSession, source: str, batch_limit: int | None = None
) -> DataFrame:
    """The messages of ``kafka://host:port/topic``, or of the table ``order_topic`` in a data folder.

    A broker needs Spark's Kafka connector on the class path.
    """
    if not is_kafka_source(source):
        return read_table_stream(spark, source, "order_topic", batch_limit)
    reader = spark.readStream.format("kafka").option(
        "maxRecordsPerPartition", _MESSAGES_PER_TASK
    )
    return normalize_kafka_records(
        reader.options(**build_kafka_options(source, batch_limit)).load()
    )


def is_kafka_source(source: str) -> bool:
    """Return whether the source is a Kafka topic rather than a directory."""
    return source.startswith("kafka://")


def build_kafka_options(source: str, batch_limit: int | None = None) -> dict[str, str]:
    """The connector's options for subscribing to ``kafka://host:port,host:port/topic`` from its start."""
    url = urlsplit(source)
    topic = url.path.strip("/")
    if not url.netloc or not topic:
        raise ValueError(f"{source!r} is not of the form kafka://host:port/topic")
    options = {
        "kafka.bootstrap.servers": url.netloc,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return options | ({"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {})


def normalize_kafka_records(records: DataFrame) -> DataFrame:
    """Conform Kafka records to the ``order_topic`` schema."""
    return conform_to_schema(
        records.withColumnsRenamed(_KAFKA_COLUMN_MAPPING), SCHEMAS["order_topic"]
    )


def _build_file_reader(
    spark: SparkSession, batch_limit: int | None
) -> DataStreamReader:
    # By default, Spark silently skips files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    rate_limit = (
        {"maxFilesPerTrigger": batch_limit}
        if batch_limit
        else {"maxBytesPerTrigger": 2**40}
    )
    return reader.options(**rate_limit)
