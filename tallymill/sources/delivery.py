"""Row-by-row delivery to external systems."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.sources.columnar import read_or_empty

RowSender = Callable[[Row], None]
ReceiverFactory = Callable[[], AbstractContextManager[RowSender]]

_ROWS_PER_WRITE = 50_000


class RecordingReceiver(Protocol):
    """A receiver whose delivered rows can be read back."""

    def __call__(self) -> AbstractContextManager[RowSender]: ...

    def held_rows(self, spark: SparkSession) -> DataFrame: ...


def send_rows(df: DataFrame, receiver: ReceiverFactory) -> None:
    """Send every row to the receiver from the executors.

    The receiver is called once per partition to open a connection: a context manager that yields a send function.
    Delivery is at-least-once, because a retried task resends its rows, so the target system
    should upsert by key.
    """

    def send_partition(partition: Iterable[Row]) -> None:
        with receiver() as send:
            for row in partition:
                send(row)

    df.foreachPartition(send_partition)


@dataclass(frozen=True)
class FolderReceiver:
    """A receiver that writes rows to a shared folder (a URI or absolute path) and deduplicates by key on read."""

    folder: str
    schema: StructType
    keys: Sequence[str]

    @contextmanager
    def __call__(self) -> Iterator[RowSender]:
        file_system, folder = pyarrow.fs.FileSystem.from_uri(_to_arrow_uri(self.folder))
        file_system.create_dir(folder)
        file_name = f"{uuid4().hex}.parquet"
        arrow_schema = to_arrow_schema(self.schema)
        buffer: list[Row] = []

        # Spark ignores dot-prefixed files, so the file stays hidden until it is complete and renamed.
        with pq.ParquetWriter(
            f"{folder}/.{file_name}", arrow_schema, filesystem=file_system
        ) as writer:

            def flush() -> None:
                if buffer:
                    writer.write_table(
                        pa.table(
                            [list(values) for values in zip(*buffer)],
                            schema=arrow_schema,
                        )
                    )
                    buffer.clear()

            def send(row: Row) -> None:
                buffer.append(row)
                if len(buffer) == _ROWS_PER_WRITE:
                    flush()

            yield send
            flush()
        file_system.move(f"{folder}/.{file_name}", f"{folder}/{file_name}")

    def held_rows(self, spark: SparkSession) -> DataFrame:
        """Return the rows received so far, deduplicated to the latest delivery for each key."""
        df = read_or_empty(spark, self.folder, self.schema)
        if not df.inputFiles():
            return df
        value_cols = [name for name in self.schema.names if name not in self.keys]
        latest_values = [
            max_by(name, "_metadata.file_modification_time").alias(name)
            for name in value_cols
        ]
        return (
            df.groupBy(*self.keys).agg(*latest_values).select(*self.schema.names)
            if latest_values
            else df.distinct()
        )


def _to_arrow_uri(location: str) -> str:
    """Convert a location to an Arrow URI, escaping special characters and mapping Hadoop's "s3a" scheme to "s3"."""
    uri = (
        f"file:{location}"
        if location.startswith("/")
        else re.sub("^s3a:", "s3:", location)
    )
    return quote(uri, safe="/:@")
