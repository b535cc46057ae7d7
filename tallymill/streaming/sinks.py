"""Streaming sinks. Spark replays the uncommitted batch after a restart, so all file-based sinks are idempotent."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, max_by, struct, to_json
from pyspark.sql.streaming import DataStreamWriter

from tallymill.session import ADAPTIVE, settings
from tallymill.streaming.versions import Versions
from tallymill.workspace import stored_bytes

MAX_PARTS = 8


def append_to_folder(df: DataFrame, folder: str) -> DataStreamWriter:
    """Return a writer that appends each batch to a Parquet directory. Readers see only committed batches."""
    return df.writeStream.outputMode("append").format("parquet").option("path", folder)


def append_to_console(df: DataFrame) -> DataStreamWriter:
    """Return a writer that prints rows as JSON lines (binary as Base64), fetching one partition at a time."""

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        for (line,) in batch_df.select(
            to_json(struct("*"), {"ignoreNullFields": "false"})
        ).toLocalIterator():
            print(line)

    return df.writeStream.outputMode("append").foreachBatch(print_batch)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, updated by a streaming aggregation. Null is a valid key.

    Each batch writes only its changed rows as a new part, and `read` returns the latest record for each key.
    Above ``max_parts``, the newest parts are compacted. An older part is included only once it is no larger than
    the newer ones combined, so a full rewrite happens only after about as many rows have changed as the table holds.
    """

    folder: str
    schema: str
    key: str
    max_parts: int = MAX_PARTS

    def writer(self, aggregated_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the aggregation's new and changed rows in each batch."""

        def upsert_batch(changes: DataFrame, batch_id: int) -> None:
            # Stateful queries disable adaptive query execution, without which Spark ignores the rebalance hint.
            with settings(changes.sparkSession, {ADAPTIVE: True}):
                self.upsert(changes, batch_id)

        return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a snapshot as of the last committed batch. It remains valid for the next few batches."""
        versions = Versions.of(spark, self.folder)
        return self._newest_rows(versions, versions.latest).drop("_batch")

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys and update those with existing keys."""
        versions = Versions.of(changes.sparkSession, self.folder)
        if versions.holds(batch_id):
            # A replayed batch must still be evaluated, or the aggregation state does not advance.
            changes.write.format("noop").mode("append").save()
            return
        versioned_changes = changes.withColumn(
            "_batch", lit(batch_id).cast("bigint")
        ).hint("rebalance")
        parts = [*versions.latest, versions.add_part(versioned_changes, [])]
        if len(parts) > self.max_parts:
            sizes = [
                stored_bytes(versions.spark, versions.path(part)) for part in parts
            ]
            compaction_start = next(
                (
                    index
                    for index, size in enumerate(sizes[:-1])
                    if size <= sum(sizes[index + 1 :])
                ),
                -2,
            )
            parts[compaction_start:] = [
                versions.add_part(
                    self._newest_rows(versions, parts[compaction_start:]), parts
                )
            ]
        versions.publish(batch_id, parts)

    def _newest_rows(self, versions: Versions, parts: list[int]) -> DataFrame:
        df = versions.read(parts, f"{self.schema}, _batch bigint")
        if len(parts) < 2:
            return df
        latest_values = [
            max_by(name, "_batch").alias(name)
            for name in df.columns
            if name != self.key
        ]
        return df.groupBy(self.key).agg(*latest_values).select(df.columns)


@dataclass(frozen=True)
class RunningTotals:
    """Running totals for a low-cardinality key, fully rewritten by each batch and sorted by descending total.

    The ``schema`` has two columns, the key and the total.
    """

    folder: str
    schema: str

    def writer(
        self, df: DataFrame, compute_totals: Callable[[DataFrame], DataFrame]
    ) -> DataStreamWriter:
        """Return a writer that aggregates each batch and commits the updated totals.

        ``compute_totals`` is any batch transformation, so unlike a streaming plan it may aggregate before joining.
        """
        return df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.add(compute_totals(batch_df), batch_id)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the totals as of the last committed batch. The snapshot remains valid for the next few batches."""
        versions = Versions.of(spark, self.folder)
        totals = versions.read(versions.latest, self.schema)
        return totals.orderBy(totals[1].desc())

    def add(self, batch_totals: DataFrame, batch_id: int) -> None:
        """Add a batch's totals to the running totals, unless the batch is already committed."""
        versions = Versions.of(batch_totals.sparkSession, self.folder)
        if not versions.holds(batch_id):
            previous_totals = versions.read(versions.latest, self.schema)
            key_col, total_col = previous_totals.columns
            updated_totals = (
                batch_totals.select(key_col, total_col)
                .union(previous_totals)
                .groupBy(key_col)
                .agg(F.sum(total_col).alias(total_col))
            )
            versions.publish(
                batch_id,
                [versions.add_part(updated_totals.orderBy(desc(total_col)), [])],
            )
