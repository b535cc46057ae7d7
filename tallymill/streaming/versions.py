"""A versioned Parquet table that is updated per batch and gives every reader a consistent snapshot.

Rows are stored in numbered part directories. Each version has a small manifest that lists its parts and is
written after them. The last `RETAINED_VERSIONS` versions stay readable. Expired manifest slots and unreferenced
part directories are reused, so storage does not grow with the number of batches.
"""

import json
from dataclasses import dataclass
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.columnar import write_and_reload
from tallymill.workspace import exists, read_note, write_text_file

RETAINED_VERSIONS = 4

# Raised by Hadoop file systems when reading a file that is being replaced or whose write was interrupted.
_PARTIAL_WRITE_EXCEPTIONS = (
    "ChecksumException",
    "EOFException",
    "FileNotFoundException",
    "RemoteFileChangedException",
)


@dataclass
class Versions:
    """A table's retained versions. ``parts`` maps each version's batch ID to its part numbers."""

    spark: SparkSession
    folder: str
    parts: dict[int, list[int]]

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "Versions":
        """Load the manifests, skipping a partially written one, which can only be in the oldest version's slot.

        Any other read error is raised, since that version's parts would otherwise look unused and be overwritten.
        """
        versions = cls(spark, folder, {})
        for manifest_path in map(versions._note, range(RETAINED_VERSIONS)):
            if exists(spark, manifest_path) and (
                manifest := _try_read_metadata(spark, manifest_path)
            ):
                versions.parts[manifest["batch"]] = manifest["parts"]
        return versions

    @property
    def latest(self) -> list[int]:
        """The parts of the latest version, oldest first."""
        return self.parts[max(self.parts)] if self.parts else []

    def holds(self, batch_id: int) -> bool:
        """Return True for a replay of the latest committed batch and False for the next batch; otherwise raise."""
        latest_batch_id = max(self.parts, default=-1)
        if batch_id - latest_batch_id not in (0, 1):
            raise ValueError(
                f"batch {batch_id} does not follow batch {latest_batch_id}, the newest in {self.folder}"
            )
        return batch_id == latest_batch_id

    def path(self, part: int) -> str:
        """Return the directory of a part."""
        return f"{self.folder}/part-{part}"

    def read(self, parts: list[int], schema: str) -> DataFrame:
        """Read the given parts, or return an empty DataFrame if there are none."""
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*map(self.path, parts))

    def add_part(self, df: DataFrame, reserved_parts: list[int]) -> int:
        """Write ``df`` to a part that is neither in a retained version nor reserved, and return its number."""
        used_parts = set(reserved_parts).union(*self.parts.values())
        part = next(number for number in count() if number not in used_parts)
        write_and_reload(df, self.path(part))
        return part

    def publish(self, batch_id: int, parts: list[int]) -> None:
        """Commit the parts as the latest version by writing its manifest."""
        write_text_file(
            self.spark,
            self._note(batch_id),
            json.dumps({"batch": batch_id, "parts": parts}),
        )

    def _note(self, batch_id: int) -> str:
        return f"{self.folder}/_version-{batch_id % RETAINED_VERSIONS}.json"


def _try_read_metadata(spark: SparkSession, location: str) -> dict | None:
    try:
        return json.loads(read_note(spark, location))
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getSimpleName()
            not in _PARTIAL_WRITE_EXCEPTIONS
        ):
            raise
        return None
