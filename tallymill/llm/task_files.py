"""Read and write files directly from tasks, for formats that Spark has no writer for.

Locations must be URIs that PyArrow can open from every executor: a mounted folder, HDFS or an object store.
"""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tallymill.workspace import exists, qualify_path


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified URI. Fail if it exists, to keep stale files out of the output."""
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    uri = qualify_path(spark, folder)
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(path)
    return uri


def partition_file_name(extension: str) -> str:
    """Return the file name for the current task's partition, zero-padded to sort in partition order."""
    return f"part-{TaskContext.get().partitionId():07d}.{extension}"


@contextmanager
def published(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a hidden temporary file, and rename it to ``name`` once the write succeeds.

    Readers never see a partial file. A failed task leaves no visible output, and a task that runs twice
    overwrites its own file.
    """
    file_system, path = _resolve_filesystem(folder)
    temp_path = posixpath.join(path, f".{name}.{TaskContext.get().taskAttemptId()}")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, posixpath.join(path, name))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access. Files in a mounted folder are memory-mapped for zero-copy reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def read_small_table(folder: str) -> pa.Table:
    """Read an entire Parquet folder into an Arrow table without using Spark."""
    file_system, path = _resolve_filesystem(folder)
    return pq.read_table(path, filesystem=file_system)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, rest = uri.partition(":")
    if scheme == "file" or not colon or "/" in scheme:
        return fs.LocalFileSystem(use_mmap=True), posixpath.abspath(
            uri.removeprefix("file:")
        )
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
