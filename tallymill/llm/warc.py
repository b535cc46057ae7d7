"""Read and write web archive (WARC, ISO 28500) files as DataFrames.

Each record is a row with a ``header`` (the raw header lines, starting at "WARC/1.1") and a content ``block``.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, regexp_extract

from tallymill.llm.batches import CHUNK_BYTES
from tallymill.llm.corpus import use_small_batches
from tallymill.llm.task_files import (
    create_folder,
    open_file,
    partition_file_name,
    published,
)

RECORD_SCHEMA = "header string, block binary"

_RECORD_ARROW_SCHEMA = pa.schema({"header": pa.string(), "block": pa.binary()})
_EXTENSIONS = {"metadata": "warc.wat.gz", "conversion": "warc.wet.gz"}
_GZIP_MAGIC, _GZIP_WINDOW_BITS = b"\x1f\x8b", 31
_FIELD_PATTERN = re.compile(r"^([^\s:]+):[ \t]*(.*(?:\n[ \t].*)*)", re.MULTILINE)
_LINE_BREAK_PATTERN = re.compile(r"[\r\n]+[ \t]*")


def extract_header_field(name: str, header: Column | str = "header") -> Column:
    """Extract the first value of a header field by case-insensitive name, or null if it is missing or empty."""
    return nullif(
        regexp_extract(header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def parse_header_fields(header: str) -> list[tuple[str, str]]:
    """Parse a WARC or HTTP header into ordered (name, value) pairs, unfolding continuation lines."""
    return [
        (name, _unfold_header_value(value.strip()))
        for name, value in _FIELD_PATTERN.findall(header)
    ]


def get_first_values(fields: list[tuple[str, str]]) -> dict[str, str]:
    """Map each lowercased field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def digest(data: bytes, algorithm: str = "sha1") -> str:
    """Return a digest as ``algorithm:value``, using the conventional Base32 encoding."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, data).digest()).decode()}"


def build_record(fields: Mapping[str, str | None], block: bytes) -> tuple[str, bytes]:
    """Build a record from the non-null fields, adding the block digest and content length."""
    header_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {_unfold_header_value(value)}\r\n"
        for name, value in header_fields.items()
        if value is not None
    ]
    return "".join(["WARC/1.1\r\n", *lines]), block


def records_to_batches(
    records: Iterable[tuple[str, bytes]],
) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches, flushing once a batch reaches `CHUNK_BYTES`."""
    buffer, buffered_bytes = [], 0
    for header, block in records:
        buffer.append({"header": header, "block": block})
        buffered_bytes += len(header) + len(block)
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_ARROW_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_ARROW_SCHEMA)


def batches_to_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield records from Arrow batches, skipping rows with a null header and treating null blocks as empty."""
    for batch in batches:
        for header, block in zip(batch["header"].to_pylist(), batch["block"]):
            if header is not None:
                yield header, block.as_py() or b""


def write_warc(records_df: DataFrame, folder: str, compression_level: int = 1) -> None:
    """Write records to a new folder, each as a separate gzip member so that readers can seek to any record.

    Each partition writes up to three files: one for metadata records, one for conversions and one for the rest.
    """
    use_small_batches(records_df.sparkSession)
    write_partition = partial(
        _write_files, create_folder(records_df.sparkSession, folder), compression_level
    )
    records_df.select("header", "block").mapInArrow(
        write_partition, "file string"
    ).write.format("noop").mode("append").save()


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the records of all WARC files in a folder, gzipped or uncompressed.

    Each file is streamed record by record in one task. A corrupt file fails the job with its path in the error.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files_df.select("path").mapInArrow(_read_files, RECORD_SCHEMA)


def _unfold_header_value(value: str) -> str:
    return (
        _LINE_BREAK_PATTERN.sub(" ", value) if "\n" in value or "\r" in value else value
    )


def _write_files(
    folder: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    streams = {}
    with ExitStack() as stack:
        for header, block in batches_to_records(batches):
            file_name = partition_file_name(
                _EXTENSIONS.get(
                    get_first_values(parse_header_fields(header)).get("warc-type"),
                    "warc.gz",
                )
            )
            if file_name not in streams:
                streams[file_name] = stack.enter_context(published(folder, file_name))
            streams[file_name].write(
                zlib.compress(
                    b"%s\r\n%s\r\n\r\n" % (header.encode(), block),
                    level,
                    _GZIP_WINDOW_BITS,
                )
            )
    yield pa.record_batch({"file": pa.array(streams.keys(), pa.string())})


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as file:
            is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
            file.seek(0)
            try:
                stream = (
                    gzip.GzipFile(fileobj=file)
                    if is_gzipped
                    else io.BufferedReader(file)
                )
                yield from records_to_batches(_parse_records(stream))
            except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
                raise ValueError(f"{path} is no sound WARC file: {error}") from error


def _parse_records(stream: BinaryIO) -> Iterator[tuple[str, bytes]]:
    while version_line := stream.readline():
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version_line[:20]!r}")
        header_lines = [version_line]
        while (line := stream.readline()).strip(b"\r\n"):
            header_lines.append(line)
        header = b"".join(header_lines).decode(errors="replace")
        content_length = int(
            get_first_values(parse_header_fields(header)).get("content-length", "")
        )
        if len(block := stream.read(content_length)) != content_length:
            raise ValueError("the last record is cut short")
        yield header, block
