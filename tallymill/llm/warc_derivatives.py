"""Derive metadata (WAT) and plain-text (WET) records from WARC response records."""

import base64
import codecs
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from tallymill.llm.corpus import use_small_batches
from tallymill.llm.html_text import ParsedPage, parse_html
from tallymill.llm.warc import (
    RECORD_SCHEMA,
    digest,
    extract_header_field,
    parse_header_fields,
    get_first_values,
    build_record,
    read_warc,
    records_to_batches,
    batches_to_records,
    write_warc,
)

MAX_INFLATED_BYTES = 2**27

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_DEFAULT_WARC_DATE = "1970-01-01T00:00:00Z"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
# An HTML document must declare its charset within this many bytes.
_PRESCAN_BYTES = 1024
# Maps Python codec names to the supersets that browsers use instead (WHATWG Encoding Standard).
_CHARSET_OVERRIDES = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "euc_kr": "cp949",
    "shift_jis": "cp932",
}
# Maps the HTTP content encodings that are decompressed with Arrow to their Arrow codec names.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_DECOMPRESS_CHUNK_BYTES = 2**18


def derive_records(records_df: DataFrame) -> DataFrame:
    """Derive a metadata record from each response, plus a conversion record if it contains HTML or plain text.

    Both reference the response in WARC-Refers-To and copy its target URI, date and digests. The metadata is
    JSON containing all WARC and HTTP header fields, the digest verification results, and the page's title,
    meta tags and links. The conversion is the full visible text in UTF-8, which may be empty.

    Record IDs are deterministic, so reruns are reproducible and duplicate rows produce duplicate records. Other
    record types, rows with a null header and extra columns are ignored. Fields missing from a response are omitted,
    except the date, which defaults to the Unix epoch. If a body cannot be decompressed within `MAX_INFLATED_BYTES`,
    the conversion is skipped and the error is recorded in the metadata. No shuffle is required.
    """

    def derive_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return records_to_batches(
            record
            for header, block in batches_to_records(batches)
            for record in _derive_from_response(header, block)
        )

    use_small_batches(records_df.sparkSession)
    return records_df.select("header", "block").mapInArrow(
        derive_partition, RECORD_SCHEMA
    )


def build_derivatives(records_df: DataFrame, folder: str) -> DataFrame:
    """Write the derived records to a new folder and read them back with their source references and content."""
    write_warc(derive_records(records_df), folder)
    return read_warc(records_df.sparkSession, folder).select(
        extract_header_field("WARC-Type").alias("warc_type"),
        extract_header_field("WARC-Record-ID").alias("record_id"),
        extract_header_field("WARC-Refers-To").alias("refers_to"),
        extract_header_field("WARC-Target-URI").alias("target_uri"),
        extract_header_field("Source-Payload-Digest").alias("source_payload_digest"),
        extract_header_field("WARC-Block-Digest").alias("block_digest"),
        octet_length("block").cast("long").alias("content_length"),
        col("block").cast("string").alias("content"),
    )


def _derive_from_response(header: str, block: bytes) -> Iterator[tuple[str, bytes]]:
    warc_fields = parse_header_fields(header)
    warc_headers = get_first_values(warc_fields)
    if warc_headers.get("warc-type") != "response":
        return

    is_http = block.startswith(b"HTTP/")
    http_head, payload, *_ = (
        (*_HEADER_END_PATTERN.split(block, maxsplit=1), b"")
        if is_http
        else (b"", block)
    )
    status_line, _, http_header = http_head.decode("latin-1").partition("\n")
    http_fields = parse_header_fields(http_header)
    content_headers = get_first_values(http_fields) if is_http else warc_headers
    body = (
        _decode_chunked(payload)
        if "chunked" in content_headers.get("transfer-encoding", "").lower()
        else payload
    )

    metadata = {
        "WARC-Header-Metadata": warc_fields,
        "HTTP-Status-Line": status_line.strip(),
        "HTTP-Headers": http_fields,
        "Entity-Length": len(body),
        "Block-Digest-Verified": _verify_digest(
            warc_headers.get("warc-block-digest"), block
        ),
        "Payload-Digest-Verified": _verify_digest(
            warc_headers.get("warc-payload-digest"), body, payload
        ),
    }
    try:
        page = _parse_page(body, content_headers)
    except (zlib.error, OSError, ValueError) as error:
        page, metadata["Conversion-Error"] = None, str(error)
    if page:
        metadata["HTML-Metadata"] = {
            "Title": page.title,
            "Metas": page.metas,
            "Links": page.links,
        }

    source_key = warc_headers.get("warc-record-id") or header + digest(block)
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_key}#{warc_type}').urn}>"
        for warc_type in ("metadata", "conversion")
    }

    def build_header_fields(
        warc_type: str, concurrent_to: str | None, content_type: str
    ) -> dict[str, str | None]:
        return {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_ids[warc_type],
            "WARC-Date": warc_headers.get("warc-date", _DEFAULT_WARC_DATE),
            "WARC-Target-URI": warc_headers.get("warc-target-uri"),
            "WARC-Refers-To": warc_headers.get("warc-record-id"),
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Truncated": (
                warc_headers.get("warc-truncated")
                if warc_type == "conversion"
                else None
            ),
            "Source-Block-Digest": warc_headers.get("warc-block-digest")
            or digest(block),
            "Source-Payload-Digest": warc_headers.get("warc-payload-digest")
            or digest(body),
            "Content-Type": content_type,
        }

    yield build_record(
        build_header_fields(
            "metadata", page and record_ids["conversion"], "application/json"
        ),
        json.dumps(metadata).encode(),
    )
    if page:
        yield build_record(
            build_header_fields("conversion", None, "text/plain; charset=utf-8"),
            page.text.encode(errors="replace"),
        )


def _verify_digest(declared_digest: str | None, *candidates: bytes) -> bool | None:
    """Check whether a Base32 or hex digest matches any candidate. Return None if it is missing or unsupported."""
    algorithm, _, expected = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual_digests = (hashlib.new(algorithm, data).digest() for data in candidates)
    return any(
        expected.rstrip("=")
        in (raw.hex(), base64.b32encode(raw).decode().lower().rstrip("="))
        for raw in actual_digests
    )


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding, if present. Some crawlers dechunk the body but keep the header."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(payload, offset):
        offset = min(size_match.end() + int(size_match[1], 16), len(payload))
        chunks.append(payload[size_match.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else payload


def _parse_page(body: bytes, headers: dict[str, str]) -> ParsedPage | None:
    content_type = headers.get("content-type", _HTML_TYPES[0])
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None
    text = _decode_text(
        _decompress_body(body, headers.get("content-encoding", "").lower()),
        content_type,
    )
    return parse_html(text) if media_type in _HTML_TYPES else ParsedPage(text)


def _decompress_body(body: bytes, content_encoding: str) -> bytes:
    """Decode a body's content encodings in reverse, since they are listed in the order they were applied."""
    for encoding in reversed(content_encoding.replace(",", " ").split()):
        if len(body := _decompress(body, encoding)) > MAX_INFLATED_BYTES:
            raise ValueError(
                f"the body unpacks to more than {MAX_INFLATED_BYTES} bytes"
            )
    return body


def _decompress(compressed: bytes, encoding: str) -> bytes:
    """Decode one content encoding, stopping shortly after the output exceeds `MAX_INFLATED_BYTES`."""
    if encoding == "identity":
        return compressed
    if encoding in _ARROW_CODECS:
        stream = pa.CompressedInputStream(
            pa.BufferReader(compressed), _ARROW_CODECS[encoding]
        )
        chunks = iter(partial(stream.read, _DECOMPRESS_CHUNK_BYTES), b"")
        return b"".join(
            islice(chunks, MAX_INFLATED_BYTES // _DECOMPRESS_CHUNK_BYTES + 1)
        )
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"the content coding {encoding} is not supported")
    try:
        return zlib.decompressobj(32 + zlib.MAX_WBITS).decompress(
            compressed, MAX_INFLATED_BYTES + 1
        )
    except zlib.error:
        if encoding != "deflate":
            raise
        # Many servers send raw deflate data without the zlib wrapper.
        return zlib.decompressobj(-zlib.MAX_WBITS).decompress(
            compressed, MAX_INFLATED_BYTES + 1
        )


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode a body using its byte order mark, falling back to the first usable declared charset, then UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    if not body.startswith(codecs.BOM_UTF8):
        # Ignore in-page UTF-16 declarations: if one is readable as single-byte text, the page is not UTF-16.
        page_charsets = _CHARSET_PATTERN.findall(
            body[:_PRESCAN_BYTES].decode("latin-1")
        )
        for label in _CHARSET_PATTERN.findall(content_type) + [
            charset for charset in page_charsets if "utf-16" not in charset.lower()
        ]:
            try:
                codec_name = codecs.lookup(label).name
                return body.decode(
                    _CHARSET_OVERRIDES.get(codec_name, codec_name), "replace"
                )
            except (LookupError, UnicodeError):
                continue
    return body.decode("utf-8-sig", "replace")
