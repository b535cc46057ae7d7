"""Write and read token IDs as Arrow files of fixed-length, packed sequences for training.

A folder contains one shard per range of document IDs, plus a shard manifest. Each shard is an Arrow IPC
file: a stream of record batches with a footer that stores their offsets. Each row is one sequence:

- ``input_ids``: a fixed-size list of the narrowest unsigned type that fits the vocabulary
- ``attention_mask``: a fixed-size list of booleans, false for the padding in a shard's last sequence
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence and their end offsets

Documents are packed contiguously, each terminated by the EOS token. All batches except a shard's last have
the same row count, so a sequence can be located by index and read zero-copy from the memory-mapped file.
"""

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from tallymill.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    get_list_lengths,
    get_parent_indices,
    iter_chunk_slices,
)
from tallymill.llm.corpus import read_corpus, use_small_batches
from tallymill.llm.task_files import (
    create_folder,
    open_file,
    partition_file_name,
    published,
    read_small_table,
)
from tallymill.operators.layout import (
    choose_partition_count,
    get_planned_partition_count,
)
from tallymill.sources.records import table_from_list
from tallymill.workspace import qualify_path, new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256

_MANIFEST = "_manifest"
_MAX_OPEN_SHARDS = 256
_SHARD_SCHEMA = "file string, n_sequences long, n_tokens long, n_documents long"
_TEXT_BYTES_PER_BATCH = 10 * 2**20
_WORD_CACHE_SIZE = 1_500_000
_WORDS_PER_BATCH = 200
_WORD_SEPARATOR = "\x01"
# Used to detect whitespace-sensitive tokenizers, for which per-word and full-text encoding differ.
_PROBE_TEXTS = [
    "one two  three\tfour\nfive \r\n six\x0bseven\x0c8",
    " lead, trail ",
    "it 's 1 2 . . e ́ Σ aΣ b",
]


class TokenShard:
    """Random-access reader for the training sequences in one shard. Does not require a Spark session."""

    def __init__(self, path: str):
        self._reader = pa.ipc.open_file(open_file(path))
        self._rows_per_batch = self._reader.get_batch(0).num_rows

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return (
            last_batch_index * self._rows_per_batch
            + self._reader.get_batch(last_batch_index).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token IDs and attention mask as zero-copy views of the file."""
        batch, row_index = self._place(index)
        return (
            batch["input_ids"][row_index].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row_index].values,
        )

    def document_ends(self, index: int) -> np.ndarray:
        """Return the document end offsets in a sequence, for masking cross-document attention."""
        batch, row_index = self._place(index)
        return batch["doc_ends"][row_index].values.to_numpy(zero_copy_only=True)

    def documents(self) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        """Yield the document IDs and token IDs of the documents that end in each batch."""
        pending_tokens = []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            sequence_starts = (
                get_parent_indices(get_list_lengths(batch["doc_ends"]))
                * batch["input_ids"].type.list_size
            )
            doc_ends = (
                sum(map(len, pending_tokens))
                + sequence_starts
                + flatten_lists(batch["doc_ends"])
            )
            pending_tokens.append(flatten_lists(batch["input_ids"]))
            if len(doc_ends):
                token_ids = np.concatenate(
                    pending_tokens, dtype=np.int32, casting="unsafe"
                )
                pending_tokens = [token_ids[doc_ends[-1] :]]
                yield batch["doc_ids"].flatten(), to_list_array(
                    np.append(0, doc_ends), token_ids[: doc_ends[-1]]
                )

    def _place(self, index: int) -> tuple[pa.RecordBatch, int]:
        batch_index, row_index = divmod(range(len(self))[index], self._rows_per_batch)
        return self._reader.get_batch(batch_index), row_index


class TokenSequences:
    """Like `TokenShard`, but with a global index across all shards in a folder. Shards are opened lazily."""

    def __init__(self, folder: str):
        manifest = read_small_table(f"{folder}/{_MANIFEST}").sort_by("file")
        self._files = [f"{folder}/{name}" for name in manifest["file"].to_pylist()]
        self._bounds = lengths_to_offsets(manifest["n_sequences"].to_numpy())
        self._opened = lru_cache(_MAX_OPEN_SHARDS)(TokenShard)

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        shard, local_index = self._place(index)
        return shard[local_index]

    def document_ends(self, index: int) -> np.ndarray:
        """Return the document end offsets in a sequence."""
        shard, local_index = self._place(index)
        return shard.document_ends(local_index)

    def _place(self, index: int) -> tuple[TokenShard, int]:
        index = range(len(self))[index]
        shard_index = self._bounds.searchsorted(index, "right") - 1
        return self._opened(self._files[shard_index]), index - self._bounds[shard_index]


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = EOS_TOKEN_ID,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_batch: int = SEQUENCES_PER_BATCH,
) -> None:
    """Tokenize each row's full text and write the token IDs to a new folder in ascending ``doc_id`` order.

    ``tokenizer_file`` is a Hugging Face tokenizers file and defaults to `TOKENIZER_FILE` in $TOKENIZER_DIR.
    ``end_id`` is the only special token added, and the only token emitted for null or empty text. Null IDs
    sort first. Rows with duplicate IDs are all written, with a hash of the text as the tiebreaker. Other
    columns are ignored, and empty input produces no shards.
    """
    spark = documents_df.sparkSession
    use_small_batches(spark)
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ).read_text("utf-8")
    # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": definition})
    folder = create_folder(spark, folder)

    # Include the source partition ID in the range key so that heavily duplicated rows span multiple shards.
    keyed_df = documents_df.select(
        "doc_id",
        xxhash64("text").alias("tie"),
        spark_partition_id().alias("origin"),
        "text",
    )
    sort_cols = keyed_df.columns[:-1]
    num_shards = max(
        get_planned_partition_count(documents_df), choose_partition_count(documents_df)
    )
    sorted_df = keyed_df.repartitionByRange(
        num_shards, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    write_partition = partial(
        _write_shard,
        folder,
        tokenizer_broadcast,
        end_id,
        sequence_length,
        sequences_per_batch,
    )
    texts_df = sorted_df.select("doc_id", make_valid_utf8("text").alias("text"))
    texts_df.mapInArrow(write_partition, _SHARD_SCHEMA).repartition(1).write.parquet(
        f"{folder}/{_MANIFEST}"
    )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids``.

    ``start`` is the global token offset. The checksum is computed over the token IDs as little-endian uint32.
    """
    manifest_df = spark.read.schema(_SHARD_SCHEMA).parquet(
        f"{folder}/{_MANIFEST}/part-*"
    )
    token_counts = dict(sorted(manifest_df.select("file", "n_tokens").collect()))
    shard_offsets = list(
        zip(token_counts, accumulate(token_counts.values(), initial=0))
    )
    shards_df = (
        table_from_list(spark, shard_offsets, "file string, start long")
        .coalesce(1)
        .repartition(max(len(shard_offsets), 1))
    )
    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    return shards_df.mapInArrow(
        partial(_read_shards, qualify_path(spark, folder), with_ids), schema
    )


def build_token_digests(documents_df: DataFrame, folder: str) -> DataFrame:
    """Write token files with the default settings and read back a digest of each document."""
    write_token_files(documents_df, folder)
    return read_token_files(documents_df.sparkSession, folder, with_ids=False)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files for the full corpus and return each document's offset, token count and checksum."""
    documents_df = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    return build_token_digests(documents_df, new_scratch_path(spark, "tokens"))


class _Encoder:
    """Tokenizer wrapper that caches token IDs per distinct word if the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._words, self._ids = pa.array([], pa.string()), self._whole([])
        self._divider = self._whole([_WORD_SEPARATOR]).to_pylist()[0]
        has_pre_tokenizer = json.loads(definition)["pre_tokenizer"] is not None
        self._by_word = has_pre_tokenizer and self._word_by_word(
            pa.array(_PROBE_TEXTS)
        ).equals(self._whole(_PROBE_TEXTS))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.string()).fill_null("")
        return (
            self._word_by_word(texts)
            if self._by_word
            else self._whole(texts.to_pylist())
        )

    def _whole(self, texts: Iterable[str]) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        token_ids = [np.array(encoding.ids, np.int32) for encoding in encodings]
        return to_list_array(
            lengths_to_offsets([len(ids) for ids in token_ids]),
            np.concatenate([np.empty(0, np.int32), *token_ids]),
        )

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        token_ids = self._recalled(words.dictionary).take(words.indices)
        return to_list_array(
            token_ids.offsets.to_numpy()[word_lists.offsets.to_numpy()],
            token_ids.values,
        )

    def _recalled(self, words: pa.Array) -> pa.ListArray:
        """Look up token IDs for distinct words. Cache misses are encoded and added to the cache if they fit."""
        match_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )

        word_batches = (
            uncached_words[start : start + _WORDS_PER_BATCH].to_pylist()
            for start in range(0, len(uncached_words), _WORDS_PER_BATCH)
        )
        token_ids = pa.concat_arrays([self._ids, *map(self._together, word_batches)])
        if len(token_ids) <= _WORD_CACHE_SIZE:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                token_ids,
            )
        return token_ids.take(cache_indices)

    def _together(self, words: list[str]) -> pa.ListArray:
        """Encode separator-joined words in one call, falling back to one call per word if separators are ambiguous."""
        token_ids = flatten_lists(
            self._whole([f" {_WORD_SEPARATOR} ".join([*words, ""])])
        )
        separator_indices = (
            np.flatnonzero(token_ids == self._divider)
            if len(self._divider) == 1
            else ()
        )
        if len(separator_indices) != len(words):
            return self._whole(words)
        return to_list_array(
            np.append(0, separator_indices - np.arange(len(separator_indices))),
            np.delete(token_ids, separator_indices),
        )


def _write_shard(
    folder: str,
    shared: Broadcast,
    end_id: int,
    length: int,
    rows_per_batch: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = shared.value.get("encoder") or shared.value.setdefault(
        "encoder", _Encoder(shared.value["definition"])
    )
    token_dtype = np.min_scalar_type(max(encoder.largest_id, end_id, 2**8))
    encoded_chunks = (
        (
            batch["doc_id"][chunk_slice].cast(pa.int64()),
            encoder.encode(batch["text"][chunk_slice]),
        )
        for batch in chain([first_batch], batches)
        for chunk_slice in iter_chunk_slices(batch["text"], _TEXT_BYTES_PER_BATCH)
    )
    manifest_entry = {
        "file": partition_file_name("arrow"),
        "n_sequences": 0,
        "n_tokens": 0,
        "n_documents": 0,
    }
    packed_batches = _pack_documents(
        encoded_chunks, token_dtype, end_id, length, rows_per_batch
    )
    first_packed_batch = next(packed_batches)
    with published(folder, manifest_entry["file"]) as stream, pa.ipc.new_file(
        stream, first_packed_batch.schema
    ) as writer:
        for batch in chain([first_packed_batch], packed_batches):
            writer.write_batch(batch)
            manifest_entry["n_sequences"] += len(batch)
            manifest_entry["n_tokens"] += batch["attention_mask"].flatten().true_count
            manifest_entry["n_documents"] += len(batch["doc_ids"].flatten())
    yield pa.RecordBatch.from_pylist([manifest_entry])


def _pack_documents(
    encoded_chunks: Iterable[tuple[pa.Array, pa.ListArray]],
    token_dtype: np.dtype,
    end_id: int,
    length: int,
    rows_per_batch: int,
) -> Iterator[pa.RecordBatch]:
    """Concatenate EOS-terminated documents and split them into batches of fixed-length sequences."""
    token_ids = np.empty(0, token_dtype)
    doc_ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    tokens_per_batch = length * rows_per_batch
    for chunk_doc_ids, token_lists in encoded_chunks:
        eos_offsets = np.cumsum(get_list_lengths(token_lists))
        doc_ends = np.append(
            doc_ends, len(token_ids) + eos_offsets + np.arange(1, len(eos_offsets) + 1)
        )
        token_ids = np.append(
            token_ids,
            np.insert(
                flatten_lists(token_lists).astype(token_dtype), eos_offsets, end_id
            ),
        )
        doc_ids = pa.concat_arrays([doc_ids, chunk_doc_ids])
        while len(token_ids) >= tokens_per_batch:
            num_docs = doc_ends.searchsorted(tokens_per_batch, "right")
            yield _build_sequence_batch(
                token_ids[:tokens_per_batch],
                doc_ends[:num_docs],
                doc_ids[:num_docs],
                end_id,
                length,
            )
            token_ids = token_ids[tokens_per_batch:]
            doc_ends = doc_ends[num_docs:] - tokens_per_batch
            doc_ids = doc_ids[num_docs:]
    if len(token_ids):
        yield _build_sequence_batch(token_ids, doc_ends, doc_ids, end_id, length)


def _build_sequence_batch(
    token_ids: np.ndarray,
    doc_ends: np.ndarray,
    doc_ids: pa.Array,
    pad_id: int,
    length: int,
) -> pa.RecordBatch:
    padded_ids = np.pad(
        token_ids, (0, -len(token_ids) % length), constant_values=pad_id
    )
    list_offsets = doc_ends.searchsorted(
        np.arange(0, len(padded_ids) + 1, length), "right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded_ids, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded_ids)) < len(token_ids), length
            ),
            "doc_ids": to_list_array(list_offsets, doc_ids),
            "doc_ends": to_list_array(
                list_offsets, ((doc_ends - 1) % length + 1).astype(np.int32)
            ),
        }
    )


def _read_shards(
    folder: str, with_ids: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        global_offset = shard["start"]
        for doc_ids, token_lists in TokenShard(f"{folder}/{shard['file']}").documents():
            token_ids, offsets = flatten_lists(token_lists).astype(
                "<u4"
            ), lengths_to_offsets(get_list_lengths(token_lists))
            checksums = np.array(
                [zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets)]
            )
            columns = dict(
                doc_id=doc_ids,
                start=global_offset + offsets[:-1],
                n_tokens=np.diff(offsets),
                ids_crc32=checksums,
            )
            yield pa.record_batch(
                columns | {"ids": token_lists} if with_ids else columns
            )
            global_offset += len(token_ids)
