"""Test that token files exactly match the tokenizer's output for each full document."""

import os
import random
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallymill.llm.token_files import (
    TokenSequences,
    TokenShard,
    read_token_files,
    token_file_digests,
    write_token_files,
)
from tests.llm.support import generate_words, table
from tests.support import query_duckdb, assert_rows, rows_of

TEXT_FRAGMENTS = [
    "it",
    "'s",
    "'",
    "É",
    "é",
    "́",
    "Σ",
    "İ",
    "12",
    "#",
    "😀",
    "<|endoftext|>",
    "\x00",
    "\x01",
    "\x1c",
]
TEXT_FRAGMENTS += [" ", " ", "  ", "\n", "\x0b", " ", " "]


def tokenizer_file(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def expected_rows(rows, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    return [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for (doc_id, _), start, ids in zip(
            rows, accumulate(map(len, encoded), initial=0), encoded
        )
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_round_trip_exactly(spark, tmp_path, name):
    rng = random.Random(0)
    output_dir = str(tmp_path / "with space 100%")
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(500)
    ]
    rows = [(None, "first"), (-5, None), *enumerate(texts), *[(600, "again")] * 3]
    rows += [(2**40, " ".join(generate_words(0, 30_000))), (2**41, "")]
    write_token_files(
        table(spark, rows[::-1]),
        output_dir,
        tokenizer_file(name),
        sequence_length=16,
        sequences_per_batch=5,
    )
    assert_rows(
        read_token_files(spark, output_dir), expected_rows(rows, tokenizer_file(name))
    )


def test_digests_match_tokenizer_on_generated_documents(spark, shop_dir):
    rows = rows_of(
        query_duckdb(shop_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    assert_rows(
        token_file_digests(spark, shop_dir),
        [row[:4] for row in expected_rows(rows, tokenizer_file())],
    )


def test_sequence_and_mask_reads_are_zero_copy(spark, tmp_path):
    rows = [(doc_id, " ".join(generate_words(doc_id, doc_id))) for doc_id in range(60)]
    output_dir = tmp_path / "tokens"
    write_token_files(
        table(spark, rows), str(output_dir), sequence_length=32, sequences_per_batch=3
    )
    files = sorted(output_dir.glob("*.arrow"))
    unmasked_tokens = []
    for file in files:
        shard, baseline_bytes = TokenShard(str(file)), pa.total_allocated_bytes()
        sequences = [shard[index] for index in reversed(range(len(shard)))][::-1]
        assert pa.total_allocated_bytes() <= baseline_bytes
        assert all(
            len(ids) == len(mask) == 32 and ids.dtype == np.uint16
            for ids, mask in sequences
        )
        assert all(mask.false_count == 0 for _, mask in sequences[:-1])
        assert pa.ipc.open_stream(file.read_bytes()[8:]).read_all().num_rows == len(
            shard
        )
        unmasked_tokens += [
            token for ids, mask in sequences for token in ids[mask.to_pylist()]
        ]
    assert len(files) > 1 and unmasked_tokens == [
        token for *_, ids in expected_rows(rows, tokenizer_file()) for token in ids
    ]


def test_indexes_sequences_and_document_boundaries_across_shards(spark, tmp_path):
    rows = [(doc_id, " ".join(generate_words(doc_id, doc_id))) for doc_id in range(60)]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        table(spark, rows), output_dir, sequence_length=32, sequences_per_batch=3
    )
    sequences, unmasked_tokens, end_offsets = TokenSequences(output_dir), [], []
    for index, (ids, mask) in enumerate(sequences):
        end_offsets += [
            len(unmasked_tokens) + end for end in sequences.document_ends(index)
        ]
        unmasked_tokens += list(ids[mask.to_pylist()])
    documents = [
        unmasked_tokens[start:end] for start, end in pairwise([0, *end_offsets])
    ]
    assert documents == [ids for *_, ids in expected_rows(rows, tokenizer_file())]
    assert index == len(sequences) - 1 and np.array_equal(sequences[-1][0], ids)


def test_heavily_duplicated_row_spans_multiple_shards(spark, tmp_path):
    write_token_files(
        spark.range(0, 4000, 1, 8).selectExpr("1L AS doc_id", "'a' AS text"),
        str(tmp_path / "tokens"),
    )
    assert len(list(tmp_path.glob("tokens/*.arrow"))) > 4
    assert_rows(
        read_token_files(spark, str(tmp_path / "tokens")).select("start"),
        [(2 * row,) for row in range(4000)],
    )


def test_empty_input_writes_no_shards_and_existing_dir_is_not_overwritten(
    spark, tmp_path
):
    write_token_files(table(spark, []), str(tmp_path / "tokens"))
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
    assert len(TokenSequences(str(tmp_path / "tokens"))) == 0
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, []), str(tmp_path / "tokens"))
