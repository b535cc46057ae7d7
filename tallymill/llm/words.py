"""Vectorized word splitting and hashing for batches of texts, without allocating a string per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tallymill.llm.batches import lengths_to_offsets

_SPACE = ord(" ")
_LOAD_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(_LOAD_BYTES + 1)], np.uint64
)
_LONG_WORD_BYTES = 48

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def _build_translation_table(word_chars: set[str]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps non-word ASCII characters to spaces."""
    return bytes(
        code if code > 127 or chr(code) in word_chars else _SPACE for code in range(256)
    ).lower()


NON_SPACE = _build_translation_table(set(map(chr, range(128))) - set(string.whitespace))
ALPHANUMERIC = _build_translation_table(set(string.ascii_letters + string.digits))
LETTERS = _build_translation_table(set(string.ascii_letters))


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts, stored as ``starts`` and ``lengths`` in a lowercased UTF-8 buffer.

    Text ``i`` starts at byte ``origins[i]`` and contains the words in the slice ``bounds[i]:bounds[i + 1]``.
    """

    data: bytes
    origins: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split texts into maximal runs of the translation table's word characters. Null texts have no words."""
        encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *encoded_texts, b" " * _LOAD_BYTES]).translate(
            translation_table
        )
        is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        text_offsets = lengths_to_offsets([len(text) + 1 for text in encoded_texts]) + 1
        return cls(
            data,
            text_offsets,
            np.searchsorted(starts, text_offsets),
            starts,
            boundaries[1::2] - boundaries[::2],
        )

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read ``lengths`` bytes (at most eight) from each start offset as a little-endian uint64."""
        strided_view = np.ndarray(
            len(self.data) - _LOAD_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, _LOAD_BYTES)]

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each selected word (all words by default)."""
        starts = self.starts[selection]
        lengths = self.lengths[selection]
        hashes = mix64(self.read(starts, lengths) + lengths.view(np.uint64) * _GOLDEN)
        pending_indices = np.flatnonzero(lengths > _LOAD_BYTES)
        for offset in range(_LOAD_BYTES, _LONG_WORD_BYTES, _LOAD_BYTES):
            remaining_bytes = lengths[pending_indices] - offset
            hashes[pending_indices] = mix64(
                hashes[pending_indices]
                ^ self.read(starts[pending_indices] + offset, remaining_bytes)
            )
            pending_indices = pending_indices[remaining_bytes > _LOAD_BYTES]
        for word_index, start, length in zip(
            pending_indices, starts[pending_indices], lengths[pending_indices]
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + length]
            )
        return hashes


def shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Combine word hashes into one hash per shingle of ``shingle_size`` consecutive words."""
    num_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    hashes = word_hashes[:num_shingles].copy()
    for offset in range(1, shingle_size):
        hashes *= _GOLDEN
        hashes += word_hashes[offset : offset + num_shingles]
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> np.uint64(31)
    return mixed
