"""Detect verbatim or lightly edited benchmark items in documents.

A window of each item's size slides over every text one word at a time, producing a 64-bit SimHash of its
shingles. An index over the four 16-bit blocks of the item fingerprints returns all candidates within a Hamming
radius (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", CVPR 2012).
Candidates are then verified with the exact weighted Jaccard similarity of item and passage.

Tasks load one part of the benchmark at a time, and the texts are scanned once per part.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tallymill.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    get_list_lengths,
    iter_chunk_slices,
    concat_ranges,
)
from tallymill.llm.corpus import document_key, read_corpus, use_small_batches
from tallymill.llm.words import ALPHANUMERIC, Words, shingle_hashes
from tallymill.operators.joins import lookup_join
from tallymill.operators.sets import union_by_name
from tallymill.workspace import materialize

SHINGLE_WORDS = 2
HAMMING_RADIUS = 11
MIN_SIMILARITY = 0.6
PART_BYTES = 128 * 2**20

_BLOCKS, _BLOCK_VALUES = 4, 2**16
_SIZE_BITS = 3
_WINDOWS_PER_ITEM = 2
# Each shingle is stored with its item and, in the worst case, again with its weight.
_SHINGLE_BYTES = 24
_WINDOWS_PER_BATCH = 2**13
_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "similarity": pa.float64(),
    }
)


class HammingIndex:
    """Index of 64-bit fingerprints that finds all entries within ``radius`` bits of a query.

    A matching pair differs by at most ``radius // 4`` bits in at least one of its four blocks. A lookup table
    per block checks in constant time whether any indexed value is that close, which rules out most queries.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self.tables = []
        flip_masks = _build_flip_masks(radius)
        for block in _split_into_blocks(fingerprints):
            neighbors = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(neighbors, minlength=_BLOCK_VALUES)
            postings = (np.argsort(neighbors, kind="stable") // len(flip_masks)).astype(
                np.min_scalar_type(len(block))
            )
            self.tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), postings)
            )

    @staticmethod
    def entry_bytes(radius: int) -> int:
        """Return the maximum number of bytes that one fingerprint adds to the lookup tables."""
        return _BLOCKS * len(_build_flip_masks(radius)) * np.dtype(np.uint32).itemsize

    def search(self, fingerprints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (query index, entry index) pairs within the radius, once per matching block."""
        for block, (has_postings, offsets, postings) in zip(
            _split_into_blocks(fingerprints), self.tables
        ):
            query_idx = np.flatnonzero(has_postings.take(block))
            starts = offsets.take(block[query_idx])
            counts = offsets[1:].take(block[query_idx]) - starts
            query_idx = query_idx.repeat(counts)
            entry_idx = postings[concat_ranges(starts, counts)]
            within_radius = (
                np.bitwise_count(fingerprints[query_idx] ^ self.fingerprints[entry_idx])
                <= self.radius
            )
            yield from zip(
                query_idx[within_radius].tolist(), entry_idx[within_radius].tolist()
            )


class Benchmark:
    """Benchmark items to exclude from training, from a table of any size with ``item_id`` and ``text``.

    Words are lowercased runs of letters, digits and non-ASCII characters. Shingles are weighted by inverse document
    frequency (IDF) across items, which downweights question templates. A passage of an item's length
    matches if their weighted Jaccard similarity is at least ``min_similarity``.

    Verbatim copies are always detected. An edited copy is detected if one of its windows is within ``radius`` bits.
    Items that are null or shorter than a shingle never match, and duplicate items count once. Items are hash
    partitioned into parts of about ``part_bytes`` of task memory, including the index. This never affects the result.
    """

    def __init__(
        self,
        items: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        radius: int = HAMMING_RADIUS,
        min_similarity: float = MIN_SIMILARITY,
        part_bytes: int = PART_BYTES,
    ):
        if shingle_words < 1 or part_bytes < 1 or radius < 0:
            raise ValueError(
                "shingle_words and part_bytes must be positive, and radius not negative"
            )
        use_small_batches(items.sparkSession)
        self._width = shingle_words
        self._radius = radius
        self._min_similarity = min_similarity
        distinct_items = items.select(
            col("item_id").cast("long"), make_valid_utf8("text").alias("text")
        ).distinct()
        shingles = _shingle_lists("text", shingle_words).alias("shingles")
        self._items = materialize(
            distinct_items.select("item_id", shingles, xxhash64("*").alias("lot")),
            "items",
        )

        self._n_items, n_shingles = self._items.agg(
            count("*"), zeroifnull(F.sum(F.size("shingles")))
        ).first()
        total_bytes = (
            self._n_items * _WINDOWS_PER_ITEM * HammingIndex.entry_bytes(radius)
            + n_shingles * _SHINGLE_BYTES
        )
        self.n_parts = total_bytes // part_bytes + 1
        shared_shingles = (
            _explode_distinct_shingles(self._items)
            .groupBy("shingle")
            .count()
            .filter(col("count") > 1)
        )
        self._shared = materialize(shared_shingles, "shared-shingles", like=self._items)

    def search(self, documents: DataFrame, *columns: str) -> DataFrame:
        """Return each row's ``columns`` as a ``document`` struct, with ``matches`` sorted best first, then by item.

        Each matched item reports its most similar passage, the earliest on ties, as ``item_id``,
        ``first_word`` (zero-based), ``n_words`` and ``similarity``. Null and empty texts have no matches.
        A single part needs no shuffle; with multiple parts, matches are aggregated and joined back to the rows.
        """
        keyed_df = documents.select(
            struct(*columns).alias("document"), document_key().alias("key"), "text"
        )
        if self.n_parts == 1:
            return keyed_df.select(
                "document",
                _sort_matches(self._part(0).matches("text")).alias("matches"),
            )
        part_dfs = (
            keyed_df.select("key", explode(self._part(part).matches("text")))
            for part in range(self.n_parts)
        )
        matches_df = union_by_name(
            materialize(df, "benchmark-hits") for df in part_dfs
        ).toDF("key", "match")
        grouped_df = matches_df.groupBy("key").agg(
            _sort_matches(collect_set("match")).alias("matches")
        )
        joined_df = lookup_join(
            keyed_df.drop("text"), materialize(grouped_df, "matches"), ["key"], "left"
        )
        return joined_df.select(
            "document", coalesce("matches", array()).alias("matches")
        )

    def _part(self, part_index: int) -> "_Part":
        part_df = self._items.filter(pmod("lot", self.n_parts) == part_index)
        items = part_df.toArrow()
        shared_shingles = (
            self._shared.join(_explode_distinct_shingles(part_df), "shingle", "semi")
            .toArrow()
            .sort_by("shingle")
        )
        return _Part(
            ids=items["item_id"].to_pylist(),
            shingles=flatten_lists(items["shingles"].combine_chunks()),
            bounds=lengths_to_offsets(
                get_list_lengths(items["shingles"].combine_chunks())
            ),
            shared=shared_shingles["shingle"].to_numpy(),
            weights=np.log1p(
                self._n_items / np.append(shared_shingles["count"].to_numpy(), 1)
            ),
            width=self._width,
            radius=self._radius,
            min_similarity=self._min_similarity,
        )


@dataclass(frozen=True)
class _Part:
    """A partition of benchmark items that a task loads into memory, with their ``shingles`` in one flat array.

    ``weights`` holds the IDF weights of the ``shared`` shingles, which occur in multiple items across the whole
    benchmark, followed by the default weight for all other shingles.
    """

    ids: list[int | None]
    shingles: np.ndarray
    bounds: np.ndarray
    shared: np.ndarray
    weights: np.ndarray
    width: int
    radius: int
    min_similarity: float

    def matches(self, text_col: str) -> Column:
        @arrow_udf(
            "array<struct<item_id: long, first_word: long, n_words: long, similarity: double>>"
        )
        def benchmark_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            indexes = self._indexes()
            for texts in batches:
                row_matches = [
                    matches
                    for chunk in iter_chunk_slices(texts)
                    for matches in self._search(texts[chunk], indexes)
                ]
                flat_matches = pa.array(
                    [match for matches in row_matches for match in matches], _MATCH_TYPE
                )
                yield to_list_array(
                    lengths_to_offsets([len(matches) for matches in row_matches]),
                    flat_matches,
                )

        return benchmark_matches(make_valid_utf8(text_col))

    def _indexes(self) -> dict[int, tuple[HammingIndex, list[tuple[int, int]]]]:
        """Build a fingerprint index per window size, with the (item, offset) location of each entry.

        Sizes are rounded down by less than 20% to limit the number of distinct window sizes to scan.
        Each item is indexed by its first and last full window.
        """
        fingerprints = defaultdict(list)
        locations = defaultdict(list)
        for item, (start, stop) in enumerate(pairwise(self.bounds)):
            shingles = self.shingles[start:stop]
            dropped_bits = max(len(shingles).bit_length() - _SIZE_BITS, 0)
            if size := len(shingles) >> dropped_bits << dropped_bits:
                simhashes = compute_simhashes(
                    cumulative_bit_counts(shingles, size), size
                )
                for offset in {0, len(shingles) - size}:
                    fingerprints[size].append(simhashes[offset])
                    locations[size].append((item, offset))
        return {
            size: (
                HammingIndex(np.array(fingerprints[size]), self.radius),
                locations[size],
            )
            for size in locations
        }

    def _search(self, texts: pa.Array, indexes: dict) -> list[list[tuple]]:
        shingles, bounds = _compute_shingles(texts, self.width)
        candidates = set()
        for window_start, size, item, offset in _find_candidate_windows(
            shingles, indexes
        ):
            row = int(bounds.searchsorted(window_start, "right")) - 1
            if window_start + size <= bounds[row + 1] - self.width + 1:
                candidates.add((row, item, window_start - offset))

        best = [{} for _ in range(len(texts))]
        for row, item, aligned_start in sorted(candidates):
            item_shingles = self.shingles[self.bounds[item] : self.bounds[item + 1]]
            start = max(aligned_start, bounds[row])
            stop = min(
                aligned_start + len(item_shingles), bounds[row + 1] - self.width + 1
            )
            similarity = self._similarity(item_shingles, shingles[start:stop])
            if similarity >= self.min_similarity and (
                item not in best[row] or similarity > best[row][item][-1]
            ):
                best[row][item] = (
                    self.ids[item],
                    start - bounds[row],
                    stop - start + self.width - 1,
                    similarity,
                )
        return [list(matches.values()) for matches in best]

    def _similarity(self, item: np.ndarray, passage: np.ndarray) -> float:
        """Compute weighted Jaccard similarity of two shingle multisets. Passage-only shingles get the maximum weight."""
        shingles, inverse = np.unique(
            np.concatenate([item, passage]), return_inverse=True
        )
        counts = [
            np.bincount(idx, minlength=len(shingles))
            for idx in (inverse[: len(item)], inverse[len(item) :])
        ]
        left, right = (
            self.shared.searchsorted(shingles, side) for side in ("left", "right")
        )
        weights = self.weights[np.where((left < right) & (counts[0] > 0), left, -1)]
        return float(
            (weights * np.minimum(*counts)).sum()
            / (weights * np.maximum(*counts)).sum()
        )


def find_contamination(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the benchmark ``matches`` for each input row."""
    matches_df = benchmark.search(documents, "doc_id")
    return matches_df.select(
        "document.doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def decontaminate(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all columns and any remaining duplicates."""
    return (
        benchmark.search(documents, "*")
        .filter(F.size("matches") == 0)
        .select("document.*")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus document with the benchmark items it contains."""
    documents = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    return find_contamination(
        documents, Benchmark(read_corpus(spark, data_dir, "benchmark"))
    )


def cumulative_bit_counts(shingles: np.ndarray, max_window_size: int) -> np.ndarray:
    """Return prefix sums where row ``i`` counts, for each of the 64 bits, the shingles before ``i`` with it set.

    Counters use the narrowest type that fits a window and are summed several at a time as packed 64-bit integers.
    Overflows cancel out when two rows are subtracted using the same packing.
    """
    bit_counts = np.zeros((len(shingles) + 1, 64), np.min_scalar_type(max_window_size))
    bit_counts[1:] = np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64)
    np.cumsum(bit_counts.view(np.uint64), axis=0, out=bit_counts.view(np.uint64))
    return bit_counts


def compute_simhashes(bit_counts: np.ndarray, size: int) -> np.ndarray:
    """Compute the SimHash of each window of ``size`` shingles, setting the bits present in more than half of them."""
    window_counts = (
        bit_counts[size:].view(np.uint64) - bit_counts[:-size].view(np.uint64)
    ).view(bit_counts.dtype)
    return np.packbits(window_counts.ravel() > size // 2).view(np.uint64)


def _compute_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes, one starting at each word, and the word offset of each text."""
    words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC)
    return shingle_hashes(words.hashes(), width).view(np.int64), words.bounds


def _shingle_lists(text_col: str, width: int) -> Column:
    @arrow_udf("array<long>")
    def shingle_lists(texts: pa.Array) -> pa.Array:
        shingles, bounds = _compute_shingles(texts, width)
        counts = np.maximum(np.diff(bounds) - width + 1, 0)
        return to_list_array(
            lengths_to_offsets(counts), shingles[concat_ranges(bounds[:-1], counts)]
        )

    return shingle_lists(text_col)


def _explode_distinct_shingles(items: DataFrame) -> DataFrame:
    return items.select(explode(array_distinct("shingles")).alias("shingle"))


def _sort_matches(matches: Column) -> Column:
    sortable = transform(
        matches, lambda match: struct(-match.similarity, match.alias("match"))
    )
    return sort_array(sortable)["match"]


def _find_candidate_windows(
    shingles: np.ndarray, indexes: dict
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (start, size, item, item offset) for each window within the radius of an indexed fingerprint."""
    max_size = max(indexes, default=1)
    for batch_start in range(0, len(shingles), _WINDOWS_PER_BATCH):
        bit_counts = cumulative_bit_counts(
            shingles[batch_start : batch_start + _WINDOWS_PER_BATCH + max_size - 1],
            max_size,
        )
        for size, (index, locations) in indexes.items():
            for window_idx, entry_idx in index.search(
                compute_simhashes(bit_counts[: _WINDOWS_PER_BATCH + size], size)
            ):
                yield batch_start + window_idx, size, *locations[entry_idx]


def _build_flip_masks(radius: int) -> np.ndarray:
    """Return all XOR masks by which the closest block of a fingerprint within ``radius`` can differ."""
    masks = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    return masks[np.bitwise_count(masks) <= radius // _BLOCKS]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
