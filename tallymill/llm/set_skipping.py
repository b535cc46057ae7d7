"""The task-local step of the Jaccard similarity join: find the matching set pairs within one tile of bounded size.

Uses both index-level and answer-level skipping from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in
Exact Set Similarity Join" (VLDB 2017). A set is a list of weighted tokens in a global order, rarest first.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallymill.llm.batches import (
    lengths_to_offsets,
    flatten_lists,
    get_list_lengths,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
)

# Exclusive upper bound on sizes and positions, so that two values can be packed into one sort key.
_SPAN = 2**31


def find_linked_rows(
    tile: pa.RecordBatch, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row, matching earlier rows, overlaps) for each row with matches. Rows must be sorted by ascending size.

    A pair is assigned to a tile by its first common token and its two slices, so it is emitted exactly once.
    Pairs within the same clique are already known to match and are skipped.
    """
    sizes, slices, cliques = (
        tile[name].to_numpy() for name in ("size", "slice", "clique")
    )
    is_diagonal = tile["low_slice"][0] == tile["high_slice"][0]
    vocabulary, tokens = np.unique(flatten_lists(tile["tokens"]), return_inverse=True)
    sets = _WeightedSets(
        get_list_lengths(tile["tokens"]),
        tokens,
        flatten_lists(tile["weights"]),
        len(vocabulary),
    )
    is_tile_token = flatten_lists(tile["homes"]) == tile["home"][0].as_py()
    index = _BlockIndex(sets, sizes, get_list_lengths(tile["homes"]), percent)
    calculator = _OverlapCalculator(sets)

    for row in range(1, len(tile)):
        candidates, first_common = index.probe(row)
        belongs_to_tile = is_tile_token[first_common] & (
            is_diagonal | (slices[candidates] != slices[row])
        )
        candidates = candidates[belongs_to_tile & (cliques[candidates] != cliques[row])]
        if len(candidates):
            overlaps = calculator.overlaps(row, candidates)
            is_match = overlaps >= _min_overlap(sizes[row], sizes[candidates], percent)
            if is_match.any():
                yield row, candidates[is_match], overlaps[is_match]


def _min_overlap(size: int, other_sizes: np.ndarray, percent: int) -> np.ndarray:
    return -(-percent * (size + other_sizes) // (100 + percent))


class _WeightedSets:
    """Weighted sets of token ids, stored in compressed sparse row (CSR) layout."""

    def __init__(
        self,
        lengths: np.ndarray,
        tokens: np.ndarray,
        weights: np.ndarray,
        n_tokens: int,
    ):
        self.lengths = lengths
        self.bounds = lengths_to_offsets(lengths)
        self.tokens = tokens
        self.weights = weights
        self.n_tokens = n_tokens
        self._marked = np.zeros(n_tokens, np.int64)

    def entries(self, row: int) -> slice:
        return slice(self.bounds[row], self.bounds[row + 1])

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Compute the weighted overlap of ``row`` with each of ``other_rows`` by scanning all their tokens."""
        row_entries = self.entries(row)
        lengths = self.lengths[other_rows]
        self._marked[self.tokens[row_entries]] = self.weights[row_entries]
        shared_weights = self._marked[
            self.tokens[concat_ranges(self.bounds[other_rows], lengths)]
        ]
        self._marked[self.tokens[row_entries]] = 0
        return np.diff(lengths_to_offsets(shared_weights)[lengths_to_offsets(lengths)])


class _BlockIndex:
    """An inverted index of prefix tokens. Posting lists are split into blocks by set size, each sorted by position.

    All sets in a block need the same minimum overlap to match. The scan can therefore stop at the first set
    whose token position is too late to reach that overlap, and skip the rest of the block.
    """

    def __init__(
        self,
        sets: _WeightedSets,
        sizes: np.ndarray,
        prefix_lengths: np.ndarray,
        percent: int,
    ):
        self.sizes = sizes
        self.percent = percent
        self.bounds = lengths_to_offsets(prefix_lengths)
        entries = concat_ranges(sets.bounds[:-1], prefix_lengths)
        rows = get_parent_indices(prefix_lengths)
        cum_weights = lengths_to_offsets(sets.weights)
        self.tokens = sets.tokens[entries]
        self.remaining = cum_weights[sets.bounds[rows + 1]] - cum_weights[entries]

        self.block_keys, blocks = np.unique(
            self.tokens * _SPAN + sizes[rows], return_inverse=True
        )
        keys = blocks * _SPAN + sizes[rows] - self.remaining
        order = np.argsort(keys)
        self.keys = keys[order]
        self.rows = rows[order]
        self.block_starts = find_run_offsets(blocks[order])

    def probe(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate matches among earlier rows, each with the prefix entry of the first common token."""
        size = self.sizes[row]
        percent = self.percent
        entries = np.arange(self.bounds[row], self.bounds[row + 1])
        token_keys = self.tokens[entries] * _SPAN
        min_size = -(-percent * size // 100)
        max_sizes = np.minimum(
            size, self.remaining[entries] * (100 + percent) // percent - size
        )
        first_blocks = self.block_keys.searchsorted(token_keys + min_size)
        n_blocks = np.maximum(
            self.block_keys.searchsorted(token_keys + max_sizes, "right")
            - first_blocks,
            0,
        )
        blocks = concat_ranges(first_blocks, n_blocks)

        set_sizes = self.block_keys[blocks] % _SPAN
        starts = self.block_starts[blocks]
        max_positions = set_sizes - _min_overlap(size, set_sizes, percent)
        n_read = (
            self.keys.searchsorted(blocks * _SPAN + max_positions, "right") - starts
        )

        first_common = np.full(len(self.sizes), _SPAN)
        np.minimum.at(
            first_common,
            self.rows[concat_ranges(starts, n_read)],
            entries.repeat(n_blocks).repeat(n_read),
        )
        candidates = np.flatnonzero(first_common[:row] < _SPAN)
        return candidates, first_common[candidates]


class _OverlapCalculator:
    """Compute set overlaps, deriving them where possible from those of a pivot, the tile's most central set.

    If ``dx`` is the symmetric difference between ``x`` and the pivot ``p``, the overlap of ``x`` and ``y`` is
    ``|p & x| + |p & y| - |p| + |dx & dy|``. Overlaps with the pivot are precomputed, so sets that are
    highly similar to it can be compared using only their small symmetric differences.
    """

    def __init__(self, sets: _WeightedSets):
        n_sets = len(sets.lengths)
        rows = get_parent_indices(sets.lengths)
        pivot = np.bincount(
            rows, 2 * np.bincount(sets.tokens)[sets.tokens] - n_sets
        ).argmax()
        self.sets = sets
        self.pivot = pivot
        self.with_pivot = sets.overlaps(pivot, np.arange(n_sets))

        position_in_pivot = np.full(sets.n_tokens, -1)
        position_in_pivot[sets.tokens[sets.entries(pivot)]] = np.arange(
            sets.lengths[pivot]
        )
        positions = position_in_pivot[sets.tokens]
        self.is_similar = 2 * np.bincount(rows, positions >= 0) > sets.lengths[pivot]

        similar_rows = np.flatnonzero(self.is_similar)
        in_similar_set = self.is_similar[rows]
        is_shared = in_similar_set & (positions >= 0)
        added = np.flatnonzero(in_similar_set & (positions < 0))
        is_missing = np.ones((len(similar_rows), sets.lengths[pivot]), bool)
        is_missing[similar_rows.searchsorted(rows[is_shared]), positions[is_shared]] = (
            False
        )
        similar_idx, missing_positions = np.nonzero(is_missing)

        diff_rows = np.concatenate([rows[added], similar_rows[similar_idx]])
        entries = np.concatenate([added, sets.bounds[pivot] + missing_positions])[
            np.argsort(diff_rows, kind="stable")
        ]
        lengths = np.bincount(diff_rows, minlength=n_sets)
        self.differences = _WeightedSets(
            lengths, sets.tokens[entries], sets.weights[entries], sets.n_tokens
        )

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        use_pivot = self.is_similar[other_rows] & self.is_similar[row]
        overlaps = (
            self.with_pivot[other_rows]
            + self.with_pivot[row]
            - self.with_pivot[self.pivot]
        )
        overlaps[use_pivot] += self.differences.overlaps(row, other_rows[use_pivot])
        if not use_pivot.all():
            overlaps[~use_pivot] = self.sets.overlaps(row, other_rows[~use_pivot])
        return overlaps
