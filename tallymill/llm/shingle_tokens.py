"""Build shingle sets from texts and reduce each to the few weighted tokens it shares with other sets.

A shingle that occurs in only one set cannot contribute to any overlap and is dropped. Shingles with identical
posting lists are merged into one token, weighted by their count. Both steps share a single shuffle of all shingles,
packed into a small number of rows. A hot shingle, whose postings would overload a task, is partitioned by set id
instead and remains a separate token. Shingles, tokens and sets are identified by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, lit

from tallymill.llm.batches import (
    to_list_array,
    flatten_lists,
    groups,
    get_parent_indices,
    iter_chunk_slices,
    concat_ranges,
    release_memory,
    find_run_offsets,
)
from tallymill.llm.words import NON_SPACE, Words, shingle_hashes
from tallymill.operators.skew import min_slice_rows
from tallymill.session import get_shuffle_partitions

_SHINGLES_PER_FLUSH = 1_000_000
_SHINGLES_PER_BUCKET = 3_000_000
_HOT_SHARE_OF_BUCKET = 0.25
_HOT_SAMPLE_FREQUENCY = 30
_MAX_HOT_SHINGLES = 1_000_000
_HOT_SHINGLE_SCHEMA = pa.schema(
    {"holders": pa.int32(), "token": pa.int64(), "home": pa.int32()}
)


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each text's set id and its distinct shingles in ascending order."""
    for chunk in iter_chunk_slices(texts):
        words = Words.of(texts[chunk], NON_SPACE)
        hashes = words.hashes()
        shingles = shingle_hashes(hashes, width)
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start >= width:
                shingle_set = np.sort(shingles[start : stop - width + 1])
                shingle_set = shingle_set[find_run_offsets(shingle_set)[:-1]]
            else:
                shingle_set = shingle_hashes(hashes[start:stop], max(stop - start, 1))
            yield xxhash.xxh3_64_intdigest(shingle_set) - 2**63, shingle_set.view(
                np.int64
            )


def find_shared_tokens(
    texts: DataFrame, width: int, n_texts: int, n_shingles: int
) -> DataFrame:
    """Return one row per distinct ``set`` and shared ``token``, partitioned by set.

    Each token has a ``weight``, a set frequency used for ordering (``holders``) and a partition key (``home``).
    The key is derived from the smallest id of the sets containing the token, so tokens with similar posting lists
    tend to be co-located. ``n_texts`` and ``n_shingles`` are only used to size the shuffle.
    """
    spark = texts.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    n_buckets = n_partitions * (n_shingles // (n_partitions * _SHINGLES_PER_BUCKET) + 1)
    hot_threshold = max(
        _HOT_SHARE_OF_BUCKET * n_shingles / n_buckets, min_slice_rows(spark)
    )
    hot = (
        _find_hot_shingles(texts, width, hot_threshold)
        if n_texts > hot_threshold
        else _HOT_SHINGLE_SCHEMA.empty_table()
    )
    packed_schema = (
        "bucket int, sets array<long>, counts array<int>, shingles array<long>"
    )
    return (
        texts.mapInArrow(partial(_pack_postings, width, n_buckets, hot), packed_schema)
        .repartitionById(n_partitions, col("bucket") % n_partitions)
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_build_tokens, hot),
            "set long, holders int, token long, home int, weight int",
        )
        .repartition("set")
        .groupBy("set", "holders", "token", "home")
        .agg(F.sum("weight").cast("int").alias("weight"))
    )


def _find_hot_shingles(texts: DataFrame, width: int, hot_threshold: float) -> pa.Table:
    """Detect hot shingles from a sample and return them as tokens. Sampling affects partitioning, never overlaps."""

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingles, set_ids in _iter_postings(batches, width):
            yield pa.record_batch({"token": shingles, "home": set_ids.astype(np.int32)})

    fraction = min(1.0, _HOT_SAMPLE_FREQUENCY / hot_threshold)
    frequency = (
        least(count("*") / fraction, lit(2**31 - 1)).cast("int").alias("holders")
    )
    sample = texts.sample(fraction, 0).mapInArrow(emit_postings, "token long, home int")
    hot = (
        sample.groupBy("token")
        .agg(frequency, F.min("home").alias("home"))
        .filter(col("holders") > hot_threshold)
    )
    return (
        hot.orderBy(desc("holders"), "token")
        .limit(_MAX_HOT_SHINGLES)
        .select(_HOT_SHINGLE_SCHEMA.names)
        .toArrow()
        .cast(_HOT_SHINGLE_SCHEMA)
    )


def _iter_postings(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of shingles and set ids for a task's distinct sets, about a million postings at a time."""

    def flatten_sets(sets: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(list(sets.values())), np.repeat(
            list(sets), [len(values) for values in sets.values()]
        )

    seen, buffer, n_buffered = set(), {}, 0
    for batch in batches:
        for set_id, shingles in iter_shingle_sets(batch["text"], width):
            if set_id not in seen:
                seen.add(set_id)
                buffer[set_id] = shingles
                n_buffered += len(shingles)
            if n_buffered >= _SHINGLES_PER_FLUSH:
                yield flatten_sets(buffer)
                buffer, n_buffered = {}, 0
    if n_buffered:
        yield flatten_sets(buffer)


def _pack_postings(
    width: int, n_buckets: int, hot: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk of postings into one row per bucket, with shingles grouped by set."""
    for shingles, set_ids in _iter_postings(batches, width):
        buckets = (
            np.where(_is_hot(shingles, hot), set_ids, shingles) % n_buckets
        ).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        buckets, set_ids = buckets[order], set_ids[order]
        bucket_offsets = find_run_offsets(buckets)
        set_offsets = find_run_offsets(buckets, set_ids)
        yield pa.record_batch(
            {
                "bucket": buckets[bucket_offsets[:-1]].astype(np.int32),
                "sets": to_list_array(
                    set_offsets.searchsorted(bucket_offsets), set_ids[set_offsets[:-1]]
                ),
                "counts": to_list_array(
                    set_offsets.searchsorted(bucket_offsets),
                    np.diff(set_offsets).astype(np.int32),
                ),
                "shingles": to_list_array(bucket_offsets, shingles[order]),
            }
        )


def _build_tokens(
    hot: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shingles, set_ids in map(
        partial(_filter_repeated_or_hot, hot), groups(batches, ["bucket"])
    ):
        release_memory()
        is_hot = _is_hot(shingles, hot)
        if is_hot.any():
            tokens = hot.take(pc.index_in(shingles[is_hot], hot["token"])).add_column(
                0, "set", [set_ids[is_hot]]
            )
            yield from tokens.append_column(
                "weight", [np.ones(len(tokens), np.int32)]
            ).to_batches()
        if not is_hot.all():
            yield _merge_postings(shingles[~is_hot], set_ids[~is_hot])


def _filter_repeated_or_hot(
    hot: pa.Table, bucket: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, deduplicated (shingle, set id) pairs, dropping shingles that occur once unless they are hot."""
    shingles = flatten_lists(bucket["shingles"])
    order = np.argsort(shingles)
    shingles = shingles[order]
    equals_next = shingles[1:] == shingles[:-1]
    is_repeated_or_hot = (
        np.append(equals_next, False)
        | np.append(False, equals_next)
        | _is_hot(shingles, hot)
    )
    shingles = shingles[is_repeated_or_hot]
    order = order[is_repeated_or_hot]
    set_ids = np.repeat(flatten_lists(bucket["sets"]), flatten_lists(bucket["counts"]))[
        order
    ]
    order = np.lexsort((set_ids, shingles))
    order = order[find_run_offsets(shingles[order], set_ids[order])[:-1]]
    return shingles[order], set_ids[order]


def _merge_postings(shingles: np.ndarray, set_ids: np.ndarray) -> pa.RecordBatch:
    """Merge sorted postings into weighted tokens, each identified by the sum of its set ids."""
    offsets = find_run_offsets(shingles)
    starts = offsets[:-1]
    frequencies = np.diff(offsets)
    tokens, first_idx, weights = np.unique(
        np.add.reduceat(set_ids, starts), return_index=True, return_counts=True
    )
    starts = starts[first_idx]
    frequencies = np.where(frequencies[first_idx] > 1, frequencies[first_idx], 0)
    token_idx = get_parent_indices(frequencies)
    return pa.record_batch(
        {
            "set": set_ids[concat_ranges(starts, frequencies)],
            "holders": frequencies.astype(np.int32)[token_idx],
            "token": tokens[token_idx],
            "home": set_ids[starts].astype(np.int32)[token_idx],
            "weight": weights.astype(np.int32)[token_idx],
        }
    )


def _is_hot(shingles: np.ndarray, hot: pa.Table) -> np.ndarray:
    if not len(hot):
        return np.zeros(len(shingles), bool)
    return pc.is_in(shingles, hot["token"]).to_numpy(zero_copy_only=False)
