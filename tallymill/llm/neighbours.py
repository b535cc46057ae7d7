"""Approximate nearest neighbours with cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, NeurIPS 2015).

Each hash function rotates a normalised vector using random sign flips and fast Hadamard transforms, then returns
the closest signed axis. Each hash table combines several hashes into a bucket id. A query probes the buckets most
likely to contain its neighbours, and the candidates are reranked by exact Euclidean distance.

Buckets are hash-partitioned into cells of bounded size. A query is shuffled only to the cells that it probes, and
each cell returns its local top-k results.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    avg,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    spark_partition_id,
)

from tallymill.llm.batches import (
    to_list_array,
    flatten_lists,
    concat_ranges,
    find_run_offsets,
)
from tallymill.llm.corpus import hash_to_uniform, read_corpus
from tallymill.llm.words import mix64
from tallymill.operators.joins import lookup_join
from tallymill.reporting import log
from tallymill.session import get_shuffle_partitions
from tallymill.workspace import materialize

NUM_NEIGHBOURS = 10
QUERY_STRIDE = 100
NUM_HASH_TABLES = 3
TARGET_RECALL = 0.97
CALIBRATION_QUERIES = 64
CELL_ROWS = 16_384
MAX_PROBES = 2**18

_ROUNDS = 3
_MIN_BUCKET_ROWS = 2
_PROBES_PER_BATCH = 2**20
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def hadamard_transform(rows: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each row. The row length must be a power of two."""
    width = rows.shape[-1]
    for _ in range(width.bit_length() - 1):
        even, odd = rows[..., ::2], rows[..., 1::2]
        rows = np.concatenate([even + odd, even - odd], axis=-1)
    return rows / math.sqrt(width)


@dataclass(frozen=True)
class CrossPolytopes:
    """Cross-polytope hash functions, with ``signs`` per table, hash and round, and the number of ``axes`` per hash."""

    centre: np.ndarray
    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def drawn(
        cls, centre: np.ndarray, n_rows: int, tables: int, seed: int
    ) -> "CrossPolytopes":
        """Sample enough hashes per table to average a few rows per bucket. The last hash may use fewer axes."""
        width = 2 ** (len(centre) - 1).bit_length()
        n_full_hashes, extra_bits = divmod(
            max(n_rows // _MIN_BUCKET_ROWS, 2).bit_length() - 1, width.bit_length()
        )
        axes = (width,) * n_full_hashes + ((2**extra_bits // 2,) if extra_bits else ())
        return cls(
            centre,
            np.random.default_rng(seed).choice(
                [-1.0, 1.0], (tables, len(axes), _ROUNDS, width)
            ),
            axes,
        )

    @property
    def n_buckets(self) -> int:
        return math.prod(2 * n_axes for n_axes in self.axes)

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's bucket id in the given hash table."""
        buckets = np.zeros(len(vectors), np.int64)
        for cosines in self._nearness(vectors, table):
            buckets = buckets * cosines.shape[1] + cosines.argmax(axis=1)
        return buckets

    def probes(self, vectors: np.ndarray, table: int, count: int) -> np.ndarray:
        """Return each vector's top ``count`` buckets by summed cosine similarity, starting with its own bucket."""
        buckets = np.zeros((len(vectors), 1), np.int64)
        scores = np.zeros((len(vectors), 1))
        for cosines in self._nearness(vectors, table):
            # Prune combinations: the i-th best bucket prefix with the j-th best axis ranks below i * j - 1 others.
            n_axes = np.minimum(
                count // np.arange(1, buckets.shape[1] + 1), cosines.shape[1]
            )
            prefix_idx = np.arange(len(n_axes)).repeat(n_axes)
            axes = np.argsort(-cosines, axis=1, kind="stable")[
                :, concat_ranges(np.zeros_like(n_axes), n_axes)
            ]
            buckets = buckets[:, prefix_idx] * cosines.shape[1] + axes
            scores = scores[:, prefix_idx] + np.take_along_axis(cosines, axes, axis=1)
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            buckets = np.take_along_axis(buckets, top_k, axis=1)
            scores = np.take_along_axis(scores, top_k, axis=1)
        return buckets

    def _nearness(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the cosine similarities between the rotated vectors and the signed axes of each hash in the table."""
        normalised = np.pad(
            vectors - self.centre,
            [(0, 0), (0, self.signs.shape[-1] - len(self.centre))],
        )
        normalised /= np.maximum(
            np.linalg.norm(normalised, axis=1, keepdims=True), np.finfo(float).tiny
        )
        for signs_by_round, n_axes in zip(self.signs[table], self.axes):
            rotated = normalised
            for signs in signs_by_round:
                rotated = hadamard_transform(rotated * signs)
            yield np.hstack([rotated[:, :n_axes], -rotated[:, :n_axes]])


class NeighbourIndex:
    """An LSH index over a DataFrame with ``vec_id`` and ``embedding``; queries use the same two columns.

    A row is skipped if its id or vector is null, or if the vector is zero, contains a null or non-finite
    component, or does not have the most common dimension. A query never matches its own id. Duplicate ids
    resolve to the nearest row, and ties go to the smaller id. An empty index or query set gives an empty result.
    Other columns are ignored. ``cell_rows`` bounds the rows held in memory per task and never affects the result.
    """

    def __init__(
        self,
        vectors: DataFrame,
        tables: int = NUM_HASH_TABLES,
        cell_rows: int = CELL_ROWS,
        seed: int = 0,
    ):
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("vector").alias("length"))
            .count()
        )
        self._length, n_rows = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        rows = self._fitting(vectors)
        # Round to float so that the nondeterministic summation order does not affect bucket assignment.
        means = (
            rows.select(posexplode("vector"))
            .groupBy("pos")
            .agg(avg("col").cast("float"))
            .collect()
        )
        centre = np.array([mean for _, mean in sorted(means)] or [0.0])

        self._hashes = CrossPolytopes.drawn(centre, n_rows, tables, seed)
        self._cells = 2 * n_rows // cell_rows + 1
        self._rows, self._tables = rows, tables
        n_slices = ceil(F.count("*") / cell_rows).cast("int").alias("slices")
        self._slices = materialize(
            self._placed(rows, tables).groupBy("cell").agg(n_slices), "cells"
        )

    def search(
        self,
        queries: DataFrame,
        count: int = NUM_NEIGHBOURS,
        probes: int | None = None,
        target_recall: float = TARGET_RECALL,
    ) -> DataFrame:
        """Return each query's top ``count`` matches: ``query_id``, 1-based ``rank``, ``vec_id`` and distance ``score``.

        ``probes`` is the number of buckets to probe per table; by default `probes_for` calibrates it to the target
        recall. Falls back to exact search if the target is unreachable, and for queries with too few matches.
        """
        probes = probes or self.probes_for(queries, count, target_recall)
        if probes is None:
            return self.search_exactly(queries, count)
        valid_queries = self._fitting(queries)
        cell_queries = self._placed(valid_queries, self._tables, probes)
        neighbours = materialize(
            self._nearest(cell_queries, self._tables, count), "neighbours"
        )
        complete_ids = neighbours.filter(col("rank") == count).select("query_id")
        incomplete_queries = valid_queries.join(
            complete_ids, col("id") == col("query_id"), "anti"
        )
        if incomplete_queries.isEmpty():
            return neighbours
        return neighbours.join(complete_ids, "query_id", "semi").union(
            self._exactly(incomplete_queries, count)
        )

    def search_exactly(
        self, queries: DataFrame, count: int = NUM_NEIGHBOURS
    ) -> DataFrame:
        """Run a brute-force search that compares every query with every row. The output schema matches `search`."""
        return self._exactly(self._fitting(queries), count)

    def probes_for(
        self,
        queries: DataFrame,
        count: int,
        target_recall: float,
        sample_size: int = CALIBRATION_QUERIES,
    ) -> int | None:
        """Return the minimum number of probes per table that reaches ``target_recall`` on a sample of the queries.

        Returns None if the target cannot be reached within `MAX_PROBES`.
        """
        valid_queries = self._fitting(queries).distinct()
        sample = materialize(
            valid_queries.orderBy(hash_to_uniform("calibration", "id"), "vector").limit(
                sample_size
            ),
            "queries",
        )
        ground_truth = self._exactly(sample, count, with_vectors=True)
        pairs = (
            ground_truth.join(broadcast(sample.toDF("query_id", "query")), "query_id")
            .orderBy("query_id")
            .toArrow()
        )
        if not len(pairs):
            return 1
        query_vectors, neighbour_vectors = (
            _to_matrix(pairs[name].combine_chunks()) for name in ("query", "vector")
        )
        max_depth, required_probes = 64, math.inf
        while math.isinf(required_probes):
            max_depth *= 8
            if max_depth > MAX_PROBES:
                return None
            depths = _compute_probe_depths(
                self._hashes, query_vectors, neighbour_vectors, max_depth
            )
            required_probes = np.quantile(depths, target_recall, method="higher")
        log.info(
            "%d of %d buckets per table give a recall of %.3f against brute force, on a sample of the queries",
            *(
                required_probes,
                self._hashes.n_buckets,
                np.mean(depths <= required_probes),
            ),
        )
        return int(required_probes)

    def _fitting(self, vectors: DataFrame) -> DataFrame:
        return _filter_valid_vectors(vectors).filter(size("vector") == self._length)

    def _placed(self, vectors: DataFrame, tables: int, probes: int = 1) -> DataFrame:
        schema = f"cell long, id long, vector {dict(vectors.dtypes)['vector']}, buckets array<long>"
        return vectors.mapInArrow(
            partial(_generate_probes, self._hashes, tables, self._cells, probes), schema
        )

    def _exactly(
        self, queries: DataFrame, count: int, with_vectors: bool = False
    ) -> DataFrame:
        """Search every cell of the first hash table. A null bucket list triggers a full scan of the cell."""
        cells = explode(sequence(lit(0).cast("long"), lit(self._cells - 1))).alias(
            "cell"
        )
        cell_queries = queries.select(
            cells, "id", "vector", lit(None).cast("array<long>").alias("buckets")
        )
        return self._nearest(cell_queries, 1, count, with_vectors)

    def _nearest(
        self, queries: DataFrame, tables: int, count: int, with_vectors: bool = False
    ) -> DataFrame:
        """Co-partition indexed rows and queries by cell, and return each query's top ``count`` matches.

        Oversized cells are salted into slices, and their queries are replicated to every slice.
        """
        rows = lookup_join(self._placed(self._rows, tables), self._slices, ["cell"])
        rows = rows.withColumn(
            "slice", pmod(F.hash("id", spark_partition_id()), col("slices"))
        )
        queries = lookup_join(queries, self._slices, ["cell"])
        queries = queries.withColumn(
            "slice", explode(sequence(lit(0), col("slices") - 1))
        )
        copartitioned = (
            rows.withColumn("is_query", lit(0))
            .unionByName(queries.withColumn("is_query", lit(1)))
            .repartition(get_shuffle_partitions(rows.sparkSession), "cell", "slice")
            .sortWithinPartitions("cell", "slice", "is_query")
        )
        schema = _RESULT_SCHEMA + ", vector array<double>" * with_vectors
        candidates = copartitioned.mapInArrow(
            partial(_rerank_candidates, count, with_vectors), schema
        )
        min_score_aggs = [
            min_by(name, "score").alias(name) for name in candidates.columns[2:]
        ]
        deduped = candidates.groupBy("query_id", "vec_id").agg(*min_score_aggs)
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return deduped.select(
            "query_id", rank.alias("rank"), *candidates.columns[1:]
        ).filter(col("rank") <= count)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours present in the results, or 1 if the ground truth is empty."""
    join_keys = ["query_id", "vec_id"]
    hit_rate = (
        ground_truth.select(join_keys)
        .join(results, join_keys, "left")
        .agg(avg(col("rank").isNotNull().cast("int")))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return NeighbourIndex(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    # Spark orders NaN above all numbers. Without a match, array_contains returns null if the array contains a null.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    no_missing_values = ~array_contains("vector", lit(math.nan).cast("float"))
    return rows.filter(
        col("id").isNotNull() & no_missing_values & (max_abs > 0) & (max_abs < math.inf)
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return flatten_lists(vectors).astype(float).reshape(len(vectors), -1)


def _compute_probe_depths(
    hashes: CrossPolytopes, queries: np.ndarray, neighbours: np.ndarray, limit: int
) -> np.ndarray:
    """Return the probes per table each query needs to find its paired neighbour, or infinity if above ``limit``."""
    depths = np.full(len(queries), math.inf)
    for table in range(len(hashes.signs)):
        buckets = hashes.buckets(neighbours, table)
        for start, stop in pairwise(find_run_offsets(*queries.T)):
            hits = buckets[start:stop, None] == hashes.probes(
                queries[start : start + 1], table, limit
            )
            table_depths = np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, math.inf)
            depths[start:stop] = np.minimum(depths[start:stop], table_depths)
    return depths


def _generate_probes(
    hashes: CrossPolytopes,
    tables: int,
    n_cells: int,
    probes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per vector and probed cell, listing the buckets to probe. A single probe is its own bucket."""
    chunk_size = max(_PROBES_PER_BATCH // max(probes, 4 * hashes.signs.shape[-1]), 1)
    for chunk in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        vectors = _to_matrix(chunk["vector"])
        for table in range(tables):
            probed = (
                hashes.buckets(vectors, table)[:, None]
                if probes == 1
                else hashes.probes(vectors, table, probes)
            )
            rows = np.arange(len(chunk)).repeat(probed.shape[1])
            buckets = probed.ravel()
            cells = table * n_cells + (
                mix64(buckets.view(np.uint64)) % np.uint64(n_cells)
            ).view(np.int64)
            order = np.lexsort((cells, rows))
            offsets = find_run_offsets(rows[order], cells[order])
            first_idx = order[offsets[:-1]]
            assignments = chunk.take(rows[first_idx]).add_column(
                0, "cell", pa.array(cells[first_idx])
            )
            yield assignments.append_column(
                "buckets", to_list_array(offsets, buckets[order])
            )


def _rerank_candidates(
    count: int, with_vectors: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer one cell slice at a time and stream its queries against it, ranking candidates by exact distance."""
    current_key, row_batches, cell = None, [], None
    for batch in batches:
        keys = [batch[key].to_numpy() for key in ("cell", "slice", "is_query")]
        for start, stop in pairwise(find_run_offsets(*keys).tolist()):
            *slice_key, is_query = (key[start] for key in keys)
            if slice_key != current_key:
                current_key = slice_key
                row_batches = []
                cell = None
            if not is_query:
                row_batches.append(batch[start:stop])
            elif row_batches:
                cell = cell or _Cell(pa.concat_batches(row_batches))
                yield cell.answer(batch[start:stop], count, with_vectors)


class _Cell:
    """The indexed rows of one cell slice, sorted by bucket."""

    def __init__(self, rows: pa.RecordBatch):
        order = np.argsort(flatten_lists(rows["buckets"]))
        self.buckets = flatten_lists(rows["buckets"])[order]
        self.ids = rows["id"].to_numpy()[order]
        self.vectors = _to_matrix(rows["vector"])[order]
        self.repeats = len(order) - len(np.unique(self.ids))

    def answer(
        self, queries: pa.RecordBatch, count: int, with_vectors: bool
    ) -> pa.RecordBatch:
        query_ids = queries["id"].to_numpy()
        probes = queries["buckets"].to_numpy(zero_copy_only=False)
        top_k = [
            self._best(*query, count + self.repeats)
            for query in zip(query_ids, _to_matrix(queries["vector"]), probes)
        ]
        rows, scores = map(np.concatenate, zip(*top_k))
        columns = {
            "query_id": query_ids.repeat([len(hits) for hits, _ in top_k]),
            "vec_id": self.ids[rows],
            "score": scores,
        }
        if with_vectors:
            columns["vector"] = to_list_array(
                np.arange(len(rows) + 1) * self.vectors.shape[1],
                self.vectors[rows].ravel(),
            )
        return pa.record_batch(columns)

    def _best(
        self, query_id: int, query: np.ndarray, probes: np.ndarray | None, count: int
    ) -> tuple[np.ndarray, ...]:
        if probes is None:
            rows = np.arange(len(self.ids))
        else:
            starts = self.buckets.searchsorted(probes)
            rows = concat_ranges(
                starts, self.buckets.searchsorted(probes, "right") - starts
            )
        rows = rows[self.ids[rows] != query_id]
        diffs = self.vectors[rows]
        diffs -= query
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        if len(rows) > count:
            in_top_k = distances <= np.partition(distances, count - 1)[count - 1]
            rows = rows[in_top_k]
            distances = distances[in_top_k]
        order = np.lexsort((self.ids[rows], distances))[:count]
        return rows[order], distances[order]
