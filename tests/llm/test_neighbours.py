"""Test LSH hashing and probing against their definitions, and nearest-neighbour search against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tallymill.llm.neighbours import (
    CrossPolytopes,
    NeighbourIndex,
    hadamard_transform,
    nearest_embeddings,
    recall,
)
from tallymill.session import settings
from tests.llm.support import table
from tests.support import LARGE_INPUT_CONF, query_duckdb, assert_rows, rows_of


def make_vectors_df(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def brute_force_knn(rows, query_ids, k=10):
    vectors = dict(rows)
    return [
        (query_id, rank, vec_id, distance)
        for query_id in query_ids
        for rank, (distance, vec_id) in enumerate(
            sorted(
                (math.dist(vectors[query_id], vectors[other_id]), other_id)
                for other_id in vectors
                if other_id != query_id
            )[:k],
            1,
        )
    ]


def assert_search_quality(results, rows, query_ids):
    vectors = dict(rows)
    neighbours = defaultdict(list)
    for query_id, _, vec_id, score in sorted(results):
        assert (
            score
            == pytest.approx(math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12)
            and vec_id != query_id
        )
        neighbours[query_id].append((score, vec_id))
    assert all(
        len(neighbours[query_id]) == 10
        and neighbours[query_id] == sorted(set(neighbours[query_id]))
        for query_id in query_ids
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(rows, query_ids)
    }
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    ) >= 0.9 * len(ground_truth)


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    assert np.allclose(hadamard_transform(np.eye(16)), matrix)


def test_probe_sequence_starts_at_query_bucket_and_covers_all_buckets():
    lsh = CrossPolytopes.drawn(np.zeros(6), 3000, 1, 0)
    vectors = np.random.default_rng(0).normal(size=(20, 6))
    all_probes = lsh.probes(vectors, 0, 10**6)
    assert lsh.axes == (8, 8, 2) and (np.sort(all_probes) == np.arange(1024)).all()
    assert (all_probes[:, 0] == lsh.buckets(5 * vectors, 0)).all()
    assert (all_probes[:, :37] == lsh.probes(vectors, 0, 37)).all()


def test_search_quality_on_generated_embeddings(spark, shop_dir):
    rows = rows_of(query_duckdb(shop_dir, "SELECT vec_id, embedding FROM embeddings"))
    assert_search_quality(
        rows_of(nearest_embeddings(spark, shop_dir)),
        rows,
        [vec_id for vec_id, _ in rows if vec_id % 100 == 0],
    )


def test_unnormalised_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(0)
    centroids = 20 + rng.normal(size=(100, 24)) * rng.uniform(1, 5, size=(100, 1))
    rows = list(
        enumerate(
            (centroids.repeat(40, axis=0) + 0.3 * rng.normal(size=(4000, 24))).tolist()
        )
    )
    vectors = make_vectors_df(spark, rows)
    index = NeighbourIndex(vectors, cell_rows=500)
    queries = vectors.filter("vec_id % 30 = 0")
    n_probes = index.probes_for(queries, 10, 0.97)
    result_df = index.search(queries, probes=n_probes)
    assert n_probes < 20 and recall(result_df, index.search_exactly(queries)) >= 0.9
    assert_search_quality(rows_of(result_df), rows, range(0, 4000, 30))


def test_splits_skewed_bucket_and_breaks_ties_by_smallest_id(spark):
    rng = np.random.default_rng(1)
    rows = [
        (vec_id, rng.normal(size=8).tolist() if vec_id % 3 else [1.0] * 8)
        for vec_id in range(900)
    ]
    with settings(spark, LARGE_INPUT_CONF):
        vectors = make_vectors_df(spark, rows)
        index = NeighbourIndex(vectors, cell_rows=40)
        assert_rows(
            index.search(vectors.filter("vec_id IN (3, 600)"), probes=1),
            brute_force_knn(rows, [3, 600]),
        )
        assert_rows(
            index.search_exactly(vectors.filter("vec_id < 5")),
            brute_force_knn(rows, range(5)),
        )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0, 0.0]),
        (2, [-1.0, 0.0, 0.0]),
        (3, [0.0, -5.0, 0.0]),
        (4, [0.0, 5.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan, 1.0, 0.0],
        [-math.inf, 1.0, 0.0],
        [1.0, 0.0],
    ]
    vectors = make_vectors_df(
        spark,
        [
            *valid_rows,
            *[valid_rows[0]] * 20,
            *enumerate(invalid_vectors, 10),
            (None, [1.0, 1.0, 1.0]),
        ],
    )
    assert_rows(
        NeighbourIndex(vectors).search(vectors),
        brute_force_knn(valid_rows, [1, 2, 3, 4]),
    )


def test_empty_index_or_queries(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [2.0])])
    assert (
        NeighbourIndex(empty_df).search(single_row_df).isEmpty()
        and NeighbourIndex(single_row_df).search(empty_df).isEmpty()
    )
