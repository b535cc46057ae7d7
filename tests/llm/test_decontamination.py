"""Test SimHash and the Hamming index against brute force, and check that injected benchmark items are detected."""

import math

import numpy as np
import pytest

from tallymill.llm.decontamination import (
    Benchmark,
    HammingIndex,
    benchmark_contamination,
    cumulative_bit_counts,
    decontaminate,
    find_contamination,
    compute_simhashes,
)
from tallymill.plans.summary import summarize_plan
from tests.llm.support import CONFLICTING_COLUMNS, generate_words, table
from tests.support import query_duckdb, assert_rows, rows_of

BENCHMARK_ITEMS = {
    item_id: generate_words(item_id, length)
    for item_id, length in enumerate([2, 9, 17, 40, 55, 300, 700])
}


def make_benchmark(spark, items, **options):
    return Benchmark(table(spark, items, "item_id long, text string"), **options)


def matches_by_id(documents, benchmark):
    rows = rows_of(find_contamination(documents, benchmark))
    return {
        doc_id: [tuple(match.values()) for match in matches]
        for doc_id, _, matches in rows
    }


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(item_id, " ".join(words)) for item_id, words in BENCHMARK_ITEMS.items()]
    return make_benchmark(spark, [*items, items[3], (90, None), (91, ""), (92, "w1")])


@pytest.mark.parametrize("size", [1, 2, 7, 255, 256, 600])
def test_simhash_is_bitwise_majority_of_window(size):
    shingles = np.random.default_rng(size).integers(
        2**64, size=1500, dtype=np.uint64
    ) | np.uint64(0xF0F)
    bits = np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        2 * bits[start : start + size].sum(axis=0) > size
        for start in range(1501 - size)
    ]
    assert np.array_equal(
        compute_simhashes(cumulative_bit_counts(shingles, size), size),
        np.packbits(majority_bits).view(np.uint64),
    )


@pytest.mark.parametrize("radius", [0, 3, 4, 11, 13])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=40, dtype=np.uint64).repeat(2)
    queries = fingerprints.repeat(60) ^ np.packbits(
        rng.random((4800, 64)) < rng.random((4800, 1)) / 3
    ).view(np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert (
        set(HammingIndex(fingerprints, radius).search(queries))
        == set(map(tuple, expected.tolist()))
        != set()
    )


def test_detects_verbatim_items_at_any_offset(spark, benchmark):
    cases = [
        (item_id, offset)
        for item_id in BENCHMARK_ITEMS
        for offset in (0, 5, 8150, 8191)
    ] + [(3, 400_000)]
    texts = [
        " ".join(
            generate_words(99, offset)
            + BENCHMARK_ITEMS[item_id]
            + ["tail"] * (offset % 2)
        )
        for item_id, offset in cases
    ]
    actual = matches_by_id(table(spark, enumerate(texts)), benchmark)
    assert actual == {
        doc_id: [(item_id, offset, len(BENCHMARK_ITEMS[item_id]), 1.0)]
        for doc_id, (item_id, offset) in enumerate(cases)
    }


def test_matching_tolerates_case_punctuation_and_word_substitution(spark, benchmark):
    edited_texts = [
        " ".join([*BENCHMARK_ITEMS[4][:pos], "other", *BENCHMARK_ITEMS[4][pos + 1 :]])
        for pos in range(55)
    ]
    actual = matches_by_id(
        table(
            spark, enumerate([*edited_texts, "!!\n".join(BENCHMARK_ITEMS[4]).upper()])
        ),
        benchmark,
    )
    assert all(
        len(matches) == 1 and matches[0][0] == 4 and matches[0][-1] > 0.9
        for matches in actual.values()
    )


def test_similarity_is_idf_weighted_and_thresholded(spark):
    template = generate_words(1, 31)
    suffix = generate_words(2, 2)
    items = [
        (1, " ".join(template + suffix)),
        (2, " ".join(template + ["quite", "different"])),
    ]
    documents = table(spark, [(0, items[0][1])])
    shared_weight = 30 * math.log(2)
    rare_weight = math.log(3)
    [first, second] = matches_by_id(documents, make_benchmark(spark, items, radius=15))[
        0
    ]
    assert (first, second) == (
        (1, 0, 33, 1.0),
        (2, 0, 33, pytest.approx(shared_weight / (shared_weight + 4 * rare_weight))),
    )
    assert matches_by_id(
        documents, make_benchmark(spark, items, radius=15, min_similarity=0.9)
    ) == {0: [first]}


def test_decontaminate_preserves_clean_rows(spark, benchmark):
    item_halves = [
        (1, " ".join(BENCHMARK_ITEMS[3][:20])),
        (2, " ".join(BENCHMARK_ITEMS[3][20:])),
    ]
    clean_rows = [
        *item_halves,
        (3, None),
        (3, None),
        (None, ""),
        (5, "w1"),
        (6, " ".join(generate_words(50, 5000))),
    ]
    documents = (
        table(spark, [*clean_rows, (7, " ".join(BENCHMARK_ITEMS[3] * 2))])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert_rows(
        decontaminate(documents, benchmark),
        [(*row, *"x" * len(CONFLICTING_COLUMNS)) for row in clean_rows],
    )
    assert matches_by_id(documents, benchmark)[7] == [(3, 0, 40, 1.0)]


def test_empty_tables(spark, benchmark):
    assert find_contamination(table(spark, []), benchmark).isEmpty()
    assert matches_by_id(
        table(spark, [(1, "some words")]), make_benchmark(spark, [])
    ) == {1: []}


def test_partitioned_benchmark_matches_unpartitioned(spark):
    template = generate_words(1, 30)
    items = [
        (item_id, " ".join(template + generate_words(100 + item_id, 2)))
        for item_id in range(12)
    ]
    items += [items[0], (None, " ".join(BENCHMARK_ITEMS[4])), (20, None)]
    clean_rows = [(5, None), (6, ""), *[(7, "nothing of note")] * 2]
    contaminated_rows = [
        (1, items[2][1]),
        (1, items[2][1]),
        (None, f"{items[5][1]} and {items[-2][1]}"),
        (7, items[9][1]),
    ]
    documents = table(spark, contaminated_rows + clean_rows)
    unpartitioned = make_benchmark(spark, items)
    partitioned = make_benchmark(spark, items, part_bytes=25_000)
    assert (unpartitioned.n_parts, partitioned.n_parts) == (1, 3)

    expected, actual = (
        sorted(map(repr, find_contamination(documents, variant).collect()))
        for variant in (unpartitioned, partitioned)
    )
    assert actual == expected and sum(row.count("item_id") for row in actual) > 2 * len(
        contaminated_rows
    )
    assert_rows(
        decontaminate(documents, partitioned),
        [(*row, *"x" * len(CONFLICTING_COLUMNS)) for row in clean_rows],
    )


def test_filtering_scans_each_text_once(spark, benchmark, capsys):
    decontaminate(table(spark, [(1, "some words")]), benchmark).explain()
    assert capsys.readouterr().out.count("benchmark_matches(") == 1


def test_flags_contamination_in_generated_documents_without_shuffle(spark, shop_dir):
    items = [
        text
        for (text,) in rows_of(
            spark.read.parquet(f"{shop_dir}/benchmark.parquet").select("text")
        )
    ]
    texts = rows_of(query_duckdb(shop_dir, "SELECT doc_id, text FROM documents"))
    result_df = benchmark_contamination(spark, shop_dir)
    assert summarize_plan(result_df).shuffles == 0
    flagged_ids = {
        doc_id for doc_id, contaminated, _ in rows_of(result_df) if contaminated
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts if any(item in text for item in items)
    }
    assert set() < verbatim_ids <= flagged_ids and len(flagged_ids) < 1.2 * len(
        verbatim_ids
    )
