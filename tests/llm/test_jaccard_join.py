"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat, lit

from tallymill.llm.jaccard_join import JaccardJoin, near_duplicate_components
from tallymill.session import settings
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    apply_random_edits,
    generate_words,
    table,
)
from tests.support import LARGE_INPUT_CONF, query_duckdb, assert_rows, rows_of

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE\n",
    "É",
    "é",
    "a b c d",
    "a b c d e",
    "a a a a a",
    "a a a a a a a",
    "x y",
    "x y",
]


def corpus():
    """Build near-duplicate clusters, an overlap chain, boilerplate, two borderline pairs, edge cases and long texts."""
    originals = [generate_words(cluster, 30 + 25 * cluster) for cluster in range(4)]
    texts = [
        apply_random_edits(original, seed, seed % 4)
        for original in originals
        for seed in range(25)
    ]
    texts += [generate_words(9, 400)[start : start + 60] for start in range(0, 200, 7)]
    texts += [
        generate_words(10, 40) + generate_words(100 + suffix_length, suffix_length)
        for suffix_length in range(20)
    ]
    texts += [
        generate_words(11, 44),
        generate_words(11, 34),
        generate_words(12, 45),
        generate_words(12, 34),
    ]
    texts += [
        generate_words(13, 60_000),
        apply_random_edits(generate_words(13, 60_000), 0, 500),
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS
    return list(zip(random.Random(0).sample(range(-50, 2**40), len(texts)), texts))


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard(rows, width=5, min_percent=75):
    """Return the expected `components` rows and the Jaccard similarity of each linked pair."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    links = {}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(sorted(shingle_sets), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= min_percent * (
            union_size := len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            links[left, right] = overlap / union_size
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            sum(doc_id in pair for pair in links),
        )
        for doc_id in shingle_sets
    ], links


@pytest.mark.parametrize(
    ("width", "percent", "slice_sets", "limits"),
    [(5, 75, 1024, {}), (5, 75, 4, LARGE_INPUT_CONF), (2, 40, 7, {})],
    ids=["usual", "tiled and salted", "loose"],
)
def test_components_and_links_match_brute_force(
    spark, width, percent, slice_sets, limits
):
    expected, links = brute_force_jaccard(corpus(), width, percent)
    with settings(spark, limits):
        joined = JaccardJoin(table(spark, corpus()), width, percent, slice_sets)
        assert_rows(joined.components(), expected)
        representatives = dict(rows_of(joined.representatives()))
        actual_links = rows_of(joined.links())
    assert all(
        (representatives[left] == representatives[right]) == (similarity == 1)
        for (left, right), similarity in links.items()
    )
    assert_rows(
        actual_links,
        [
            (*pair, links[pair])
            for pair in links
            if set(pair) <= set(representatives.values())
        ],
    )


def test_components_match_brute_force_on_generated_documents(spark, shop_dir):
    expected, _ = brute_force_jaccard(
        rows_of(query_duckdb(shop_dir, "SELECT doc_id, text FROM documents"))
    )
    assert_rows(near_duplicate_components(spark, shop_dir), expected)


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    text, other_text = (" ".join(generate_words(seed, 60)) for seed in (1, 2))
    expected = [(1, text), (3, other_text), (4, None), (4, None), (5, ""), (None, text)]
    joined = JaccardJoin(
        table(spark, [*expected, (1, text), (2, text.upper()), (3, f"{text} more")])
    )
    assert_rows(
        joined.deduplicated(),
        [(*row, *"x" * len(CONFLICTING_COLUMNS)) for row in expected],
    )
    assert_rows(
        joined.components().filter("doc_id IS NULL OR doc_id = 1"),
        [(None, 56, None, 0), *[(1, 56, 1, 3)] * 2],
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    text = concat(lit(" ".join(generate_words(1, 50)) + " "), col("id") % 30_000)
    joined = JaccardJoin(
        spark.range(60_000).select(col("id").alias("doc_id"), text.alias("text")),
        slice_sets=100,
    )
    assert_rows(joined.components().drop("doc_id").distinct(), [(47, 0, 59_999)])


def test_empty_input(spark):
    joined = JaccardJoin(table(spark, []))
    assert joined.components().isEmpty() and joined.links().isEmpty()


def test_rejects_invalid_min_percent(spark):
    with pytest.raises(ValueError, match="min_percent"):
        JaccardJoin(table(spark, []), min_percent=0)
