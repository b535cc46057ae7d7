"""Test token targets against hand-computed values, rates against iterative scaling, and copies against targets."""

import random
from collections import Counter

import numpy as np
import pytest

from tallymill.llm.mixing import Mixer, allocate_token_budget, source_mix
from tallymill.session import settings
from tests.llm.support import CONFLICTING_COLUMNS, table
from tests.support import LARGE_INPUT_CONF, assert_rows, rows_of

SCHEMA = "doc_id long, text string, source string, lang string"


def corpus():
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            "word\t" * rng.randrange(60),
            rng.choice(["B", "B", "a", "é", "😀", None]),
            rng.choice("xxy"),
        )
        for doc_id in range(900)
    ]
    return [*rows, (900, None, "silent", "x"), (901, "a b\x0bc", "a", "y")]


def count_words(text):
    return len((text or "").encode().split())


@pytest.fixture(scope="module")
def mixer(spark):
    return Mixer(table(spark, corpus(), SCHEMA), ["source", "lang"])


def test_budget_shortfall_is_redistributed_by_weight():
    sizes = {"a": 10, "b": 100, "c": 1000, None: 890, "e": 0}
    weights = {"a": 5, "b": 1, "c": 2, None: 1, "e": 9}
    assert allocate_token_budget(sizes, weights, 0.5, 2) == {
        "a": 20,
        "b": 200,
        "c": 520,
        None: 260,
        "e": 0,
    }
    assert allocate_token_budget(sizes, {"a": 1, "b": 0}, 5, 2) == {
        "a": 20,
        "b": 0,
        "c": 0,
        None: 0,
        "e": 0,
    }


def test_default_mix_is_partition_invariant_and_within_half_a_document_of_targets(
    spark, tmp_path
):
    rows = corpus()
    table(spark, rows, SCHEMA).write.parquet(str(tmp_path / "one/documents.parquet"))
    table(spark, rows[::-1], SCHEMA).repartition(7).write.parquet(
        str(tmp_path / "other/documents.parquet")
    )
    actual = rows_of(source_mix(spark, str(tmp_path / "one")))
    with settings(spark, LARGE_INPUT_CONF):
        assert_rows(source_mix(spark, str(tmp_path / "other")), actual)

    weights = {"B": 5, "a": 2, "silent": 1, "é": 5, "😀": 2, None: 1}
    sizes = {
        source: sum(count_words(row[1]) for row in rows if row[2] == source)
        for source in weights
    }
    targets = allocate_token_budget(sizes, weights, 1.5, 2)
    expected = [
        (doc_id, count_words(text), sizes[source], targets[source])
        for doc_id, text, source, _ in rows
    ]
    assert_rows([row[:4] for row in actual], expected)
    assert all(
        sampled_tokens in (0, size, 2 * size)
        for _, size, _, _, sampled_tokens, *_ in actual
    )
    assert all(
        abs(sum(row[4] for row in actual if row[5] == source) - targets[source]) <= 30
        for source in targets
    )


@pytest.mark.parametrize("share_of_y", [0.4, 0.55], ids=["free", "capped"])
def test_rates_for_source_and_language_targets_match_iterative_scaling(
    mixer, share_of_y
):
    sizes = mixer.group_sizes("source")
    source_targets = {
        source: size * (1.5 if source == "a" else 0.9)
        for source, size in sizes.items()
        if size
    }
    lang_targets = {
        "x": (1 - share_of_y) * sum(source_targets.values()),
        "y": share_of_y * sum(source_targets.values()),
    }
    word_counts = Counter(
        row[2:] for row in corpus() for _ in range(count_words(row[1]))
    )
    tokens = np.array(
        [
            [word_counts[source, lang] for lang in lang_targets]
            for source in source_targets
        ]
    )
    scale_factors = np.ones(tokens.shape)
    for _ in range(3000):
        scale_factors *= (
            list(source_targets.values())
            / (tokens * np.minimum(scale_factors, 2)).sum(axis=1)
        )[:, None]
        scale_factors *= list(lang_targets.values()) / (
            tokens * np.minimum(scale_factors, 2)
        ).sum(axis=0)
    assert (scale_factors.max() > 2) == (share_of_y > 0.5)

    copies = mixer.copies(mixer.plan({"source": source_targets, "lang": lang_targets}))
    rates = {
        (source, lang): rate
        for source, lang, rate in rows_of(copies.select("groups.*", "rate").distinct())
    }
    assert np.allclose(
        [[rates[source, lang] for lang in lang_targets] for source in source_targets],
        np.minimum(scale_factors, 2),
        atol=1e-5,
    )


def test_mix_replicates_rows_with_all_columns(mixer):
    mixed_df = mixer.mix(mixer.plan({"source": {"a": 0, None: 10**9, "absent": 5}}))
    copies = {"a": 0, None: 2}
    assert_rows(
        mixed_df,
        [
            (*row, *"x" * len(CONFLICTING_COLUMNS))
            for row in corpus()
            for _ in range(copies.get(row[2], 1))
        ],
    )


def test_rejects_conflicting_targets(mixer):
    sizes = mixer.group_sizes("source")
    with pytest.raises(ValueError, match="contradict"):
        mixer.plan({"source": sizes, "lang": {"x": 100, "y": 100}})


def test_handles_duplicate_rows_null_ids_and_long_text(spark):
    rows = (
        [(1, "a b", "s", None)] * 2
        + [(None, "a b", "s", None)] * 2
        + [(2, "a " * 500_000, "long", None)]
    )
    mixer = Mixer(table(spark, rows, SCHEMA))
    assert mixer.group_sizes("source") == {"long": 500_000, "s": 8}
    copies_by_id = Counter(
        doc_id
        for (doc_id,) in rows_of(
            mixer.mix(mixer.plan({"source": {"s": 12}})).select("doc_id")
        )
    )
    assert copies_by_id in ({1: 4, None: 2, 2: 1}, {1: 2, None: 4, 2: 1})


def test_empty_input(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert source_mix(spark, str(tmp_path)).isEmpty()
