"""Test forward-backward against path enumeration, and the trained CRF on held-out and code-switched text."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallymill.llm.chain_crf import ForwardBackward
from tallymill.llm.language_id import (
    LanguageModel,
    document_languages,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.support import CONFLICTING_COLUMNS, table
from tests.support import query_duckdb, assert_rows, rows_of

# Three synthetic languages that all share the word "ha".
SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu"],
    "ze": ["zé", "bor", "sch", "ri"],
    "жу": ["жу", "ла", "ки", "до"],
}


def generate_sentence(lang, seed, length=30):
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(length)]
    return " ".join("ha" if pos % 5 == 2 else word for pos, word in enumerate(words))


def make_labelled_df(spark, rows):
    return table(spark, rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_sentence(lang, seed), lang)
        for seed, lang in enumerate([*SYLLABLES] * 30)
    ]
    edge_cases = [rows[0], (None, None, "ka"), (98, "123", "none"), (99, "ka", None)]
    return LanguageModel.fit(make_labelled_df(spark, rows + edge_cases))


def test_marginals_and_transitions_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5, 2])
    scores = 2 * rng.normal(size=(3, lengths.sum()))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    expected = np.zeros_like(transitions)
    for start, stop in pairwise([0, *np.cumsum(lengths)]):
        paths = [list(path) for path in product(range(3), repeat=stop - start)]
        path_scores = [
            scores[path, range(start, stop)].sum()
            + transitions[path[:-1], path[1:]].sum()
            for path in paths
        ]
        weights = np.exp(path_scores)
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[path, range(start, stop)] += weight
            np.add.at(expected, (path[:-1], path[1:]), weight)
    forward_backward = ForwardBackward(scores, lengths, transitions)
    assert np.allclose(forward_backward.marginals(), marginals) and np.allclose(
        forward_backward.expected_transitions(), expected
    )


def test_long_sequences_with_extreme_scores_are_numerically_stable():
    scores = 500 * np.random.default_rng(0).normal(size=(3, 5000))
    assert np.allclose(
        ForwardBackward(scores, np.array([5000]), 8 * np.eye(3))
        .marginals()
        .sum(axis=0),
        1,
    )


def test_detects_code_switching_and_labels_shared_words_by_context(spark, model):
    segments = [
        generate_sentence("ze", 200, 10).upper(),
        generate_sentence("жу", 201, 20),
        generate_sentence("ka", 202, 10),
    ]
    text = "1. " + ", ".join(segments) + "!"
    [(_, lang, score, spans)] = rows_of(
        identify_languages(table(spark, [(1, text)]), model)
    )
    assert (lang, score) == ("жу", pytest.approx(0.5, abs=0.02))
    assert [
        (text[span["start"] : span["end"]], span["lang"]) for span in spans
    ] == list(zip(segments, ["ze", "жу", "ka"]))
    assert (
        model.languages == ("ka", "ze", "жу")
        and (model.transitions.argmax(axis=1) == range(3)).all()
    )


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_sentence('ka', 1, 20_000)} {generate_sentence('ze', 2, 60_000)}"
    [(_, lang, score, _)] = rows_of(
        identify_languages(table(spark, [(1, text)]), model)
    )
    assert (lang, score) == ("ze", pytest.approx(0.75, abs=0.01))


def test_non_alphabetic_text_is_undetermined_and_low_confidence_text_is_dropped(
    spark, model
):
    non_alphabetic = [(None, None), (2, ""), (3, "12 + 3 — 😀 ²")]
    assert_rows(
        identify_languages(table(spark, non_alphabetic), model),
        [(row[0], "und", 0.0, []) for row in non_alphabetic],
    )
    high_confidence = [
        (4, f"{generate_sentence('ka', 300)} {generate_sentence('ze', 301, 25)}")
    ] * 2
    low_confidence = [
        (5, " ".join(generate_sentence(lang, 302) for lang in SYLLABLES)),
        (6, "αβγ δεζ 文字 karito"),
    ]
    documents = table(spark, [*non_alphabetic, *high_confidence, *low_confidence])
    assert_rows(
        filter_by_language_score(documents, model),
        [(*row, *"x" * len(CONFLICTING_COLUMNS)) for row in high_confidence],
    )


def test_ties_resolve_to_first_language(spark, model):
    zero_weight_model = LanguageModel(
        model.languages, 0 * model.weights, 0 * model.transitions, model.scripts
    )
    assert_rows(
        identify_languages(table(spark, [(1, "жу")]), zero_weight_model).drop("spans"),
        [(1, "ka", 0.333333)],
    )


def test_single_language_and_empty_models(spark):
    documents = table(spark, [(1, "word"), (2, "42")])
    single_lang_model, empty_model = (
        LanguageModel.fit(make_labelled_df(spark, rows))
        for rows in ([(1, "ka", "ka")], [])
    )
    assert_rows(
        identify_languages(documents, single_lang_model).drop("spans"),
        [(1, "ka", 1.0), (2, "und", 0.0)],
    )
    assert_rows(
        identify_languages(documents, empty_model).drop("spans"),
        [(1, "und", 0.0), (2, "und", 0.0)],
    )
    assert_rows(
        filter_by_language_score(documents, empty_model).select("doc_id"), [(1,)]
    )
    assert identify_languages(table(spark, []), single_lang_model).isEmpty()


def test_fit_supports_many_languages_and_enforces_max_languages(spark):
    langs = ["".join(letters) for letters in product("bdfgklmnp", "aeiou", "st")]
    train_df = make_labelled_df(
        spark,
        [
            (doc_id, f"{lang} {lang}{lang} " * 10, lang)
            for doc_id, lang in enumerate(langs)
        ],
    )
    assert_rows(
        identify_languages(train_df, LanguageModel.fit(train_df)).select(
            "doc_id", "lang_pred"
        ),
        enumerate(langs),
    )
    with pytest.raises(ValueError, match="more than 89 languages"):
        LanguageModel.fit(train_df, max_languages=89)


def test_classifies_held_out_documents_without_label_leakage(spark, shop_dir, tmp_path):
    predictions = rows_of(document_languages(spark, shop_dir))
    true_langs = dict(
        rows_of(query_duckdb(shop_dir, "SELECT doc_id, lang FROM documents"))
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in predictions
    )
    assert (
        np.mean(
            [
                lang == true_langs[doc_id]
                for doc_id, held_out, lang, *_ in predictions
                if held_out
            ]
        )
        > 0.98
    )

    corrupted_lang = when(
        col("doc_id").isin([row[0] for row in predictions if row[1]]), "xx"
    ).otherwise(col("lang"))
    documents = spark.read.parquet(f"{shop_dir}/documents.parquet").withColumn(
        "lang", corrupted_lang
    )
    documents.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(document_languages(spark, str(tmp_path)), predictions)
