"""Test exact phrase matching against a naive search, and edited notices against hand-computed spans."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill import session
from tallymill.llm.license_scan import (
    lcs_length,
    find_licenses,
    license_report,
    standard_templates,
)
from tallymill.llm.license_texts import NOTICES
from tests.llm.support import generate_words, table
from tests.support import LARGE_INPUT_CONF, assert_rows, rows_of

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
TEXT_FRAGMENTS = [
    "under the",
    "MIT License",
    "Apache license",
    "version",
    "2.0",
    "20",
    "CC BY",
    "nc",
    "cc",
    "é",
    "ncé",
    "mİt",
]


def reference_license_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def spans_by_id(df):
    return {
        doc_id: [tuple(span.values()) for span in spans]
        for doc_id, _, spans in rows_of(df)
    }


def test_report_matches_reference_scan(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choice(TEXT_FRAGMENTS) + rng.choice(" -,\n_") for _ in range(120))
        for _ in range(300)
    ]
    texts += [
        None,
        "",
        "...",
        "cc by nc",
        "cc by",
        "cc by nc " * 5000,
        "x " * 200_000 + "under the MIT license",
    ]
    table(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    report = rows_of(license_report(spark, str(tmp_path)))
    assert_rows(
        [row[:6] for row in report],
        [(doc_id, *reference_license_scan(text)) for doc_id, text in enumerate(texts)],
    )
    for *_, phrase_labels, labels, score in report:
        assert set(phrase_labels.split(",")) - {""} <= set(labels.split(",")) and (
            0.8 <= score <= 1
        ) == bool(labels)


def test_each_notice_matches_its_own_template_over_similar_ones(spark):
    documents = table(
        spark, enumerate(f"Some words. {text} More words." for _, text in NOTICES)
    )
    actual = spans_by_id(find_licenses(documents, standard_templates(spark)))
    for doc_id, (label, _) in enumerate(NOTICES):
        assert [(span[0], *span[2:]) for span in actual[doc_id] if not span[3]] == [
            (2, label, False, 1.0)
        ]


def test_merges_nearby_alignment_diagonals_and_verifies_spans(spark):
    words = generate_words(1, 40)
    rows = [("own", " ".join(words), False)] * 2
    rows += [("short", "w1 w2", False), ("void", None, True), (None, "a b c", True)]
    texts = [
        words[:10] + ["three", "more", "words"] + words[10:25] + words[27:],
        words[:10] + ["other", words[11], "other"] + words[13:],
        words + words,
        words[:20] + generate_words(2, 30) + words[20:],
        [word if pos % 4 < 3 else "other" for pos, word in enumerate(words)],
    ]
    with session.settings(spark, LARGE_INPUT_CONF):
        templates = table(spark, rows, "label string, text string, exact boolean")
        actual = spans_by_id(
            find_licenses(table(spark, enumerate(map(" ".join, texts))), templates)
        )
    assert actual == {
        0: [(0, 41, "own", False, 38 / 41)],
        1: [(0, 40, "own", False, 38 / 40)],
        2: [(0, 40, "own", False, 1.0), (40, 40, "own", False, 1.0)],
        3: [],
        4: [],
    }


def test_preserves_duplicate_rows_and_ids(spark):
    rows = [
        (1, "cc by nc"),
        (1, "cc by nc"),
        (1, "no license"),
        (None, "x cc by nc"),
        (None, None),
    ]
    result_df = find_licenses(table(spark, rows), standard_templates(spark)).select(
        "doc_id", "n_words", "spans.first_word"
    )
    assert_rows(
        result_df, [(1, 3, [0]), (1, 3, [0]), (1, 2, []), (None, 4, [1]), (None, 0, [])]
    )


def test_empty_tables(spark):
    assert find_licenses(table(spark, []), standard_templates(spark)).isEmpty()
    assert_rows(
        find_licenses(
            table(spark, [(1, "cc by nc")]), standard_templates(spark).limit(0)
        ),
        [(1, 3, [])],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)))
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for pos, right_word in enumerate(right):
            row.append(
                prev_row[pos] + 1
                if left_word == right_word
                else max(prev_row[pos + 1], row[-1])
            )
    assert lcs_length(left, right) == row[-1]
