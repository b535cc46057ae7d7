"""Test the regex patterns against Python's `re`, and the Markov models on held-out tokens. All credentials are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains

from tallymill.llm.secret_scan import (
    RandomnessModel,
    find_secrets,
    generate_labelled_samples,
    secret_report,
)
from tallymill.plans.summary import get_plan_text, summarize_plan
from tests.llm.support import table
from tests.support import assert_rows, rows_of

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    "token",
    "PassWD",
    "api_key",
    "ApiKey",
    "toKen",
    "=",
    ": ",
    "  ",
    '"',
    "'",
    "\n",
    "😀",
    "é",
    "abc",
    "x.y",
]
TEXT_FRAGMENTS += ["AKIA", "MADEUP00", "0123456789ab", "deadbeefdead"]


def find_regex_spans(text):
    assignments = [
        match
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
        if len(match[2]) >= 6
    ]
    access_keys = [
        match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
    ]
    hex_strings = [
        match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
    ]
    matches = {"assign": assignments, "access": access_keys, "hex": hex_strings}
    return sorted(
        ((kind, *match.span()) for kind in matches for match in matches[kind]),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def model(spark, shop_dir):
    return RandomnessModel.fit(
        generate_labelled_samples(spark.read.parquet(f"{shop_dir}/documents.parquet"))
    )


def flagged_fraction(spark, model, tokens):
    result_df = find_secrets(table(spark, enumerate(tokens)), model)
    return result_df.where(array_contains("spans.kind", "random")).count() / len(tokens)


def test_report_matches_python_regex_on_fuzzed_text(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=150)) for _ in range(400)]
    texts += [
        None,
        "",
        "token=token = abcdefgh",
        "AKIA" + "0" * 24,
        "😀 secret=abcdef " * 20_000,
        "a" * 300_000,
    ]
    table(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    report = secret_report(spark, str(tmp_path))
    assert summarize_plan(report).shuffles == 0 and not re.search(
        "Python|Arrow|Pandas", get_plan_text(report)
    )

    actual = rows_of(report)
    assert len(actual) == len(texts) and all(
        sum(row[column] for row in actual) > 5 for column in (1, 2, 3)
    )
    for doc_id, *counts, digest, spans in actual:
        expected = find_regex_spans(texts[doc_id] or "")
        serialized = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [
            sum(span[0] == kind for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(serialized.encode()).hexdigest()
        assert (
            ",".join(span for span in spans.split(",") if not span.startswith("random"))
            == serialized
        )


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ],
    ids=["base 64", "base 36", "upper-case hex"],
)
def test_flags_unseen_random_strings(spark, model, alphabet):
    rng = random.Random(1)
    assert (
        flagged_fraction(
            spark, model, ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
        )
        > 0.95
    )


def test_low_false_positive_rate_on_unseen_identifiers_and_numbers(spark, model):
    namespaces = F, spark, spark.range(0), pytest, re, hashlib
    identifiers = {
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 16
    }
    assert len(identifiers) > 100
    assert (
        flagged_fraction(
            spark,
            model,
            [*identifiers, "4000123412341234", "-" * 40, "internationalisation"],
        )
        < 0.03
    )


def test_fit_learns_from_training_labels(spark):
    samples = [
        ("abab" * 5, True),
        ("aabb" * 5, False),
        (None, True),
        ("abab", None),
        ("", False),
        ("é", True),
    ] * 20
    fitted_model = RandomnessModel.fit(
        table(spark, samples, "token string, is_random boolean")
    )
    assert [
        flagged_fraction(spark, fitted_model, [token * 10])
        for token in ("abab", "aabb")
    ] == [1, 0]
    assert set(
        RandomnessModel.fit(
            table(spark, [], "token string, is_random boolean")
        ).log_ratios
    ) == {0}


def test_spans_include_matched_text_and_all_rows_are_preserved(spark, model):
    text = "é key q7Zp0XvK3mB9wLr2Tj8Y end"
    span = {"kind": "random", "start": 6, "end": 26, "match": text[6:26]}
    result_df = find_secrets(table(spark, [(1, text), (1, text), (None, None)]), model)
    assert_rows(result_df, [(1, [span]), (1, [span]), (None, [])])


def test_empty_input(spark):
    documents = table(spark, [])
    assert find_secrets(
        documents, RandomnessModel.fit(generate_labelled_samples(documents))
    ).isEmpty()
