"""Detect credentials in text using only Spark's built-in functions.

Regular expressions match well-known secret formats. Other long tokens are classified by the log-likelihood ratio
of two character-level Markov chains, one trained on random strings and one on ordinary identifiers.
"""

import json
import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    elt,
    exists,
    explode,
    from_json,
    get,
    initcap,
    length,
    lit,
    lower,
    nullifzero,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tallymill.llm.corpus import bounded_sample, read_corpus, cumulative_sums

MIN_TOKEN_CHARS = 16
MIN_LOG_RATIO = 12.0
MAX_SAMPLE_DOCUMENTS = 500
SAMPLES_PER_DOCUMENT = 40

_ALPHABET = string.ascii_letters + string.digits + "+/_=-"
# List the characters explicitly: Java matches such a class with a single lookup, but checks ranges one by one.
_TOKEN_CHAR = f"[{_ALPHABET}]"
# State 0 represents both the start of a token and any character outside the alphabet.
_NUM_STATES = len(_ALPHABET) + 1
_PRIOR_COUNT = 10.0
_RANDOM_SAMPLES = 4000

# The regex for each span kind, in tie-breaking order. All but the last match fixed formats.
_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
    "random": f"(?<!{_TOKEN_CHAR}){_TOKEN_CHAR}{{{MIN_TOKEN_CHARS},}}",
}
_MIN_ASSIGNED_CHARS = 6

# Common identifier words, added to the training data so the model sees them even if the corpus has no source code.
_CODE_WORDS = """
    abstract access account adapter address application array async authentication backup buffer builder cache
    callback check child class client column command compile config connection context controller convert count
    create database debug default delete dispatch display document download element empty event exception execute
    export factory field file filter format function get graph group handler header helper http image implement
    index input instance interface item java job json key layout length library list load lock logger manager map
    maximum message method minimum model module name network next node notify null number object offset option
    output package parse path policy pool process property provider proxy public query queue read remove request
    response result retry schema search security server service session set size socket source status stream string
    submit switch symbol system table test thread timeout type update user util validate value view window worker
"""


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of each character transition in random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit both Markov chains on any number of rows with ``token`` and ``is_random``, skipping nulls.

        Only the transition counts, a few thousand per chain, are collected to the driver. Rare states are smoothed
        towards the chain's unigram frequencies. With no samples the chains are identical and no token is flagged.
        """
        transitions = samples.dropna().select(
            "is_random", explode(_transitions(col("token"))).alias("step")
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, transition, count in (
            transitions.groupBy("is_random", "step").count().collect()
        ):
            counts[is_random][transition] = count
        log_probs = zip(
            _compute_transition_log_probs(counts[True]),
            _compute_transition_log_probs(counts[False]),
        )
        return cls(
            tuple(
                round(random_logp - identifier_logp, 6)
                for random_logp, identifier_logp in log_probs
            )
        )

    def log_ratio(self, token: Column) -> Column:
        """Return the token's total log-likelihood ratio. A positive value means it is more likely a random string."""
        lookup = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return aggregate(
            _transitions(token),
            lit(0.0),
            lambda acc, transition: acc + get(lookup, transition),
        )


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = MAX_SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic ``token`` and ``is_random`` training rows for a corpus without labelled secrets.

    Identifiers are built in common naming styles from the words of at most ``max_documents`` documents,
    `SAMPLES_PER_DOCUMENT` from each. Random strings are hash digests in the encodings commonly used for keys.
    """
    spark = documents.sparkSession
    sampled_docs = bounded_sample(documents.select("doc_id", "text"), max_documents)
    code_docs = spark.range(0, max_documents // 4 + 1, 1, 1).select(
        col("id").alias("doc_id"), lit(_CODE_WORDS)
    )
    words = sampled_docs.union(code_docs).select(
        "doc_id", regexp_extract_all(lower("text"), lit("[a-z]+"), 0).alias("words")
    )

    def sample_word(sample_id: Column, pos: int) -> Column:
        return get(
            "words",
            pmod(F.hash("doc_id", sample_id, lit(pos)), nullifzero(size("words"))),
        )

    sample_ids = sequence(lit(1), lit(SAMPLES_PER_DOCUMENT))
    triples = transform(
        sample_ids,
        lambda sample_id: array(*(sample_word(sample_id, pos) for pos in range(3))),
    )
    identifiers = words.select(explode(triples).alias("parts")).filter(
        get("parts", 0).isNotNull()
    )
    identifiers = identifiers.select(
        _build_identifier(col("parts")).alias("token"), lit(False).alias("is_random")
    )
    random_strings = spark.range(0, _RANDOM_SAMPLES, 1, 1).select(
        explode(_generate_random_strings(col("id"))), lit(True)
    )
    return identifiers.union(random_strings)


def find_secrets(
    documents: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Scan documents for secrets without a shuffle, returning ``doc_id`` and ``spans`` for each input row.

    A span has ``kind``, ``start``, ``end`` and ``match``. Offsets are 0-based code points, and ``end`` is exclusive.
    Spans are sorted by start, then by kind, and spans of different kinds may overlap:

    - ``assign``: a keyword such as password or token, assigned a value of 6 or more characters
    - ``access``: a cloud access key id
    - ``hex``: 24 or more lower-case hexadecimal digits
    - ``random``: a token of `MIN_TOKEN_CHARS` or more characters with a log-likelihood ratio >= ``min_log_ratio``

    Texts are scanned in full regardless of length; null and empty texts have no spans. Other columns are ignored.
    """
    validators = {
        "assign": lambda match: length(regexp_extract(match, _PATTERNS["assign"], 2))
        >= _MIN_ASSIGNED_CHARS,
        "random": lambda match: model.log_ratio(match) >= min_log_ratio,
    }

    def extract_matches(kind: str) -> Column:
        return regexp_extract_all("text", lit(_PATTERNS[kind]), 0)

    def build_spans(kind: str) -> Column:
        spans = _locate_matches(col("text"), col(kind), kind)
        return (
            F.filter(spans, lambda span: validators[kind](span["match"]))
            if kind in validators
            else spans
        )

    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    texts = texts.withColumn("random", extract_matches("random"))
    # Run each regex only on texts that meet a necessary condition for a match, which is far cheaper to check.
    prefilters = {
        "assign": col("text").contains("=") | col("text").contains(":"),
        "access": exists("random", lambda token: token.contains("AKIA")),
        "hex": exists("random", lambda token: token.rlike(_PATTERNS["hex"])),
    }
    match_cols = {
        kind: when(cond, extract_matches(kind)).otherwise(array())
        for kind, cond in prefilters.items()
    }
    spans = sort_array(concat(*map(build_spans, _PATTERNS)))
    output_spans = transform(
        spans,
        lambda span: struct(
            *(span[f].alias(f) for f in ("kind", "start", "end", "match"))
        ),
    )
    return texts.withColumns(match_cols).select("doc_id", output_spans.alias("spans"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans without their values, plus counts and a digest of the fixed-format spans."""
    documents = read_corpus(spark, data_dir, "documents", "doc_id", "text")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(
        documents, RandomnessModel.fit(generate_labelled_samples(documents))
    ).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("spans", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _locate_matches(text: Column, matches: Column, kind: str) -> Column:
    """Convert matches of one kind to spans, deriving offsets from the lengths of the matches and the gaps between."""
    gaps = F.slice(split(text, _PATTERNS[kind]), 1, size(matches))
    ends = cumulative_sums(
        zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
    )

    def build_span(end: Column, match: Column) -> Column:
        kind_order = lit(list(_PATTERNS).index(kind)).alias("order")
        start = (end - length(match)).alias("start")
        return struct(
            start,
            kind_order,
            end.alias("end"),
            lit(kind).alias("kind"),
            match.alias("match"),
        )

    return when(size(matches) > 0, zip_with(ends, matches, build_span)).otherwise(
        array()
    )


def _transitions(token: Column) -> Column:
    """Encode each of the token's state transitions as an index into the flattened transition matrix."""

    def to_state(character: Column) -> Column:
        return position(character, lit(_ALPHABET))

    bigrams = regexp_extract_all(concat(lit(" "), token), lit("(?s)(?=(..))"), 1)
    return transform(
        bigrams,
        lambda pair: to_state(pair.substr(1, 1)) * _NUM_STATES
        + to_state(pair.substr(2, 1)),
    )


def _compute_transition_log_probs(counts: Counter) -> list[float]:
    states = range(_NUM_STATES)
    out_counts = [
        sum(counts[src * _NUM_STATES + dst] for dst in states) for src in states
    ]
    in_counts = [
        1 + sum(counts[src * _NUM_STATES + dst] for src in states) for dst in states
    ]
    prior = [_PRIOR_COUNT * count / sum(in_counts) for count in in_counts]
    return [
        math.log(
            (counts[src * _NUM_STATES + dst] + prior[dst])
            / (out_counts[src] + _PRIOR_COUNT)
        )
        for src in states
        for dst in states
    ]


def _build_identifier(parts: Column) -> Column:
    """Build an identifier from the words, using their hash to choose the naming style."""
    pascal_case = array_join(transform(parts, initcap), "")
    number = F.abs(xxhash64(parts) % 10**18)
    styles = [
        *(array_join(parts, separator) for separator in ("", "_", "-", "/")),
        *(upper(array_join(parts, separator)) for separator in ("", "_")),
        pascal_case,
        concat(get(parts, 2), pascal_case),
        concat(pascal_case, (number % 100).cast("string")),
        concat_ws("_", parts, (number % 10_000).cast("string")),
        concat_ws("=", get(parts, 2), array_join(parts, "_")),
        regexp_replace(number.cast("string"), "(....)0", "$1-"),
    ]
    return elt(pmod(F.hash(parts), len(styles)) + 1, *styles)


def _generate_random_strings(seed: Column) -> Column:
    digest = sha2(seed.cast("string"), 256)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/=", "")
    return array(
        when(seed % 4 == 0, upper(digest)).otherwise(digest).substr(1, 24),
        when(seed % 2 == 0, translate(base64, "+/", "-_")).otherwise(base64),
        when(seed % 2 == 0, upper(alphanumeric))
        .otherwise(lower(alphanumeric))
        .substr(1, 16),
    )
