"""License detection in documents using n-gram matching and diagonal voting.

Each word n-gram in a document is joined to its occurrences in the templates. Each hit votes for its diagonal:
the document position minus the template position. A verbatim copy of a template puts all its votes on one
diagonal, while insertions and deletions shift later votes to a nearby one. Nearby diagonals are therefore merged
into bands, and each span with enough votes is verified by aligning its words with the template's.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.llm.batches import to_list_array, iter_chunk_slices
from tallymill.llm.corpus import document_key, read_corpus, use_small_batches
from tallymill.llm.license_texts import NOTICES, PHRASES
from tallymill.llm.words import ALPHANUMERIC, Words
from tallymill.operators.joins import lookup_join
from tallymill.workspace import materialize

GRAM_WORDS = 3
MAX_DRIFT = 6
MIN_SCORE = 0.8

_SPAN_FIELDS = ["first_word", "n_words", "label", "exact", "score"]


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the templates in `license_texts` as a DataFrame with ``label``, ``text`` and ``exact``."""
    rows = [
        (*template, exact)
        for templates, exact in [(PHRASES, True), (NOTICES, False)]
        for template in templates
    ]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), ["label", "text", "exact"])
    ).coalesce(1)


def find_licenses(
    documents: DataFrame,
    templates: DataFrame,
    ngram_size: int = GRAM_WORDS,
    max_drift: int = MAX_DRIFT,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted license ``spans`` for each input row.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A span has ``first_word``
    (zero-based), ``n_words``, its template's ``label`` and ``exact``, and a ``score``: the length of the longest
    common subsequence of the span and template words, divided by the length of the longer of the two.

    Exact templates are reported at every verbatim occurrence. Fuzzy matches must reach ``min_score``, and each
    insertion or deletion is limited to ``max_drift`` words or a quarter of the template, whichever is smaller.
    Where fuzzy matches overlap, only the best is reported, with ties broken by label.

    Texts are never truncated or shuffled. Null and empty texts have no words and no spans. Other columns are
    ignored. Templates shorter than ``ngram_size`` words never match.
    """
    use_small_batches(documents.sparkSession)
    template_words = materialize(_tokenize_templates(templates), "templates")
    postings = template_words.select(
        "template",
        "exact",
        "length",
        "words",
        posexplode("words").alias("offset", "word"),
    )
    postings = postings.filter(col("offset") + ngram_size <= col("length"))
    postings = postings.select(
        _hash_ngram("offset", ngram_size), "template", "exact", "length", "offset"
    )

    # Store a few lookahead words with each hit so that spans can be verified without rereading the texts.
    # Keep the row for each document's first word, even if it is not a hit, so every document reaches the output.
    doc_words = documents.select(
        document_key().alias("key"), _word_hashes("text").alias("words")
    )
    doc_ngrams = doc_words.select(
        "key", "words", posexplode_outer("words").alias("position", "word")
    ).select(
        "key",
        "position",
        size("words").cast("long").alias("n_words"),
        _hash_ngram("position", ngram_size),
        F.slice("words", col("position") + 1, ngram_size + 2 * max_drift).alias(
            "ahead"
        ),
    )
    ngram_index = postings.groupBy("gram").agg(
        collect_list(struct(*postings.columns[1:])).alias("places")
    )
    is_first = zeroifnull("position") == 0
    scanned = lookup_join(doc_ngrams, ngram_index, ["gram"], "left").filter(
        is_first | col("places").isNotNull()
    )
    scanned = materialize(
        scanned.withColumn("ahead", when(col("places").isNotNull(), col("ahead"))),
        "hits",
    )

    hits = (
        scanned.select("key", "position", "ahead", inline("places"))
        .distinct()
        .repartition("key")
    )
    spans = _remove_overlapping_spans(
        _verify_candidates(
            _find_candidate_bands(hits, ngram_size, max_drift, min_score),
            template_words,
            min_score,
        )
    )
    spans_by_doc = spans.groupBy("key").agg(
        sort_array(collect_list(struct(*_SPAN_FIELDS))).alias("spans")
    )
    results = (
        scanned.filter(is_first)
        .select("key", "n_words")
        .join(spans_by_doc, "key", "left")
    )
    return results.select(
        "key.doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact match positions, all matched labels, and best span score (0 if no match)."""
    results = find_licenses(
        read_corpus(spark, data_dir, "documents", "doc_id", "text"),
        standard_templates(spark),
    )

    def format_labels(spans_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_col}.label")), ",")

    return results.withColumn(
        "phrases", F.filter("spans", lambda span: span.exact)
    ).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.first_word").alias("first_word"),
        array_max("phrases.first_word").alias("last_word"),
        format_labels("phrases").alias("base_labels"),
        format_labels("spans").alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using the bit-parallel method of Crochemore et al. (2001)."""
    match_masks: dict[int, int] = {}
    for pos, word in enumerate(left):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    unmatched = full_mask = (1 << len(left)) - 1
    for word in right:
        matched = unmatched & match_masks.get(word, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(left) - unmatched.bit_count()


def _word_hashes(text_col: str) -> Column:
    @arrow_udf("array<long>")
    def word_hashes(texts: pa.Array) -> pa.Array:
        tokenized = (
            Words.of(texts[chunk], ALPHANUMERIC) for chunk in iter_chunk_slices(texts)
        )
        return pa.concat_arrays(
            [
                to_list_array(words.bounds, words.hashes().view(np.int64))
                for words in tokenized
            ]
        )

    return word_hashes(text_col)


def _hash_ngram(position_col: str, ngram_size: int) -> Column:
    return xxhash64(
        *(get("words", col(position_col) + offset) for offset in range(ngram_size))
    ).alias("gram")


def _tokenize_templates(templates: DataFrame) -> DataFrame:
    tokenized = (
        templates.select("label", "exact", _word_hashes("text").alias("words"))
        .dropna()
        .distinct()
    )
    return tokenized.withColumns(
        {"template": xxhash64("label", "exact", "words"), "length": size("words")}
    )


def _find_candidate_bands(
    hits: DataFrame, ngram_size: int, max_drift: int, min_score: float
) -> DataFrame:
    """Return the bands of nearby diagonals that have enough votes to reach ``min_score``, each with its hits."""
    group_cols = ["key", "template", "exact", "length"]
    diagonals = hits.groupBy(
        *group_cols, (col("position") - col("offset")).alias("diagonal")
    ).agg(
        count("*").alias("votes"),
        collect_list(struct("position", "ahead")).alias("hits"),
    )
    diagonal_window = Window.partitionBy(*group_cols).orderBy("diagonal")
    drift = when(col("exact"), 0).otherwise(
        least(lit(max_drift), floor(col("length") / 4))
    )
    is_band_start = col("diagonal") - lag("diagonal").over(diagonal_window) > drift
    bands = (
        diagonals.withColumn("opens", is_band_start)
        .withColumn("band", count_if("opens").over(diagonal_window))
        .groupBy(*group_cols, "band")
        .agg(F.sum("votes").alias("votes"), flatten(collect_list("hits")).alias("hits"))
    )
    # Each edited word removes the votes of all n-grams that contain it.
    max_edits = when(col("exact"), 0).otherwise(ceil((1 - min_score) * col("length")))
    first_word = array_min("hits.position").cast("long")
    return bands.filter(
        col("votes") > col("length") - ngram_size * (max_edits + 1)
    ).select(
        *group_cols,
        "hits",
        first_word.alias("first_word"),
        (array_max("hits.position") + ngram_size).alias("end"),
    )


def _verify_candidates(
    bands: DataFrame, template_words: DataFrame, min_score: float
) -> DataFrame:
    @arrow_udf("int")
    def count_aligned_words(
        templates: pa.Array, hits: pa.Array, ends: pa.Array
    ) -> pa.Array:
        counts = []
        for template, band_hits, end in zip(
            templates.to_pylist(), hits.to_pylist(), ends.to_pylist()
        ):
            words = {
                pos: word
                for hit in band_hits
                for pos, word in enumerate(hit["ahead"], hit["position"])
            }
            counts.append(
                lcs_length(template, [words[pos] for pos in sorted(words) if pos < end])
            )
        return pa.array(counts, pa.int32())

    spans = lookup_join(
        bands, template_words.select("template", "label", "words"), ["template"]
    ).withColumns(
        {
            "aligned": count_aligned_words("words", "hits", "end"),
            "n_words": col("end") - col("first_word"),
        }
    )
    scored = spans.withColumn("score", col("aligned") / greatest("length", "n_words"))
    return scored.filter(
        col("score") >= when(col("exact"), 1.0).otherwise(min_score)
    ).drop("words", "hits")


def _remove_overlapping_spans(spans: DataFrame) -> DataFrame:
    position_window = Window.partitionBy("key", "exact").orderBy(
        "first_word", "end", "template"
    )
    prev_max_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_window = Window.partitionBy("key", "exact", "stretch")
    rank_window = overlap_window.orderBy(
        (col("aligned") * col("score")).desc(), "label", "first_word", "template"
    )
    return (
        spans.withColumn("opens", col("first_word") >= prev_max_end)
        .withColumn("stretch", count_if("opens").over(position_window))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("exact") | (col("place") == 1))
    )
