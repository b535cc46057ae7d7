"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are hashes of its affixes, its n-grams and the whole word. Learned transition weights
control how much evidence a language switch requires. Documents have only one label each, so training
sequences are built by concatenating excerpts from different documents to simulate code-switching.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    floor,
    greatest,
    length,
    lit,
    make_valid_utf8,
    nullifzero,
    struct,
    substring,
    when,
)

from tallymill.llm.batches import (
    to_list_array,
    get_parent_indices,
    iter_chunk_slices,
    concat_ranges,
    find_run_offsets,
)
from tallymill.llm.chain_crf import ForwardBackward
from tallymill.llm.corpus import (
    bounded_sample,
    hash_to_uniform,
    read_corpus,
    use_small_batches,
)
from tallymill.llm.words import LETTERS, Words, mix64
from tallymill.reporting import log

UNDETERMINED = "und"
MAX_TRAINING_DOCUMENTS = 3000
EXCERPT_CHARS = 300
MAX_LANGUAGES = 256
MIN_SCORE = 0.5
FOLDS = 5

_FEATURE_BITS = 17
_AFFIX_BYTES = (1, 2, 4)
_GRAM_BYTES = (2, 3)
_EPOCHS = 3
_MIN_TRAINING_STEPS = 60
_EXCERPTS_PER_STEP = 60
_EXCERPTS_PER_CHAIN = 3
_LEARNING_RATE = 0.15
_WEIGHT_DECAY = 0.02
_TRANSITION_LEARNING_RATE = 0.6
_SCORES_PER_BATCH = 2**23

_SPAN_FIELDS = ["start", "end", "lang"]
_PREDICTION_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF with ``weights`` per language and hashed feature, and ``transitions`` between languages.

    ``scripts`` is a mask of the writing systems seen in training, indexed by the leading UTF-8 byte of their letters.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    scripts: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
        seed: int = 0,
        max_languages: int = MAX_LANGUAGES,
    ) -> "LanguageModel":
        """Train on rows with ``doc_id``, ``text`` and ``lang``, using gradient ascent on the likelihood.

        Samples at most ``max_documents`` rows, balanced across languages, and takes `EXCERPT_CHARS` characters
        from a pseudorandom offset in each. Rows with no language or no words are ignored. If no rows remain, the
        model has no languages. Each language adds half a megabyte to the model that every task holds, so more
        than ``max_languages`` languages raise a ValueError.
        """
        use_small_batches(labelled_df.sparkSession)
        sample = _sample_excerpts(labelled_df, max_documents, max_languages)
        words = _words(sample["text"].combine_chunks())
        nonempty_rows = np.flatnonzero(np.diff(words.bounds))
        languages, labels = np.unique(
            sample["lang"].to_numpy()[nonempty_rows], return_inverse=True
        )
        n_langs = len(languages)
        weights = np.zeros((n_langs, 2**_FEATURE_BITS), np.float32)
        scripts = np.isin(range(256), _get_script_codes(words))
        model = cls(tuple(languages), weights, np.zeros((n_langs, n_langs)), scripts)
        if n_langs > 1:
            model._train(words, nonempty_rows, labels, np.random.default_rng(seed))
        return model

    def identify(self, text: Column | str) -> Column:
        """Predict a text's dominant ``lang``, its expected fraction of the words (``score``), and language ``spans``.

        Words in a script not seen in training lower the score.
        A span is a run of words with the same most likely language, covering code points [``start``, ``end``).
        Ties go to the language that sorts first. Each text is one sequence, regardless of length. Null texts and
        texts with no letters are `UNDETERMINED` with score 0 and no spans, as is every text if the model has no
        languages.
        """

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_languages(texts: pa.Array) -> pa.Array:
            # Sort by length so that forward-backward processes sequences of similar length together.
            order = pc.sort_indices(pc.binary_length(texts))
            sorted_texts = texts.take(order)
            limit = _SCORES_PER_BATCH // max(len(self.languages), 4)
            predictions = pa.concat_arrays(
                [
                    self._verdicts(sorted_texts[chunk])
                    for chunk in iter_chunk_slices(sorted_texts, limit)
                ]
            )
            return predictions.take(pc.sort_indices(order))

        if not self.languages:
            return struct(lit(UNDETERMINED), lit(0.0), array()).cast(_PREDICTION_SCHEMA)
        return predict_languages(make_valid_utf8(text))

    def _verdicts(self, texts: pa.Array) -> pa.StructArray:
        words = _words(texts)
        lengths = np.diff(words.bounds)
        names = pa.array([*self.languages, UNDETERMINED])
        marginals = ForwardBackward(
            _Features(words).scores(self.weights), lengths, self.transitions
        ).marginals()
        rows = get_parent_indices(lengths)
        masked_probs = marginals * self.scripts[_get_script_codes(words)]
        scores = np.round(
            [
                np.bincount(rows, probs, len(texts)) / np.maximum(lengths, 1)
                for probs in masked_probs
            ],
            6,
        )

        labels = marginals.argmax(axis=0)
        run_offsets = find_run_offsets(rows, labels)
        first_idx = run_offsets[:-1]
        last_idx = run_offsets[1:] - 1
        byte_offsets = np.array(
            [
                words.origins[rows[first_idx]],
                words.starts[first_idx],
                (words.starts + words.lengths)[last_idx],
            ]
        )
        origins, starts, ends = byte_offsets - _find_continuation_bytes(
            words
        ).searchsorted(byte_offsets)
        spans = pa.StructArray.from_arrays(
            [starts - origins, ends - origins, names.take(labels[first_idx])],
            _SPAN_FIELDS,
        )

        top_langs = names.take(
            np.where(lengths > 0, scores.argmax(axis=0), len(self.languages))
        )
        fields = [
            top_langs,
            scores.max(axis=0),
            to_list_array(run_offsets.searchsorted(words.bounds), spans),
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "spans"])

    def _train(
        self,
        words: Words,
        excerpt_indices: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Train with AdaGrad, building each mini-batch's sequences from random segments of a few excerpts."""
        weight_grad_sq = np.full_like(self.weights, 1e-2)
        transition_grad_sq = np.full_like(self.transitions, 1e-2)
        for _ in range(
            max(
                _MIN_TRAINING_STEPS,
                _EPOCHS * len(excerpt_indices) // _EXCERPTS_PER_STEP,
            )
        ):
            batch = rng.integers(len(excerpt_indices), size=_EXCERPTS_PER_STEP)
            word_counts = np.diff(words.bounds)[excerpt_indices[batch]]
            segment_lengths = rng.integers(1, word_counts + 1)
            starts = words.bounds[excerpt_indices[batch]] + rng.integers(
                word_counts - segment_lengths + 1
            )
            features = _Features(words, concat_ranges(starts, segment_lengths))
            lengths = segment_lengths.reshape(-1, _EXCERPTS_PER_CHAIN).sum(axis=1)
            one_hot = np.eye(len(self.languages))[
                :, labels[batch].repeat(segment_lengths)
            ]

            posterior = ForwardBackward(
                features.scores(self.weights), lengths, self.transitions
            )
            feature_ids, gradient = features.gradient(one_hot - posterior.marginals())
            gradient -= _WEIGHT_DECAY * self.weights[:, feature_ids]
            weight_grad_sq[:, feature_ids] += gradient**2
            self.weights[:, feature_ids] += (
                _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[:, feature_ids])
            )

            same_sequence = np.diff(get_parent_indices(lengths)) == 0
            gradient = (one_hot[:, :-1] * same_sequence) @ one_hot[
                :, 1:
            ].T - posterior.expected_transitions()
            transition_grad_sq += gradient**2
            self.transitions[:] += (
                _TRANSITION_LEARNING_RATE * gradient / np.sqrt(transition_grad_sq)
            )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each input row, predicted from its text only."""
    predictions = documents.select("doc_id", model.identify("text").alias("verdict"))
    return predictions.select(
        "doc_id",
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.spans",
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose dominant language scores at least ``min_score``, preserving all columns and duplicates.

    Texts that only quote another language are kept. Texts with no letters, in an unknown script or with no
    dominant language are dropped. A model with no languages cannot score texts, so all texts with a letter are kept.
    """
    if not model.languages:
        log.warning(
            "No language has been learned, so only texts without a letter are rejected"
        )
        return documents.filter(col("text").rlike(r"\p{L}"))
    return documents.filter(nullifzero(model.identify("text")["score"]) >= min_score)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one fifth of the documents ``held_out`` from training."""
    documents = read_corpus(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    predictions = identify_languages(
        documents, LanguageModel.fit(documents.filter(~held_out))
    )
    n_spans = F.size("spans").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


class _Features:
    """Hashed features for the selected words, computed once per distinct word."""

    def __init__(self, words: Words, indices: np.ndarray | slice = slice(None)):
        starts = words.starts[indices]
        lengths = words.lengths[indices]
        encoded = pa.array(words.hashes(indices)).dictionary_encode()
        self._kinds = encoded.indices.to_numpy()
        vocabulary = encoded.dictionary.to_numpy()
        representatives = np.empty(len(vocabulary), np.int64)
        representatives[self._kinds] = np.arange(len(starts))
        starts = starts[representatives]
        lengths = lengths[representatives]

        word_features = [vocabulary]
        for size in _AFFIX_BYTES:
            affix_sizes = np.minimum(lengths, size)
            word_features += [
                words.read(starts, affix_sizes),
                words.read(starts + lengths - affix_sizes, affix_sizes),
            ]
        # Start n-grams one byte early to include the separator before the word.
        positions = concat_ranges(starts - 1, lengths)
        ngrams = [words.read(positions, size) for size in _GRAM_BYTES]
        feature_ids = [
            _hash_features(values, template_id)
            for template_id, values in enumerate(word_features + ngrams)
        ]
        self._whole = feature_ids[: len(word_features)]
        self._grams = feature_ids[len(word_features) :]
        self._lengths = lengths
        self._firsts = np.cumsum(lengths) - lengths

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return emission scores, the sum of each word's feature weights, with one row per language."""
        scores = np.zeros((len(weights), len(self._lengths)))
        for lang_scores, lang_weights in zip(scores, weights):
            lang_scores += sum(lang_weights.take(ids) for ids in self._whole)
            lang_scores += np.add.reduceat(
                sum(lang_weights.take(ids) for ids in self._grams), self._firsts
            )
        return scores.take(self._kinds, axis=1)

    def gradient(self, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature ids and the word errors summed per feature, with one row per language."""
        word_ids = [np.arange(len(self._lengths))] * len(self._whole) + [
            get_parent_indices(self._lengths)
        ] * len(self._grams)
        feature_ids, inverse = np.unique(
            np.concatenate(self._whole + self._grams), return_inverse=True
        )
        word_ids = np.concatenate(word_ids)
        return feature_ids, np.array(
            [
                np.bincount(inverse, np.bincount(self._kinds, row)[word_ids])
                for row in errors
            ]
        )


def _hash_features(values: np.ndarray, template_id: int) -> np.ndarray:
    """Map values to feature ids by multiply-shift hashing, with a different multiplier per feature template."""
    multiplier = mix64(np.array([template_id + 1], np.uint64)) | np.uint64(1)
    return (values * multiplier >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)


def _words(texts: pa.Array) -> Words:
    """Tokenize into lowercase runs of letters and non-ASCII characters. Texts with no letters yield no words."""
    return Words.of(
        pc.if_else(
            pc.match_substring_regex(texts, r"\p{L}"), pc.utf8_lower(texts), None
        ),
        LETTERS,
    )


def _get_script_codes(words: Words) -> np.ndarray:
    """Return the first byte of each word, mapping all ASCII bytes to 127."""
    return np.maximum(np.frombuffer(words.data, np.uint8)[words.starts], 127)


def _find_continuation_bytes(words: Words) -> np.ndarray:
    return np.flatnonzero(np.frombuffer(words.data, np.uint8) >> 6 == 0b10)


def _sample_excerpts(
    labelled_df: DataFrame, max_documents: int, max_languages: int
) -> pa.Table:
    valid_df = labelled_df.select("doc_id", "lang", "text").filter(
        col("lang").isNotNull()
    )
    counts = dict(valid_df.groupBy("lang").count().limit(max_languages + 1).collect())
    if len(counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    fractions = [
        when(col("lang") == lang, max_documents / len(counts) / count)
        for lang, count in counts.items()
    ]
    start = 1 + floor(
        hash_to_uniform("excerpt", "doc_id")
        * greatest(length("text") - EXCERPT_CHARS, lit(0))
    )
    excerpts = valid_df.withColumn(
        "text", make_valid_utf8(substring("text", start.cast("int"), EXCERPT_CHARS))
    )
    return bounded_sample(
        excerpts, max_documents, coalesce(*fractions, lit(1.0))
    ).toArrow()
