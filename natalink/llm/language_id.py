"""Language identification using unigram models marginalized over all segmentations.

Each language has its own distribution over the subword pieces of a fixed public vocabulary. The
probability of a text is the sum over all its segmentations, computed with the forward algorithm.
Texts are split into words: lowercase runs of letters, each prefixed with a space. No piece crosses
a word boundary, so the sum factorizes over words, and both training and scoring use distinct words.

Training counts the words in all labelled texts on Spark, then runs expectation-maximization (EM) on
that table. Only one count per language and piece is collected. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalink.llm.frames import (
    column,
    load_arrays,
    map_batches,
    apply_text_udf,
    save_arrays,
    stored,
    text_or_empty,
    with_struct_fields,
)
from natalink.llm.lattice import Lattice, PieceVocabulary
from natalink.llm.text import (
    MemoizedFunction,
    list_lengths,
    slice_by_size,
    split_words,
    slice_texts_by_bytes,
)
from natalink.operators.bounded import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 500
# Fraction of each language's probability mass that is distributed uniformly over all pieces.
SMOOTHING = 0.01
# Prior probability that a text is in none of the model's languages.
OTHER_LANGUAGE_PRIOR = 0.01
# Size budget for a lattice, which stores one value per byte and language.
_LATTICE_CELLS = 1 << 21


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Per-language unigram models over a shared vocabulary.

    ``probabilities`` has one row per piece plus a final row of zeros, and one column per language.
    """

    vocabulary: PieceVocabulary
    languages: tuple[str, ...]
    priors: np.ndarray
    probabilities: np.ndarray

    def __reduce__(self):
        return type(self), (
            self.vocabulary,
            self.languages,
            self.priors,
            self.probabilities,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model without its vocabulary, which is publicly available."""
        params = {"priors": self.priors, "probabilities": self.probabilities}
        save_arrays(spark, path, languages=self.languages, **params)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, vocabulary: PieceVocabulary
    ) -> LanguageModel:
        arrays = load_arrays(spark, path)
        if len(arrays["probabilities"]) != len(vocabulary) + 1:
            raise ValueError(f"{path} was fitted with another vocabulary")
        return cls(vocabulary, tuple(arrays.pop("languages").tolist()), **arrays)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            priors = np.append(
                self.priors * (1 - OTHER_LANGUAGE_PRIOR), OTHER_LANGUAGE_PRIOR
            )
            log_joint = self.log_likelihoods(texts) + np.log(priors)
            posterior = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            posterior /= posterior.sum(axis=1, keepdims=True)
            valid_rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
            predicted_ids = log_joint[valid_rows, :-1].argmax(axis=1)
            labels[valid_rows] = np.array(self.languages, object)[predicted_ids]
            scores[valid_rows] = posterior[valid_rows, predicted_ids]
        fields = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language.

        An extra final column models an unknown language, in which all pieces are equally likely.
        """
        words = _words(texts)
        word_scores, word_indices = self._word_scores.look_up(words.flatten())
        word_scores = (
            word_scores.flatten().to_numpy().reshape(-1, len(self.languages) + 1)
        )
        text_indices = np.repeat(np.arange(len(texts)), list_lengths(words))
        text_scores = [
            np.bincount(text_indices, scores.take(word_indices), len(texts))
            for scores in word_scores.T
        ]
        return np.stack(text_scores, axis=1)

    @cached_property
    def _word_scores(self) -> MemoizedFunction:
        probabilities = np.hstack(
            [self.probabilities, _uniform_probabilities(self.vocabulary, 1)]
        )
        num_classes = probabilities.shape[1]

        def score_words(words: pa.Array) -> pa.Array:
            log_probs = np.empty((len(words), num_classes), np.float32)
            for chunk in slice_by_size(
                pc.binary_length(words).to_numpy(), _LATTICE_CELLS // num_classes
            ):
                log_probs[chunk] = _build_lattice(
                    self.vocabulary, words[chunk]
                ).log_likelihoods(probabilities)
            return pa.FixedSizeListArray.from_arrays(log_probs.ravel(), num_classes)

        return MemoizedFunction(score_words)


def fit_language_model(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    text: str = "text",
    label: str = "lang",
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the full text of every labelled row that contains at least one letter.

    Duplicate rows are counted separately. If no rows qualify, the model has no languages.
    """
    labelled_df = docs.filter(column(label).isNotNull()).select(
        column(label).cast("string").alias("lang"), text_or_empty(text).alias("text")
    )
    word_counts = stored(_count_words(labelled_df), "language-words")
    doc_counts = word_counts.filter("word IS NULL").select("lang", "count")
    doc_counts = dict(sorted(collect_bounded(doc_counts, "languages", MAX_LANGUAGES)))
    priors = np.array(list(doc_counts.values()), np.float64) / max(
        sum(doc_counts.values()), 1
    )
    model = LanguageModel(
        vocabulary,
        tuple(doc_counts),
        priors,
        _uniform_probabilities(vocabulary, len(doc_counts)),
    )
    for _ in range(iterations if doc_counts else 0):
        piece_counts = _expected_piece_counts(
            word_counts.filter("word IS NOT NULL"), model
        )
        discounted_probs = (1 - SMOOTHING) * piece_counts / piece_counts.sum(axis=0)
        smoothed_probs = discounted_probs.astype(
            np.float32
        ) + SMOOTHING * _uniform_probabilities(vocabulary, 1)
        model = replace(model, probabilities=smoothed_probs)
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Classify each full text, adding or replacing the ``lang_pred`` and ``score`` columns.

    ``score`` is the posterior probability of ``lang_pred`` among the model's languages plus an
    unknown language, so it is near 0 for an unseen script. Ties are broken by language name.
    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no
    languages. Rows are scored independently: duplicates are kept and empty input returns no rows.
    """
    return with_struct_fields(docs, _predict_language(docs, model, text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows classified as one of ``languages`` with at least ``min_score``, unchanged.

    ``languages`` defaults to all of the model's languages. If it is omitted and the model has none,
    every text containing a letter is kept, to avoid dropping the entire corpus.
    """
    if not model.languages and languages is None:
        return docs.filter(text_or_empty(text).rlike(r"\pL"))
    scored_df = docs.select(
        F.struct("*").alias("row"), _predict_language(docs, model, text).alias("found")
    )
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    is_accepted = F.col("found.lang_pred").isin(sorted(allowed_languages)) & (
        F.col("found.score") >= min_score
    )
    return scored_df.filter(is_accepted).select("row.*")


def _predict_language(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    result_schema = "lang_pred string, score double"
    return apply_text_udf(
        spark, text, lambda texts: broadcast_model.value.predict(texts), result_schema
    )


def _words(texts: pa.Array) -> pa.ListArray:
    return split_words(texts, r"\pL\pM")


def _build_lattice(vocabulary: PieceVocabulary, words: pa.Array) -> Lattice:
    return Lattice(vocabulary, pc.binary_replace_slice(words, 0, 0, " "))


def _uniform_probabilities(vocabulary: PieceVocabulary, languages: int) -> np.ndarray:
    probabilities = np.full(
        (len(vocabulary) + 1, languages), 1 / len(vocabulary), np.float32
    )
    probabilities[-1] = 0
    return probabilities


def _count_words(labelled_df: DataFrame) -> DataFrame:
    """Count words per language. The row with a null ``word`` holds the language's document count."""

    def count_batch_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in slice_texts_by_bytes(batch["text"]):
            rows = batch[chunk].filter(
                pc.match_substring_regex(batch["text"][chunk], r"\pL")
            )
            for language in rows["lang"].unique():
                texts = rows["text"].filter(pc.equal(rows["lang"], language))
                words = _words(texts).flatten()
                word_counts = pa.concat_arrays(
                    [words, pa.nulls(len(texts), words.type)]
                ).value_counts()
                columns = [
                    pa.repeat(language, len(word_counts)),
                    *word_counts.flatten(),
                ]
                yield pa.record_batch(columns, ["lang", "word", "count"])

    partial_counts = map_batches(
        labelled_df, count_batch_words, "lang string, word string, count long"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def _expected_piece_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run the E-step and return expected piece counts in the shape of ``model.probabilities``."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def compute_expected_counts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        current_model = broadcast_model.value
        for language in batch["lang"].unique():
            rows = batch.filter(pc.equal(batch["lang"], language))
            language_id = current_model.languages.index(language.as_py())
            probabilities = current_model.probabilities[:, language_id].astype(
                np.float64
            )
            for chunk in slice_texts_by_bytes(rows["word"]):
                lattice = _build_lattice(current_model.vocabulary, rows["word"][chunk])
                counts = lattice.expected_counts(
                    probabilities, rows["count"][chunk].to_numpy()
                )
                piece_ids = np.flatnonzero(counts)
                columns = [
                    piece_ids,
                    np.full(len(piece_ids), language_id),
                    counts[piece_ids],
                ]
                yield pa.record_batch(columns, ["piece", "language", "count"])

    partial_counts = map_batches(
        word_counts, compute_expected_counts, "piece long, language long, count double"
    )
    totals = partial_counts.groupBy("piece", "language").sum("count").toArrow()
    broadcast_model.unpersist()
    piece_id, language_id, count = (values.to_numpy() for values in totals.columns)
    counts = np.zeros(model.probabilities.shape)
    counts[piece_id, language_id] = count
    return counts
