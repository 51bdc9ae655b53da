"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression model whose features are selected words and the predicted
probabilities of the preceding categories. Training uses out-of-fold probabilities, so later models
weight earlier ones according to their performance on unseen texts.

Spark counts all words in a bounded sample of labelled documents and runs feature selection per
fold, excluding the held-out fold. The linear models are then fitted to the sample's small sparse
matrix. Scoring reads each text in full and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalink.functions.cells import quoted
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
from natalink.llm.linear import SparseMatrix, fit_logistic, sigmoid
from natalink.llm.text import (
    filter_lists,
    hash_strings,
    list_lengths,
    build_list_array,
    mix64,
    split_tokens,
)
from natalink.runtime.scratch import release_materialized
from natalink.runtime.session import run_concurrently

STEM_LETTERS = (4, 6)
# Word features are upweighted in texts shorter than this, but never downweighted in longer ones.
SHORT_TEXT_WORDS = 300


@dataclass(frozen=True)
class ChainSettings:
    """Training settings. At most ``max_examples`` labelled documents are sampled by hash.

    Each category selects at most ``max_words`` words. A word must occur in at least
    ``min_positives`` positive examples and be positively associated with the category, with a
    chi-square statistic of at least ``min_chi_square``.
    """

    max_examples: int = 50_000
    max_words: int = 1000
    min_positives: int = 3
    min_chi_square: float = 15.0
    folds: int = 5
    penalty: float = 0.1


@dataclass(frozen=True, eq=False)
class CategoryClassifier:
    """Logistic regression model for one category.

    ``weights`` is ordered as word hashes, preceding categories, then the intercept.
    """

    category: str
    words: np.ndarray
    weights: np.ndarray

    def predict(self, words: pa.Array, prev_scores: np.ndarray) -> np.ndarray:
        return sigmoid(
            _features(words, list_lengths(words), self.words, prev_scores)
            @ self.weights
        )


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    key: str = "doc_id",
    text: str = "text",
    settings: ChainSettings = ChainSettings(),
) -> list[CategoryClassifier]:
    """Fit a classifier for each of ``categories`` (0/1 or boolean columns of ``labels``), in order.

    A null label excludes the document from training for that category only. Labels with a null or
    unmatched key are ignored, and conflicting labels resolve to positive. A category with no labels
    always predicts a probability of 0.5.
    """
    examples = stored(
        _sample_training_examples(docs, labels, categories, key, text, settings),
        "chain-examples",
    )
    vocabularies = _select_word_features(examples, len(categories), settings)
    sample = _collect_training_sample(
        examples, np.concatenate(list(vocabularies.values())), settings
    )
    release_materialized(examples)

    words = sample["words"].combine_chunks()
    fold_ids = sample["fold"].to_numpy()
    lengths = sample["length"].to_numpy()
    label_matrix = (
        pc.list_flatten(sample["labels"])
        .to_numpy()
        .reshape(len(sample), len(categories))
    )
    chain = []
    prev_scores = np.empty((len(sample), 0))
    for index, category in enumerate(categories):
        targets = label_matrix[:, index]
        oof_scores = np.zeros(len(sample))
        # Fold ``settings.folds`` is empty, so holding it out trains the final model on all rows.
        for holdout in _get_holdout_folds(index, len(categories), settings):
            features = _features(
                words, lengths, vocabularies[index, holdout], prev_scores
            )
            sample_weights = _compute_sample_weights(
                np.where(fold_ids == holdout, -1, targets)
            )
            weights = fit_logistic(features, targets, sample_weights, settings.penalty)
            oof_scores[fold_ids == holdout] = sigmoid(features @ weights)[
                fold_ids == holdout
            ]
        chain.append(
            CategoryClassifier(category, vocabularies[index, settings.folds], weights)
        )
        prev_scores = np.column_stack([prev_scores, oof_scores])
    return chain


def save_chain(
    spark: SparkSession, chain: Sequence[CategoryClassifier], path: str
) -> None:
    words = {f"words_{index}": model.words for index, model in enumerate(chain)}
    weights = {f"weights_{index}": model.weights for index, model in enumerate(chain)}
    save_arrays(
        spark, path, categories=[model.category for model in chain], **words, **weights
    )


def load_chain(spark: SparkSession, path: str) -> list[CategoryClassifier]:
    arrays = load_arrays(spark, path)
    return [
        CategoryClassifier(
            category, arrays[f"words_{index}"], arrays[f"weights_{index}"]
        )
        for index, category in enumerate(arrays["categories"].tolist())
    ]


def score_toxicity(
    docs: DataFrame,
    chain: Sequence[CategoryClassifier],
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace the ``<category>_score`` and ``is_<category>`` columns.

    A score must exceed ``threshold`` to be flagged. Texts are read in full, and repeated words
    count once. Null is treated as empty and scores the same as a text with no vocabulary words.
    Rows are scored independently, so duplicates are preserved and empty input gives empty output.
    """
    broadcast_chain = docs.sparkSession.sparkContext.broadcast(list(chain))

    def predict(texts: pa.Array) -> pa.Array:
        words = _hash_words(texts)
        prev_scores = np.empty((len(texts), 0))
        fields = {}
        for model in broadcast_chain.value:
            scores = model.predict(words, prev_scores)
            prev_scores = np.column_stack([prev_scores, scores])
            fields |= {
                f"{model.category}_score": scores,
                f"is_{model.category}": scores > threshold,
            }
        return pa.record_batch(fields).to_struct_array()

    schema = ", ".join(
        f"{quoted(f'{model.category}_score')} double, {quoted(f'is_{model.category}')} boolean"
        for model in chain
    )
    return with_struct_fields(
        docs, apply_text_udf(docs.sparkSession, text, predict, schema)
    )


def _hash_words(texts: pa.Array) -> pa.ListArray:
    """Hash each text's words and punctuation runs, plus their stems to match unseen inflections."""
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", r" \0 "
    )
    words = split_tokens(spaced)
    encoded = words.flatten().dictionary_encode()
    variants = [hash_strings(encoded.dictionary)]
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()
    for stem_length in STEM_LETTERS:
        stems = mix64(
            hash_strings(pc.utf8_slice_codeunits(encoded.dictionary, 0, stem_length))
        )
        variants.append(np.where(lengths > stem_length, stems, variants[0]))
    hashes = (
        np.column_stack(variants)
        .take(encoded.indices.to_numpy(), axis=0)
        .view(np.int64)
    )
    return build_list_array(hashes.ravel(), list_lengths(words) * len(variants))


def _features(
    words: pa.Array,
    lengths: np.ndarray,
    vocabulary: np.ndarray,
    prev_scores: np.ndarray,
) -> SparseMatrix:
    """Build the feature matrix: length-scaled word presence, preceding scores and an intercept.

    ``lengths`` is each text's total hash count; ``words`` may contain only a subset of the hashes.
    """
    vocab_indices = (
        pc.index_in(words.flatten(), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    doc_indices = np.repeat(np.arange(len(words)), list_lengths(words))
    flat_indices = np.unique(
        doc_indices[vocab_indices >= 0] * len(vocabulary)
        + vocab_indices[vocab_indices >= 0]
    )
    rows, columns = np.divmod(flat_indices, max(len(vocabulary), 1))
    length_scale = np.sqrt(
        np.maximum(SHORT_TEXT_WORDS * (1 + len(STEM_LETTERS)) / lengths[rows], 1)
    )
    word_features = SparseMatrix(
        rows, columns, length_scale, (len(words), len(vocabulary))
    )
    return word_features.beside(np.column_stack([prev_scores, np.ones(len(words))]))


def _compute_sample_weights(targets: np.ndarray) -> np.ndarray:
    """Weight positives by sqrt(negatives / positives), negatives by 1 and unlabelled rows by 0."""
    is_negative = targets == 0
    is_positive = targets == 1
    return is_negative + is_positive * np.sqrt(
        max(is_negative.sum(), 1) / max(is_positive.sum(), 1)
    )


def _get_holdout_folds(place: int, categories: int, settings: ChainSettings) -> range:
    """Return the folds to hold out for the category at index ``place``.

    The last category has no downstream model, so it needs no out-of-fold predictions.
    """
    return range(settings.folds if place == categories - 1 else 0, settings.folds + 1)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    key: str,
    text: str,
    settings: ChainSettings,
) -> DataFrame:
    """Sample examples with distinct ``words``, ``length``, ``labels`` (-1 if null) and ``fold``."""
    label_cols = [
        F.max(column(name).cast("boolean")).cast("int") for name in categories
    ]
    label_cols = F.array(*(F.coalesce(label, F.lit(-1)) for label in label_cols)).alias(
        "labels"
    )
    texts = docs.select(column(key).alias("id"), text_or_empty(text).alias("text"))
    doc_labels = labels.groupBy(column(key).alias("id")).agg(label_cols)
    doc_labels = doc_labels.join(texts.select("id").distinct(), "id", "left_semi")
    sampled_labels = doc_labels.orderBy(F.xxhash64("id"), "id").limit(
        settings.max_examples
    )
    words = apply_text_udf(docs.sparkSession, "text", _hash_words, "array<long>")
    return (
        texts.join(F.broadcast(sampled_labels), "id")
        .withColumn("words", words)
        .select(
            F.xxhash64("id", "text").alias("draw"),
            # Assign duplicate texts to the same fold to prevent data leakage.
            F.pmod(F.xxhash64("text"), F.lit(settings.folds)).alias("fold"),
            "labels",
            F.size("words").alias("length"),
            F.array_distinct("words").alias("words"),
        )
    )


def _select_word_features(
    examples: DataFrame, categories: int, settings: ChainSettings
) -> dict[tuple[int, int], np.ndarray]:
    """Return the top word hashes by chi-square, keyed by (category index, holdout fold)."""
    fits = [
        (index, holdout)
        for index in range(categories)
        for holdout in _get_holdout_folds(index, categories, settings)
    ]

    def count_label(place: int, holdout: int, label: int) -> Column:
        return F.count_if(
            F.expr(f"fold != {holdout} AND labels[{place}] = {label}")
        ).cast("double")

    count_structs = (
        F.struct(
            count_label(*fit, 1).alias("hits"), count_label(*fit, 0).alias("misses")
        )
        for fit in fits
    )
    label_counts = F.array(*count_structs).alias("tallies")
    totals = examples.agg(label_counts).first().tallies
    positives, negatives = (
        F.lit(list(counts))[F.col("fit")] for counts in zip(*totals)
    )
    pos_freq = F.col("tally.hits")
    neg_freq = F.col("tally.misses")
    total = positives + negatives
    association = pos_freq * negatives - neg_freq * positives
    chi_square = F.try_divide(
        total * association * association,
        positives * negatives * (pos_freq + neg_freq) * (total - pos_freq - neg_freq),
    )
    significant_words = (
        examples.withColumn("word", F.explode("words"))
        .groupBy("word")
        .agg(label_counts)
        .select("word", F.posexplode("tallies").alias("fit", "tally"))
        .filter((pos_freq >= settings.min_positives) & (association > 0))
        .select("fit", "word", chi_square.alias("chi_square"))
        .filter(F.col("chi_square") >= settings.min_chi_square)
    )
    significant_words = stored(significant_words, "signalling-words")

    def collect_top_words(fit_index: int) -> np.ndarray:
        ranked = significant_words.filter(F.col("fit") == fit_index).orderBy(
            F.desc("chi_square"), "word"
        )
        return np.sort(
            np.array([row.word for row in ranked.take(settings.max_words)], np.int64)
        )

    jobs = (partial(collect_top_words, fit_index) for fit_index in range(len(fits)))
    return dict(zip(fits, run_concurrently(examples.sparkSession, jobs)))


def _collect_training_sample(
    examples: DataFrame, vocabulary: np.ndarray, settings: ChainSettings
) -> pa.Table:
    """Collect the examples in deterministic order, keeping only words in ``vocabulary``.

    The ``max_examples`` limit is reapplied because duplicate keys can add rows.
    """

    def filter_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        in_vocabulary = pc.is_in(batch["words"].flatten(), pa.array(vocabulary))
        filtered_words = filter_lists(
            batch["words"], in_vocabulary.to_numpy(zero_copy_only=False)
        )
        yield batch.drop_columns("words").append_column("words", filtered_words)

    schema = "draw long, fold long, labels array<int>, length int, words array<long>"
    ordered = map_batches(examples, filter_words, schema).orderBy("draw")
    return ordered.limit(settings.max_examples).toArrow()
