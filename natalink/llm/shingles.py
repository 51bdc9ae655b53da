"""TF-IDF weights for word shingles, using exact document frequencies over the whole corpus.

One row per shingle would shuffle dozens of times the corpus size. Instead, texts are grouped into
blocks of a few megabytes. Each block pre-aggregates its shingle counts and emits one packed row per
hash range, so a shingle that appears in every text costs only one entry per block. Counts are then
summed within each range, and only shingles shared by multiple texts are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalink.llm.frames import map_batches, stored
from natalink.llm.text import (
    GOLDEN_GAMMA,
    hash_strings,
    list_lengths,
    mix64,
    lengths_to_offsets,
    pack_arrays,
    ragged_indices,
    split_words,
    slice_texts_by_bytes,
    unpack_arrays,
)
from natalink.runtime.scratch import release_materialized
from natalink.runtime.session import shuffle_partitions

SHINGLES_PER_RANGE = 2_000_000


class ShingleSets(NamedTuple):
    """Each text's sorted distinct shingle hashes and term frequencies, concatenated in text order."""

    hashes: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray


def tf_idf(counts: np.ndarray, frequencies: np.ndarray, texts: int) -> np.ndarray:
    """Return sublinear term frequency times the square root of smoothed inverse document frequency.

    Near-duplicates inflate the document frequency of exactly the shingles they share. The square
    root keeps a large cluster's shared text from being downweighted as if it were boilerplate.
    """
    return ((1 + np.log(counts)) * np.sqrt(1 + np.log(texts / frequencies))).astype(
        np.float32
    )


def build_shingle_sets(
    packed_words: pa.Array | pa.ChunkedArray, width: int
) -> ShingleSets:
    """Hash and count the shingles of each text.

    A text with fewer than ``width`` words yields one shingle; a text with no words yields none.
    """
    words, lengths = unpack_arrays(packed_words, np.uint32)
    sizes = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    text_indices, positions = ragged_indices(sizes)
    word_offsets = lengths_to_offsets(lengths)[text_indices] + positions
    remaining_words = lengths[text_indices] - positions
    hashes = np.zeros(len(text_indices), np.uint64)
    for i in range(width):
        hashes = hashes * GOLDEN_GAMMA + words.take(word_offsets + i, mode="clip") * (
            i < remaining_words
        )
    hashes = mix64(hashes)
    for text_shingles in np.split(hashes, lengths_to_offsets(sizes)[1:-1]):
        text_shingles.sort()
    run_starts = np.flatnonzero((positions == 0) | (hashes != np.roll(hashes, 1)))
    counts = np.diff(run_starts, append=len(hashes))
    return ShingleSets(
        hashes[run_starts],
        counts,
        np.bincount(text_indices[run_starts], minlength=len(sizes)),
    )


def word_blocks(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with packed word hashes (``words``) and a ``block`` ID.

    Input texts must be distinct.
    """
    passthrough_df = texts.drop("text")

    def hash_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in slice_texts_by_bytes(batch["text"]):
            rows = batch[row_slice]
            words = split_words(rows["text"])
            packed_words = pack_arrays(
                hash_strings(words.flatten()).astype(np.uint32), list_lengths(words)
            )
            block_ids = np.repeat(
                hash_strings(rows["text"][:1]).view(np.int64), len(rows)
            )
            rows = rows.drop_columns("text").append_column("block", pa.array(block_ids))
            yield rows.append_column("words", packed_words)

    blocks = map_batches(
        texts, hash_words, f"{passthrough_df.schema.toDDL()}, block long, words binary"
    )
    return blocks.withColumn("n_words", F.expr("octet_length(words) div 4"))


def weighted_shingles(
    blocks: DataFrame, width: int, min_shared_fraction: float = 0.0
) -> DataFrame:
    """Materialize packed ``shingles`` and TF-IDF ``weights`` for each ``node`` in ``blocks``.

    ``size`` is the shingle count and ``rarity`` is the mean shingle weight. A text is filtered out
    if shingles shared with other texts account for less than ``min_shared_fraction`` of its weight,
    since its weighted Jaccard similarity to every other text must then be below that fraction.
    """
    num_texts, num_words = blocks.agg(F.count("*"), F.sum("n_words")).first()
    shared_shingles = stored(
        _count_shared_shingles(blocks, width, num_words or 0), "shared-shingles"
    )

    def compute_weights(block: pa.Table, frequency_lookup: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(block["words"], width)
        frequencies = _lookup_document_frequencies(
            shingle_sets.hashes, frequency_lookup
        )
        weights = tf_idf(shingle_sets.counts, frequencies, num_texts)
        text_indices = np.repeat(np.arange(len(block)), shingle_sets.sizes)
        total_weights = np.bincount(text_indices, weights, len(block))
        shared_weights = np.bincount(
            text_indices, weights * (frequencies > 1), len(block)
        )
        is_candidate = (total_weights > 0) & (
            shared_weights / np.maximum(total_weights, 1) >= min_shared_fraction
        )
        sizes = shingle_sets.sizes[is_candidate]
        shingle_mask = is_candidate[text_indices]
        return pa.table(
            {
                "node": block["node"].filter(is_candidate),
                "size": sizes,
                "rarity": total_weights[is_candidate] / sizes,
                "shingles": pack_arrays(shingle_sets.hashes[shingle_mask], sizes),
                "weights": pack_arrays(weights[shingle_mask], sizes),
            }
        )

    schema = "node long, size long, rarity double, shingles binary, weights binary"
    by_block = blocks.select("block", "node", "words").groupBy("block")
    cogrouped = by_block.cogroup(shared_shingles.groupBy("block"))
    vectors = stored(
        cogrouped.applyInArrow(compute_weights, schema), "weighted-shingles"
    )
    release_materialized(shared_shingles)
    return vectors


def _count_shared_shingles(blocks: DataFrame, width: int, num_words: int) -> DataFrame:
    """Return shingles found in multiple texts and their document frequencies, per block and range."""
    num_partitions = shuffle_partitions(blocks.sparkSession)
    num_ranges = num_partitions * (
        num_words // (num_partitions * SHINGLES_PER_RANGE) + 1
    )

    def count_block_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        block_ids = batch["block"].to_numpy()
        for block_id in np.unique(block_ids):
            shingle_sets = build_shingle_sets(
                batch["words"].filter(block_ids == block_id), width
            )
            hashes, counts = np.unique(shingle_sets.hashes, return_counts=True)
            range_ids, lengths = np.unique(
                (hashes >> 32) * num_ranges >> 32, return_counts=True
            )
            yield pa.record_batch(
                {
                    "range": range_ids.astype(np.int32),
                    "block": np.full(len(range_ids), block_id),
                    "shingles": pack_arrays(hashes, lengths),
                    "counts": pack_arrays(counts.astype(np.uint32), lengths),
                }
            )

    def merge_counts(range_counts: pa.Table) -> pa.Table:
        hashes, lengths = unpack_arrays(range_counts["shingles"], np.uint64)
        _, shingle_indices = np.unique(hashes, return_inverse=True)
        frequencies = np.bincount(
            shingle_indices, unpack_arrays(range_counts["counts"], np.uint32)[0]
        )[shingle_indices]
        is_shared = frequencies > 1
        lengths = np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(lengths)])
        return pa.table(
            {
                "block": range_counts["block"],
                "shingles": pack_arrays(hashes[is_shared], lengths),
                "frequencies": pack_arrays(
                    frequencies[is_shared].astype(np.float32), lengths
                ),
            }
        ).filter(lengths > 0)

    schema = "range int, block long, shingles binary, counts binary"
    partial_counts = map_batches(
        blocks.select("block", "words"), count_block_shingles, schema
    )
    by_range = partial_counts.repartitionById(num_partitions, "range").groupBy("range")
    return by_range.applyInArrow(
        merge_counts, "block long, shingles binary, frequencies binary"
    )


def _lookup_document_frequencies(
    hashes: np.ndarray, frequency_lookup: pa.Table
) -> np.ndarray:
    shared_hashes, _ = unpack_arrays(frequency_lookup["shingles"], np.uint64)
    frequencies = np.append(
        unpack_arrays(frequency_lookup["frequencies"], np.float32)[0], 1.0
    )
    return frequencies[
        pc.index_in(hashes, pa.array(shared_hashes))
        .fill_null(len(shared_hashes))
        .to_numpy()
    ]
