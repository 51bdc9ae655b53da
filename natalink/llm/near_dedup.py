"""Near-duplicate detection by weighted MinHash over TF-IDF word shingles.

1. Collapse identical texts into one node, so duplicates neither skew buckets nor inflate document
   frequencies.
2. Weight the shingles, sample them with improved consistent weighted sampling (ICWS), and band the
   signatures into LSH buckets.
3. Verify each bucket member against the most representative member, the pivot. This resolves a
   near-duplicate group of any size in a linear number of comparisons.
4. Compare members that remain unconnected with the rest of their bucket in bounded-size tiles,
   emitting only edges that merge two clusters. Candidates are never capped or dropped.
5. Compute clusters as the connected components of the verified edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalink.llm.components import find_connected_components
from natalink.llm.frames import (
    salted_join,
    column,
    map_batches,
    select_first_row_per_key,
    pack_rows,
    stored,
    text_or_empty,
)
from natalink.llm.shingles import weighted_shingles, word_blocks
from natalink.llm.text import lengths_to_offsets, unpack_arrays
from natalink.llm.weighted_minhash import (
    band_buckets,
    weighted_jaccard,
    weighted_minhash_signature,
)
from natalink.runtime.scratch import release_materialized

SHINGLES_PER_TILE_SIDE = 200_000


@dataclass(frozen=True)
class NearDedupSettings:
    """Settings for shingling, LSH banding and similarity verification.

    With the defaults, banding misses 1 pair in 1,500 at similarity 0.8, and 1 in 85,000 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 6
    seed: int = 0


def find_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    settings: NearDedupSettings = NearDedupSettings(),
) -> DataFrame:
    """Cluster near-duplicates, returning ``key``, ``class_id``, ``class_size`` and ``kept`` per row.

    Two whole texts match if they are identical, or if the weighted Jaccard similarity of their
    shingles is at least the threshold. Words are lowercased runs of letters and digits. A text
    shorter than the shingle width is a single shingle, and one with no words only matches identical
    texts; null is treated as empty. ``class_id`` is the smallest key in the cluster, with nulls
    sorted last. Exactly one row per cluster is marked ``kept``, even with duplicate rows or keys.
    Other columns are ignored, and empty input produces empty output.
    """
    clusters = _cluster_texts(docs, key, text, settings)
    row_id = F.monotonically_increasing_id().alias("serial")
    rows = docs.select(_document_priority_key(key, text).alias("identity"), row_id)
    rows = stored(rows.select("identity.digest", "identity", "serial"), "identities")
    first_row_id = F.min(F.struct("identity", "serial"))["serial"].alias("first_serial")
    texts = clusters.join(rows.groupBy("digest").agg(first_row_id), "digest")
    return salted_join(rows, texts, ["digest"], "serial").select(
        F.col("identity.id").alias(key),
        F.col("winner.id").alias("class_id"),
        "class_size",
        F.expr("serial = first_serial AND identity = winner").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    settings: NearDedupSettings = NearDedupSettings(),
) -> DataFrame:
    """Return the rows :func:`find_near_duplicates` marks ``kept``, with all columns unchanged."""
    clusters = _cluster_texts(docs, key, text, settings)
    representatives = clusters.filter("digest = winner.digest")
    representatives = representatives.selectExpr(
        "winner AS identity", "class_size AS size"
    )
    rows = pack_rows(docs, _document_priority_key(key, text), "identity")
    return select_first_row_per_key(
        rows, representatives, "identity", F.col("identity")
    )


def _document_priority_key(key: str, text: str) -> Column:
    """Build a sort key that identifies a document; the smallest in each cluster is retained."""
    return F.struct(
        column(key).isNull().alias("has_no_id"),
        column(key).alias("id"),
        F.unhex(F.sha2(text_or_empty(text), 256)).alias("digest"),
    )


def _cluster_texts(
    docs: DataFrame, key: str, text: str, settings: NearDedupSettings
) -> DataFrame:
    """Return each distinct text's ``digest`` with its cluster's ``winner`` and ``class_size``."""
    distinct_texts = docs.groupBy(text_or_empty(text).alias("text")).agg(
        F.min(column(key)).alias("id"), F.count("*").alias("copies")
    )
    blocks = word_blocks(
        distinct_texts.select(
            _document_priority_key("id", "text").alias("first"), "copies", "text"
        )
    )
    blocks = stored(
        blocks.withColumn("node", F.monotonically_increasing_id()), "word-blocks"
    )
    vectors = weighted_shingles(blocks, settings.shingle_words, settings.threshold)
    components = find_connected_components(_find_verified_edges(vectors, settings))

    nodes = blocks.select("node", "first", "copies").join(components, "node", "left")
    nodes = stored(nodes.withColumn("root", F.coalesce("root", "node")), "text-roots")
    cluster_stats = nodes.groupBy("root").agg(
        F.min("first").alias("winner"), F.sum("copies").alias("class_size")
    )
    clusters = salted_join(nodes, cluster_stats, ["root"], "node").select(
        "first.digest", "winner", "class_size"
    )
    clusters = stored(clusters, "text-classes")
    release_materialized(blocks, vectors, nodes)
    return clusters


def _find_verified_edges(vectors: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return enough (``node``, ``other``) edges to connect every similar pair sharing a bucket."""
    buckets = stored(_buckets(vectors, settings), "buckets")
    pivots = buckets.groupBy("bucket").agg(
        F.min(F.struct("rarity", "node")).alias("pivot"), F.count("*").alias("members")
    )
    candidates = salted_join(buckets, pivots.filter("members > 1"), ["bucket"], "node")
    candidates = stored(
        candidates.filter("node != pivot.node").drop("rarity"), "bucket-members"
    )
    release_materialized(buckets)

    pivot_edges = stored(
        _find_pivot_edges(candidates, vectors, settings.threshold), "pivot-links"
    )
    labels = pivot_edges.groupBy("node").agg(F.min("pivot")["node"].alias("label"))
    labelled = candidates.filter("members > 2").join(labels, "node", "left")
    labelled = labelled.select(
        "bucket", "node", "size", F.coalesce("label", "node").alias("label")
    )
    tile_edges = _find_edges_in_tiles(
        _split_buckets_into_tiles(stored(labelled, "bucket-labels")),
        vectors,
        settings.threshold,
    )
    return pivot_edges.select("node", F.col("pivot.node").alias("other")).union(
        tile_edges
    )


def _unpack_vectors(
    batch: pa.RecordBatch, prefix: str = ""
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    shingles, sizes = unpack_arrays(batch[f"{prefix}shingles"], np.uint64)
    weights, _ = unpack_arrays(batch[f"{prefix}weights"], np.float32)
    split_offsets = lengths_to_offsets(sizes)[1:-1]
    return zip(np.split(shingles, split_offsets), np.split(weights, split_offsets))


def _buckets(vectors: DataFrame, settings: NearDedupSettings) -> DataFrame:
    num_samples = settings.bands * settings.samples_per_band

    def assign_buckets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        signatures = [
            weighted_minhash_signature(*vector, num_samples, settings.seed)
            for vector in _unpack_vectors(batch)
        ]
        buckets = band_buckets(np.stack(signatures), settings.bands)
        rows = batch.select(["node", "size", "rarity"])
        rows = rows.take(np.repeat(np.arange(len(batch)), settings.bands))
        yield rows.append_column("bucket", pa.array(buckets.ravel()))

    return map_batches(
        vectors, assign_buckets, "node long, size long, rarity double, bucket long"
    )


def _find_pivot_edges(
    candidates: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct (``node``, ``pivot``) pairs that meet the similarity threshold."""

    def filter_similar_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        pairs = zip(_unpack_vectors(batch), _unpack_vectors(batch, "pivot_"))
        is_similar = np.array(
            [
                weighted_jaccard(*candidate, *pivot) >= threshold
                for candidate, pivot in pairs
            ]
        )
        yield batch.select(["node", "pivot"]).filter(is_similar)

    node_vectors = vectors.select("node", "shingles", "weights")
    pairs = candidates.select(
        "node", "pivot", F.col("pivot.node").alias("hub")
    ).distinct()
    pairs = salted_join(
        pairs,
        node_vectors.toDF("hub", "pivot_shingles", "pivot_weights"),
        ["hub"],
        "node",
    )
    schema = "node long, pivot struct<rarity: double, node: long>"
    return map_batches(pairs.join(node_vectors, "node"), filter_similar_pairs, schema)


def _split_buckets_into_tiles(members: DataFrame) -> DataFrame:
    """Split buckets with multiple labels into tiles for pairwise comparison.

    Members that share a label are already known to be connected. Members without the bucket's
    dominant label are probes. Each tile pairs one partition of the probes, marked ``is_probe``,
    with one partition of all members.
    """
    label_sizes = members.groupBy("bucket", "label").agg(F.sum("size").alias("size"))
    tile_grids = label_sizes.groupBy("bucket").agg(
        F.max(F.struct("size", "label"))["label"].alias("main_label"),
        F.ceil((F.sum("size") - F.max("size")) / SHINGLES_PER_TILE_SIDE).alias(
            "stray_parts"
        ),
        F.ceil(F.sum("size") / SHINGLES_PER_TILE_SIDE).alias("parts"),
    )
    partitioned_members = salted_join(
        members, tile_grids.filter("stray_parts > 0"), ["bucket"], "node"
    ).withColumns(
        {
            "part": F.expr("pmod(xxhash64(node), parts)"),
            "stray_part": F.expr(
                "IF(label != main_label, pmod(xxhash64(node), stray_parts), NULL)"
            ),
        }
    )
    member_tiles = F.expr(
        "transform(sequence(0, stray_parts - 1), i -> i * parts + part)"
    )
    probe_tiles = F.expr("sequence(stray_part * parts, stray_part * parts + parts - 1)")
    tile = F.explode(F.array_union(member_tiles, F.coalesce(probe_tiles, F.array())))
    is_probe = F.expr("tile div parts <=> stray_part").alias("is_probe")
    return partitioned_members.withColumn("tile", tile).select(
        "bucket", "tile", "node", "label", is_probe
    )


def _find_edges_in_tiles(
    tiles: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingles, sizes = unpack_arrays(tile["shingles"], np.uint64)
        weights = unpack_arrays(tile["weights"], np.float32)[0].astype(np.float64)
        unique_shingles, feature_indices = np.unique(shingles, return_inverse=True)
        offsets = lengths_to_offsets(sizes)
        total_weights = np.add.reduceat(weights, offsets[:-1])
        labels = tile["label"].to_numpy().copy()
        edges = []
        for probe in np.flatnonzero(tile["is_probe"]):
            probe_slice = slice(offsets[probe], offsets[probe + 1])
            probe_vector = np.bincount(
                feature_indices[probe_slice], weights[probe_slice], len(unique_shingles)
            )
            intersection = np.add.reduceat(
                np.minimum(probe_vector[feature_indices], weights), offsets[:-1]
            )
            matched_labels = np.unique(
                labels[
                    intersection / (total_weights + total_weights[probe] - intersection)
                    >= threshold
                ]
            )
            edges += [(label, matched_labels[0]) for label in matched_labels[1:]]
            labels[np.isin(labels, matched_labels)] = matched_labels[0]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"]
        )

    tile_vectors = tiles.join(vectors.select("node", "shingles", "weights"), "node")
    return tile_vectors.groupBy("bucket", "tile").applyInArrow(
        find_tile_edges, "node long, other long"
    )
