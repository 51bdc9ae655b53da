"""Distributed, binned training data for the tree learners.

Trees are grown from histograms: each task aggregates its own rows, and only the aggregates are sent
over the network. Each feature is encoded as a one-byte bin index, and rows are cached in blocks of
bounded size. A cohort's blocks depend only on its own rows, so fits are identical on any cluster.
"""

from __future__ import annotations

import math
import threading
from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from natalink.names import COHORT, EXAMPLE_COLUMNS, FEATURES, LABEL, ROW_ID
from natalink.operators.running import running_totals_by_value
from natalink.operators.sampling import stratum_sizes
from natalink.runtime.matrices import as_matrix, iter_sorted_groups
from natalink.runtime.scratch import get_shared_folder
from natalink.runtime.session import ship_package

MAX_BINS = 64
MAX_BLOCK_ROWS = 1 << 18
# Number of full blocks a task aggregates locally before sending its results.
BLOCKS_PER_PARTITION = 8
# Number of rows a task buffers before computing value counts.
ROWS_PER_COUNT = 1 << 17

_BLOCK_SCHEMA = "cohort long, number long, bins binary, labels binary, ids binary, earlier array<long>"


class Block(NamedTuple):
    """A block of binned rows from one cohort; ``bins`` has shape (features, rows).

    ``earlier`` holds the negative and positive counts across the cohort's preceding blocks.
    """

    cohort: int
    number: int
    bins: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    earlier: tuple[int, int]

    def __reduce__(self) -> tuple:
        """Bit-pack features when pickling, since every pass reads all blocks from the cache."""
        fields = _allocate_bit_fields(self.bins.max(axis=1, initial=0).tolist())
        packed = np.zeros(
            (len({byte for byte, _, _ in fields}), len(self.labels)), np.uint8
        )
        for column, (byte, shift, _) in zip(self.bins, fields):
            packed[byte] |= column * np.uint8(1 << shift)
        return _restore_block, (tuple(self._replace(bins=packed)), fields)


def _allocate_bit_fields(max_values: list[int]) -> list[tuple[int, int, int]]:
    """Assign each feature a (byte, shift, bits) field using first-fit decreasing packing."""
    widths = [max(value.bit_length(), 1) for value in max_values]
    fields, used_bits = {}, [0] * len(widths)
    for feature, bits in sorted(enumerate(widths), key=itemgetter(1), reverse=True):
        byte = next(i for i, used in enumerate(used_bits) if used + bits <= 8)
        fields[feature] = byte, used_bits[byte], bits
        used_bits[byte] += bits
    return [fields[feature] for feature in range(len(widths))]


def _restore_block(parts: tuple, fields: list[tuple[int, int, int]]) -> Block:
    packed = Block(*parts)
    bins = np.empty((len(fields), len(packed.labels)), np.uint8)
    for column, (byte, shift, bits) in zip(bins, fields):
        np.bitwise_and(
            packed.bins[byte] // np.uint8(1 << shift), np.uint8((1 << bits) - 1), column
        )
    return packed._replace(bins=bins)


class ClassSizes(NamedTuple):
    negatives: int
    positives: int


def to_bins(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the bin index for each feature and row: the number of edges below the value."""
    columns = zip(edges, np.ascontiguousarray(features.T), strict=True)
    return np.array(
        [_count_edges_below(bin_edges, col) for bin_edges, col in columns], np.uint8
    )


def _count_edges_below(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count edges below each value. Direct comparison is faster than a search but fails on NaN."""
    if np.isnan(values).any() or np.isnan(edges).any():
        return np.searchsorted(edges, values)
    return (
        (edges[edges < np.inf, None] < values)
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
    )


def bin_counts(edges: np.ndarray) -> np.ndarray:
    """Return the number of bins per feature. Unused edges are padded with infinity."""
    return np.isfinite(edges).sum(axis=1) + 1


class TrainingSet:
    """Examples for cohorts that are fitted together. Use as a context manager to release the cache.

    The ``cohort`` column may be an array, for rows that belong to several cohorts.
    """

    def __init__(
        self,
        examples: DataFrame,
        cohorts: Sequence[int],
        n_features: int,
        max_bins: int = MAX_BINS,
    ):
        if not 2 <= max_bins <= 255:
            raise ValueError("A feature must have between 2 and 255 bins")
        self.max_bins = max_bins
        self.spark = examples.sparkSession
        self.cohorts = list(cohorts)
        self.n_features = n_features
        self._rows = examples.select(*EXAMPLE_COLUMNS)
        self._has_shared_rows = isinstance(examples.schema[COHORT].dataType, ArrayType)
        if self._has_shared_rows:
            examples = examples.withColumn(COHORT, F.explode(COHORT))
        self.examples = examples.filter(F.col(COHORT).isin(self.cohorts)).select(
            *EXAMPLE_COLUMNS
        )
        counts = stratum_sizes(self.examples, [COHORT, LABEL])
        self.sizes = {
            c: ClassSizes(counts.get((c, 0), 0), counts.get((c, 1), 0)) for c in cohorts
        }
        self._lock = threading.RLock()
        self._lent: dict[TrainingSet, RDD[Block]] = {}
        self._users: Counter[TrainingSet] = Counter()
        self._binned: tuple[dict[int, np.ndarray], RDD[Block]] | None = None

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_) -> None:
        if self._binned:
            self._binned[1].unpersist()

    def rows_of(self, cohorts: list[int]) -> DataFrame:
        """Filter to ``cohorts`` without exploding shared rows; see :func:`group_rows_by_cohort`."""
        if self._has_shared_rows:
            return self._rows.filter(F.arrays_overlap(COHORT, F.lit(cohorts)))
        return self._rows.filter(F.col(COHORT).isin(cohorts))

    @contextmanager
    def binned_like(self, other: TrainingSet) -> Iterator[RDD[Block]]:
        """Yield this dataset binned with the edges of ``other``, from a reference-counted cache."""
        with self._lock:
            if not self._users[other]:
                self._lent[other] = self.cached_blocks(other.binned()[0])
            self._users[other] += 1
        try:
            yield self._lent[other]
        finally:
            with self._lock:
                self._users[other] -= 1
                if not self._users[other]:
                    self._lent.pop(other).unpersist()

    def binned(self) -> tuple[dict[int, np.ndarray], RDD[Block]]:
        """Return each cohort's bin edges and the cached blocks, shared by all learners."""
        with self._lock:
            if self._binned is None:
                ship_package(self.spark)
                edges = self._fit_edges()
                blocks = self.cached_blocks(edges)
                get_shared_folder(self.spark)
                blocks.checkpoint()
                blocks.count()
                self._binned = edges, blocks
            return self._binned

    def _fit_edges(self) -> dict[int, np.ndarray]:
        """Compute bin edges midway between distinct values, or exact quantiles if there are many.

        All rows are used, so rare values still get an edge and frequent values get their own bin.
        """
        feature_keys = [COHORT, "place"]
        max_bins = self.max_bins
        schema = f"{COHORT} int, place long, value double, rows long"
        features_df = self.rows_of(self.cohorts).select(COHORT, FEATURES)
        partial_counts = features_df.mapInArrow(
            partial(_count_values, wanted=self.cohorts), schema
        )
        counts = partial_counts.groupBy(*feature_keys, "value").agg(
            F.sum("rows").alias("rows")
        )
        counts = counts.withColumn("one", F.lit(1))
        ranked = running_totals_by_value(counts, feature_keys, "value", ["rows", "one"])
        quantile = f"floor({max_bins} * (running_rows - rows / 2) / total_rows)"
        bin_id = F.expr(f"IF(total_one > {max_bins}, {quantile}, running_one)")
        by_bin = ranked.groupBy(*feature_keys, bin_id)
        ranges = sorted(by_bin.agg(F.min("value"), F.max("value")).collect())
        edges = {
            c: np.full((self.n_features, max_bins - 1), np.inf) for c in self.cohorts
        }
        for (cohort, feature), feature_ranges in groupby(ranges, itemgetter(0, 1)):
            bin_min, bin_max = np.array([row[-2:] for row in feature_ranges]).T
            edges[cohort][feature, : len(bin_min) - 1] = (
                bin_max[:-1] / 2 + bin_min[1:] / 2
            )
        return edges

    def cached_blocks(self, edges: dict[int, np.ndarray]) -> RDD[Block]:
        """Bin the rows with the given edges, then shuffle them into blocks and cache the result."""

        def cohort_lookup_sql(values: Iterable[int]) -> str:
            pairs = ", ".join(
                f"{cohort}, {value}" for cohort, value in zip(self.cohorts, values)
            )
            return f"map({pairs})[{COHORT}]"

        cores = max(self.spark.sparkContext.defaultParallelism // len(self.cohorts), 1)
        n_blocks, n_partitions = zip(
            *(_plan_partitions(sum(self.sizes[c]), cores) for c in self.cohorts)
        )
        block = F.expr(
            f"pmod(xxhash64({ROW_ID}), {cohort_lookup_sql(n_blocks)}) AS block"
        )
        offset_sql = cohort_lookup_sql(accumulate(n_partitions, initial=0))
        partition_id = F.expr(
            f"int({offset_sql} + block % {cohort_lookup_sql(n_partitions)})"
        )

        schema = (
            f"{self.examples.drop(FEATURES).schema.toNullable().toDDL()}, bins binary"
        )
        bin_rows = partial(
            _bin_rows, {cohort: edges[cohort] for cohort in self.cohorts}
        )
        binned_df = (
            self.rows_of(self.cohorts).mapInArrow(bin_rows, schema).select("*", block)
        )
        # Prepend a header row to each block with the class counts of the preceding blocks.
        counts = {
            name: F.count_if(F.col(LABEL) == n)
            for n, name in enumerate(ClassSizes._fields)
        }
        sizes = self.examples.groupBy(COHORT, block).agg(
            *(c.alias(n) for n, c in counts.items())
        )
        window = Window.partitionBy(COHORT).orderBy("block")
        # Use scalar columns: Spark takes quadratic time to pass a batch of null arrays to Python.
        preceding_counts = (
            (F.sum(name).over(window) - F.col(name)).alias(name) for name in counts
        )
        headers_df = sizes.select(COHORT, "block", *preceding_counts)
        return (
            binned_df.unionByName(headers_df, allowMissingColumns=True)
            .repartitionById(sum(n_partitions), partition_id)
            .sortWithinPartitions(COHORT, "block", ROW_ID, LABEL, "bins")
            .mapInArrow(_assemble_blocks, _BLOCK_SCHEMA)
            .rdd.map(_row_to_block)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )


def _plan_partitions(n_rows: int, cores: int) -> tuple[int, int]:
    """Return the number of blocks and partitions for a cohort.

    Both add overhead to every pass, so small cohorts get few. Every task sends aggregates of the
    same size, so partitions are capped at the cohort's share of ``cores`` unless they are full.
    """
    target_parallelism = min(max(1, math.isqrt(n_rows >> 13)), 16)
    n_blocks = max(target_parallelism, math.ceil(n_rows / MAX_BLOCK_ROWS))
    concurrent_tasks = min(
        target_parallelism, math.ceil(n_blocks / math.ceil(n_blocks / cores))
    )
    return n_blocks, max(concurrent_tasks, math.ceil(n_blocks / BLOCKS_PER_PARTITION))


def group_rows_by_cohort(
    batch: pa.RecordBatch, wanted: Container[int] | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cohort in the batch with its row indices, optionally restricted to ``wanted``."""
    cohorts = batch[COHORT]
    indices = np.arange(len(batch))
    if pa.types.is_list(cohorts.type):
        cohorts, indices = cohorts.flatten(), np.repeat(
            indices, cohorts.value_lengths()
        )
    cohorts = cohorts.to_numpy()
    for cohort in np.unique(cohorts):
        if wanted is None or cohort in wanted:
            yield cohort, indices[cohorts == cohort]


def _bin_rows(
    edges: dict[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = as_matrix(batch[FEATURES])
        metadata = batch.select([ROW_ID, LABEL])
        for cohort, rows in group_rows_by_cohort(batch, edges):
            bins = np.ascontiguousarray(to_bins(features[rows], edges[cohort]).T)
            encoded_bins = pa.Array.from_buffers(
                pa.binary(bins.shape[1]), len(bins), [None, pa.py_buffer(bins)]
            )
            output = metadata.take(rows).add_column(
                0, COHORT, pa.array(np.full(len(rows), cohort))
            )
            yield output.append_column("bins", encoded_bins.cast(pa.binary()))


def _feature_columns(
    batches: Iterator[pa.RecordBatch], wanted: Container[int] | None
) -> Iterator[tuple[int, np.ndarray]]:
    """Buffer batches and yield per-cohort feature matrices of shape (features, rows)."""
    buffers, n_buffered = defaultdict(list), 0
    for batch in batches:
        for cohort, rows in group_rows_by_cohort(batch, wanted):
            buffers[cohort].append(as_matrix(batch[FEATURES])[rows].T.copy())
            n_buffered += len(rows)
        if n_buffered >= ROWS_PER_COUNT:
            yield from (
                (cohort, np.hstack(chunks)) for cohort, chunks in buffers.items()
            )
            buffers, n_buffered = defaultdict(list), 0
    yield from ((cohort, np.hstack(chunks)) for cohort, chunks in buffers.items())


def _count_values(
    batches: Iterator[pa.RecordBatch], wanted: Container[int] | None = None
) -> Iterator[pa.RecordBatch]:
    for cohort, columns in _feature_columns(batches, wanted):
        values, counts = zip(
            *(np.unique(column, return_counts=True) for column in columns)
        )
        features = np.repeat(np.arange(len(values)), list(map(len, values)))
        arrays = (
            np.full(len(features), cohort),
            features,
            np.hstack(values),
            np.hstack(counts),
        )
        yield pa.record_batch(list(arrays), [COHORT, "place", "value", "rows"])


def _assemble_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, block_batches in iter_sorted_groups(batches, [COHORT, "block"]):
        table = pa.Table.from_batches(list(block_batches))
        rows = table[1:]
        offsets = [table[name][0].as_py() for name in ClassSizes._fields]
        labels = rows[LABEL].to_numpy() == 1
        ids = rows[ROW_ID].to_numpy()
        record = (
            *key,
            b"".join(rows["bins"].to_pylist()),
            labels.tobytes(),
            ids.tobytes(),
            offsets,
        )
        yield pa.record_batch([[value] for value in record], names=Block._fields)


def _row_to_block(row: Row) -> Block:
    labels = np.frombuffer(row.labels, bool)
    ids = np.frombuffer(row.ids, np.uint64)
    bins = np.frombuffer(row.bins, np.uint8).reshape(len(labels), -1).T.copy()
    return Block(row.cohort, row.number, bins, labels, ids, tuple(row.earlier))
