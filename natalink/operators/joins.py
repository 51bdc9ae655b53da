"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution splits a skewed partition only on the preserved side of a join, and never
in a full join or next to an aggregate. Hot keys are therefore detected by sampling. Their rows are
salted into buckets by a hash of their content, and the other side's matching rows are replicated
to each bucket. The sample affects only the partitioning, never the result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalink.functions.cells import quoted
from natalink.names import ROW, YEAR
from natalink.operators.bounded import fits_broadcast, create_local_dataframe
from natalink.operators.columns import match_column_names, union_all
from natalink.operators.dedupe import COPIES
from natalink.runtime.files import Files
from natalink.runtime.scratch import checkpoint
from natalink.runtime.session import run_concurrently, shuffle_partitions

log = logging.getLogger(__name__)

SMALL_INPUT_BYTES = 128 << 20
SAMPLE_SHARE = 0.001
ROWS_PER_PART = 100_000
MAX_HOT_KEYS = 10_000

_SKEW = "join_skew"


class Skew(IntEnum):
    """Which inputs of a joined DataFrame had hot keys: none, only the base, or any of them."""

    NONE = 0
    BASE = 1
    ANY = 2


@dataclass(frozen=True)
class Side:
    """The right side of an ``inner``, ``left`` or ``full`` join.

    ``reduced`` means it has one row per key, and ``balanced`` means an earlier check found no hot
    keys; either flag skips sampling. ``collapse`` is a pre-join aggregation that groups by a
    superset of the join keys. It shares the join's shuffle unless there are hot keys, in which
    case it runs first so that duplicates are combined map-side. ``probe`` is sampled in place of
    ``frame``.
    """

    frame: DataFrame
    keys: Sequence[str]
    how: str = "left"
    reduced: bool = False
    collapse: Callable[[DataFrame], DataFrame] | None = None
    balanced: bool = False
    probe: DataFrame | None = None


def join_sides(
    base: DataFrame, sides: Sequence[Side], probe: DataFrame | None = None
) -> DataFrame:
    """Join each side in order, on key columns of ``base``.

    Null keys never match, and every combination of matches produces a row. The result's ``row_no``
    comes from ``base``, and its ``n_copies`` is the product of the inputs' counts. ``probe`` is a
    DataFrame with the same keys as ``base`` that is cheaper to sample.
    """
    join_types = [side.how for side in sides]
    if "inner" in join_types and "full" in join_types[join_types.index("inner") :]:
        raise ValueError("Full joins must come before inner joins")
    hot_keys = _find_hot_keys_by_side(base if probe is None else probe, sides)
    joined = base
    for index, (side, hot) in enumerate(zip(sides, hot_keys)):
        right, keys = side.frame, _order_join_keys(side)
        if side.collapse:
            right = side.collapse(right.repartition(*keys) if hot is None else right)
        # Keep each side's row numbers until the end, so duplicate rows can get different salts.
        right = right.withColumnsRenamed(
            {ROW: f"_row_{index}", COPIES: f"_copies_{index}"}
        )
        if hot is None:
            joined = joined.join(right, keys, side.how)
        else:
            joined = skew_join(joined, right, keys, side.how, hot)
    if count_cols := match_column_names(
        joined.columns, [f"^{COPIES}$", r"^_copies_\d+$"]
    ):
        # Multiply as doubles, because the product can overflow a long.
        product = " * ".join(f"coalesce({name}, 1D)" for name in count_cols)
        joined = joined.withColumn(COPIES, F.expr(product))
        joined = joined.withMetadata(
            COPIES, {_SKEW: int(max(map(_classify_skew, hot_keys), default=0))}
        )
    return joined.drop(*match_column_names(joined.columns, [r"^_(row|copies)_\d+$"]))


def get_join_skew(df: DataFrame) -> Skew:
    """Return the skew :func:`join_sides` stored in ``n_copies`` metadata, or ``ANY`` if absent."""
    metadata = df.schema[COPIES].metadata if COPIES in df.columns else {}
    return Skew(metadata.get(_SKEW, Skew.ANY))


def join_exists_flag(
    df: DataFrame, other: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a flag that is 1 if the row's key exists in ``other``, else 0, without join fan-out."""
    distinct_keys = other.select(*keys).distinct().withColumn(name, F.lit(1))
    return join_sides(df, [Side(distinct_keys, keys, reduced=True)]).fillna({name: 0})


def join_dimension(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a dimension table by broadcast if it is small enough, otherwise by shuffle."""
    if fits_broadcast(dimension):
        return df.join(F.broadcast(dimension), list(keys), how)
    return join_sides(df, [Side(dimension, keys, how)])


def find_hot_keys(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame | None:
    """Return the keys that need salting to join the two tables, or None if there are none."""
    return _estimate_hot_keys(_sample_keys(left, keys), _sample_keys(right, keys), keys)


def _order_join_keys(side: Side) -> list[str]:
    """Put the year last, since sorting is fastest with a high-cardinality leading column."""
    return sorted(side.keys, key=lambda key: key == YEAR)


def _classify_skew(hot: DataFrame | None) -> Skew:
    """Classify a join's skew, ignoring null keys because they never cause fan-out."""
    if hot is None or hot.dropna().isEmpty():
        return Skew.NONE
    return Skew.BASE if hot.dropna().filter("_right_parts > 1").isEmpty() else Skew.ANY


def _find_hot_keys_by_side(
    base: DataFrame, sides: Sequence[Side]
) -> list[DataFrame | None]:
    """Find the keys to salt for each join, running the many small Spark jobs concurrently."""

    def sample_side(side: Side) -> list[DataFrame]:
        df = side.frame if side.probe is None else side.probe
        return [] if side.reduced or side.balanced else _sample_keys(df, side.keys)

    def detect_hot_keys(
        side: Side, left: list[DataFrame], right: list[DataFrame]
    ) -> DataFrame | None:
        # Spark drops null keys before the shuffle, unless the join keeps unmatched rows.
        if side.how != "full":
            right = [df.dropna() for df in right]
        if side.how == "inner":
            left = [
                df.dropna(subset=sorted(set(side.keys) & set(df.columns)))
                for df in left
            ]
        return _estimate_hot_keys(left, right, _order_join_keys(side))

    spark = base.sparkSession
    base_keys = dict.fromkeys(key for side in sides for key in side.keys)
    sample_jobs = (
        partial(sample_side, side) for side in (Side(base, list(base_keys)), *sides)
    )
    (left_samples, *samples), detection_jobs = run_concurrently(spark, sample_jobs), []
    for side, right_samples in zip(sides, samples):
        detection_jobs.append(
            partial(detect_hot_keys, side, left_samples, right_samples)
        )
        if side.how == "full":
            left_samples = left_samples + right_samples
    return run_concurrently(spark, detection_jobs)


def _sample_keys(df: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Return a list with one key sample, or an empty list for streams and single-task inputs."""
    if df.isStreaming:
        return []
    input_files = df.inputFiles()
    cumulative_sizes = accumulate(map(Files(df.sparkSession).size_of_uri, input_files))
    if input_files and all(size <= SMALL_INPUT_BYTES for size in cumulative_sizes):
        return []
    if ROW in df.columns:
        # Unlike a random sample, this filter is pushed down to the scan, so other rows skip parsing.
        sample = df.filter(F.pmod(F.xxhash64(ROW), F.lit(round(1 / SAMPLE_SHARE))) == 0)
    else:
        sample = df.sample(SAMPLE_SHARE, seed=0)
    return [checkpoint(sample.select(*keys))]


def _estimate_hot_keys(
    left_samples: list[DataFrame], right_samples: list[DataFrame], keys: list[str]
) -> DataFrame | None:
    """Return the hottest keys with each side's salt bucket count, or None if no key is hot."""
    sampled = [
        sample.select(*keys, F.lit(is_left).alias("_is_left"))
        for is_left, samples in ((True, left_samples), (False, right_samples))
        for sample in samples
        if set(keys) <= set(sample.columns)
    ]
    if not sampled:
        return None
    spark = sampled[0].sparkSession

    def estimate_buckets(on_this_side: Column) -> Column:
        n_buckets = F.ceil(F.count_if(on_this_side) / (SAMPLE_SHARE * ROWS_PER_PART))
        return F.greatest(
            F.least(n_buckets, F.lit(shuffle_partitions(spark))), F.lit(1)
        ).cast("int")

    is_left = F.col("_is_left")
    hot = (
        union_all(sampled)
        .groupBy(*keys)
        .agg(
            estimate_buckets(is_left).alias("_left_parts"),
            estimate_buckets(~is_left).alias("_right_parts"),
        )
        .filter("_left_parts > 1 OR _right_parts > 1")
    )
    top_keys = hot.orderBy(F.greatest("_left_parts", "_right_parts").desc()).limit(
        MAX_HOT_KEYS
    )
    rows = top_keys.collect()
    if len(rows) == MAX_HOT_KEYS:
        log.warning(
            "Only the %d heaviest values of %s are split", MAX_HOT_KEYS, ", ".join(keys)
        )
    return create_local_dataframe(spark, rows, hot.schema) if rows else None


def skew_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, hot: DataFrame
) -> DataFrame:
    """Join two tables or two streams, salting the keys found by :func:`find_hot_keys`."""
    salt_cols = ["_left_part", "_right_part"]
    joined = _salt_and_replicate(left, keys, hot, "left", "right").join(
        _salt_and_replicate(right, keys, hot, "right", "left"), [*keys, *salt_cols], how
    )
    # A row is replicated only if its key is known to exist on the other side, so a replica
    # joined to an empty salt bucket must not be emitted as an unmatched row.
    is_unmatched_replica = "_left_copied AND _right_copied IS NULL OR _right_copied AND _left_copied IS NULL"
    # Skipping the filter lets Spark eliminate a left join whose columns are unused.
    if how != "left" or not hot.filter("_right_parts > 1").isEmpty():
        joined = joined.filter(f"({is_unmatched_replica}) IS NOT TRUE")
    return joined.drop(*salt_cols, "_left_copied", "_right_copied")


def _salt_and_replicate(
    df: DataFrame, keys: list[str], hot: DataFrame, this_side: str, other_side: str
) -> DataFrame:
    """Assign each row a salt bucket and replicate it across the other side's buckets."""
    n_buckets, n_other_buckets = (
        F.coalesce(f"_{side}_parts", F.lit(1)) for side in (this_side, other_side)
    )
    # Rows with a null key never match, so they can go to any partition.
    has_null_key = F.expr(" OR ".join(f"{quoted(key)} IS NULL" for key in keys))
    n_buckets = F.when(has_null_key, shuffle_partitions(df.sparkSession)).otherwise(
        n_buckets
    )
    return df.join(F.broadcast(hot), keys, "left").select(
        *df.columns,
        F.pmod(F.xxhash64(*df.columns), n_buckets)
        .cast("int")
        .alias(f"_{this_side}_part"),
        F.explode(F.sequence(F.lit(0), n_other_buckets - 1)).alias(
            f"_{other_side}_part"
        ),
        (n_other_buckets > 1).alias(f"_{this_side}_copied"),
    )
