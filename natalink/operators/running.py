"""Running totals and ranks over groups of any size.

A window function processes each group in one task, and the groups here (a class, a year, a model)
are few and very large. To avoid skew, rows are first range-partitioned into slices of similar
size. Each slice is summed independently and offset by the total of the preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalink.functions.cells import quoted
from natalink.operators.columns import columns_except
from natalink.runtime.scratch import checkpoint
from natalink.runtime.session import shuffle_partitions

SLICES_PER_PARTITION = 4
MAX_SLICES = 1 << 16
_SLICE_COLUMN = "_slice"


def running_totals_by_value(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add per-group ``running_<col>`` (including the current row) and ``total_<col>`` sums.

    ``df`` must have one row per group and numeric ``value_col``. Slice boundaries are quantiles of
    that column in ``probe``, the unaggregated rows behind ``df``. If ``probe`` is omitted, ``df``
    is checkpointed and used instead.
    """
    if probe is None:
        df = probe = checkpoint(df)
    n_slices = _slice_count(df.sparkSession)
    quantiles = probe.approxQuantile(
        value_col, [i / n_slices for i in range(1, n_slices)], 0.25 / n_slices
    )
    edges = sorted({-math.inf, 0.0, *quantiles, math.inf})
    sliced = Bucketizer(
        splits=edges, inputCol=value_col, outputCol=_SLICE_COLUMN
    ).transform(df)
    sliced = sliced.withColumn(
        _SLICE_COLUMN, F.col(_SLICE_COLUMN).cast("int") * (-1 if descending else 1)
    )
    return _running_totals(
        sliced, by, [F.desc(value_col) if descending else value_col], sum_cols
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the same totals as :func:`running_totals_by_value`, for any sort order without ties."""
    return _running_totals(
        _assign_range_slices(df, [*by, *order_by]), by, order_by, sum_cols
    )


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, the one-based global rank; ties share a rank, as in SQL ``RANK``."""
    sliced = _assign_range_slices(df, order_by)
    sizes = dict(sliced.groupBy(_SLICE_COLUMN).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = F.expr(f"array({', '.join(map(str, offsets))})[{_SLICE_COLUMN}]")
    local_rank = F.rank().over(Window.partitionBy(_SLICE_COLUMN).orderBy(*order_by))
    return sliced.withColumn("position", offset + local_rank).drop(_SLICE_COLUMN)


def shuffled_rank(
    df: DataFrame, by: Sequence[str], row_hash: Column, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add a zero-based ``rank`` per group, ordered by a 64-bit hash and then by ``tiebreakers``."""
    prefix_bits = _slice_count(df.sparkSession).bit_length() - 1
    hashed = df.withColumns({"_draw": row_hash, "_row": F.lit(1)})
    sliced = hashed.withColumn(_SLICE_COLUMN, F.shiftright("_draw", 64 - prefix_bits))
    ranked = _running_totals(sliced, by, ["_draw", *tiebreakers], ["_row"])
    return ranked.withColumn("rank", F.col("running__row") - 1).drop(
        "_draw", "_row", "running__row", "total__row"
    )


def _assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    partitioned = df.repartitionByRange(*order_by)
    # Spark resamples the range boundaries for every job, so checkpoint to keep the slices stable.
    return checkpoint(partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()))


def _slice_count(spark: SparkSession) -> int:
    return min(SLICES_PER_PARTITION * shuffle_partitions(spark), MAX_SLICES)


def _running_totals(
    sliced: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Compute running totals, prepending to each slice an offset row that sums earlier slices."""
    group_window = Window.partitionBy(*by).orderBy(_SLICE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_sums = sliced.groupBy(*by, _SLICE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offset_rows = slice_sums.select(
        *by,
        _SLICE_COLUMN,
        F.lit(True).alias("_is_carry"),
        *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
        *(F.sum(name).over(total_window).alias(f"total_{name}") for name in sum_cols),
    )
    running_window = (
        Window.partitionBy(*by, _SLICE_COLUMN)
        .orderBy(F.asc_nulls_last("_is_carry"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {f"running_{name}": F.sum(name).over(running_window) for name in sum_cols}
    totals |= {
        f"total_{name}": F.first(f"total_{name}").over(running_window)
        for name in sum_cols
    }
    with_offsets = sliced.unionByName(offset_rows, allowMissingColumns=True)
    with_totals = with_offsets.withColumns(totals).filter("_is_carry IS NULL")
    return with_totals.selectExpr(
        *map(quoted, [*columns_except(sliced, [_SLICE_COLUMN]), *totals])
    )
