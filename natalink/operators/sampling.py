"""Train/test splits, cross-validation folds and samples with exact sizes.

Rows are ordered by a seeded hash of their ``keys``, which must be unique. Sampling is therefore
independent of storage layout and partitioning, and deterministic across task retries. The input
is scanned three times instead of being shuffled: materialize it first if it is costly to compute.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from natalink.functions.cells import quoted
from natalink.operators.bounded import collect_bounded, create_local_dataframe
from natalink.runtime.scratch import checkpoint
from natalink.runtime.session import shuffle_partitions

SEED = 42
TEST_SHARE = 0.3
FOLDS = 5
SLICES_PER_PARTITION = 32

Stratum = tuple
StratumSizes = Mapping[Stratum, int]


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return one row with both class counts and the class weights used by the models."""
    counts = df.agg(
        F.count_if(df[label] == 1).alias("n_pos"),
        F.count_if(df[label] == 0).alias("n_neg"),
    )
    return counts.selectExpr(
        "*",
        "n_neg / greatest(n_pos, 1) AS ratio",
        "sqrt(n_neg / greatest(n_pos, 1)) AS sqrt_weight",
        "try_divide(n_pos + n_neg, 2 * n_pos) AS balanced_pos",
        "try_divide(n_pos + n_neg, 2 * n_neg) AS balanced_neg",
    )


def stratum_sizes(
    df: DataFrame, strata: Sequence[str], count_col: str | None = None
) -> StratumSizes:
    """Return each stratum's row count or ``count_col`` sum, sorted by stratum with nulls first."""
    sizes = df.groupBy(*strata).agg(F.sum(count_col) if count_col else F.count("*"))
    rows = collect_bounded(sizes, "strata")
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return {tuple(row[:-1]): row[-1] for row in rows}


def allocate_proportionally(sizes: StratumSizes, sample_size: int) -> StratumSizes:
    """Allocate ``sample_size`` by the largest remainder method; ties go to the earlier stratum."""
    total = sum(sizes.values())
    quotas = {stratum: sample_size * size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: -(sample_size * sizes[stratum] % total)
    )
    for stratum in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    strata: Sequence[str],
    keys: Sequence[str],
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified train/test ``split`` column, rounding the total test size up."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")

    def compute_cutoffs(sizes: StratumSizes) -> dict[Stratum, list[int]]:
        test_size = math.ceil(Fraction(str(test_share)) * sum(sizes.values()))
        return {
            stratum: [quota]
            for stratum, quota in allocate_proportionally(sizes, test_size).items()
        }

    split = F.expr("IF(_part = 0, 'test', 'train') AS split")
    return _split_strata(df, strata, keys, f"split {seed}", compute_cutoffs, split)


def stratified_folds(
    df: DataFrame, label: str, keys: Sequence[str], folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a one-based ``fold`` column. Fold sizes differ by at most 1, per class and overall."""
    if folds < 2:
        raise ValueError(f"Validation needs at least two folds, not {folds}")

    def compute_cutoffs(sizes: StratumSizes) -> dict[Stratum, list[int]]:
        # Continue the round-robin across classes so the overall fold sizes stay balanced.
        offsets = accumulate(sizes.values(), initial=0)
        return {
            stratum: list(accumulate(_round_robin_counts(size, folds, first=offset)))
            for (stratum, size), offset in zip(sizes.items(), offsets)
        }

    return _split_strata(
        df, [label], keys, f"folds {seed}", compute_cutoffs, F.expr("_part + 1 AS fold")
    )


def balanced_undersample(
    df: DataFrame, label: str, keys: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add ``kept``, true for all rows of the minority class (0 or 1) and as many majority rows."""
    classes = [(0,), (1,)]

    def compute_cutoffs(sizes: StratumSizes) -> dict[Stratum, list[int]]:
        minority_size = min(sizes.get(stratum, 0) for stratum in classes)
        return {
            stratum: [minority_size if stratum in classes else 0] for stratum in sizes
        }

    return _split_strata(
        df,
        [label],
        keys,
        f"undersample {seed}",
        compute_cutoffs,
        F.expr("_part = 0 AS kept"),
    )


def value_shares(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Compute the count and proportion of each category in ``columns``, per value of ``by``."""
    string_cols = [df[name].cast("string").alias(name) for name in columns]
    unpivoted = df.select(by, *string_cols).unpivot(by, columns, "variable", "category")
    counts = unpivoted.groupBy(by, "variable", "category").agg(
        F.count("*").alias("n_rows")
    )
    total = F.sum("n_rows").over(Window.partitionBy(by, "variable"))
    return counts.withColumn("share", F.col("n_rows") / total)


def _round_robin_counts(n_rows: int, n_folds: int, first: int) -> list[int]:
    """Return the row count per fold under round-robin assignment starting at fold ``first``."""
    return [
        len(range((fold - first) % n_folds, n_rows, n_folds)) for fold in range(n_folds)
    ]


def _split_strata(
    df: DataFrame,
    strata: Sequence[str],
    keys: Sequence[str],
    salt: str,
    compute_cutoffs: Callable[[StratumSizes], Mapping[Stratum, list[int]]],
    output_col: Column,
) -> DataFrame:
    """Order each stratum by hash and split it at the row offsets from ``compute_cutoffs``.

    ``output_col`` derives the new column from ``_part``, the row's zero-based split index. Rows are
    counted per hash-prefix slice, and only the slices that contain a cutoff are ranked.
    """
    spark = df.sparkSession
    prefix_bits = (SLICES_PER_PARTITION * shuffle_partitions(spark)).bit_length()
    hashed = df.withColumns(
        {"_stratum": F.struct(*strata), "_draw": F.xxhash64(F.lit(salt), *keys)}
    )
    sliced = hashed.withColumn("_slice", F.shiftright("_draw", 64 - prefix_bits))
    counts = checkpoint(
        sliced.groupBy(*strata, "_slice").agg(F.count("*").alias("_rows"))
    )

    def broadcast_lookup(values: Mapping[Stratum, list], column_ddl: str) -> DataFrame:
        schema = StructType(
            [sliced.schema["_stratum"], *StructType.fromDDL(column_ddl)]
        )
        return F.broadcast(create_local_dataframe(spark, values.items(), schema))

    cutoffs = compute_cutoffs(stratum_sizes(counts, strata, "_rows"))
    offset = F.sum("_rows").over(Window.partitionBy(*strata).orderBy("_slice")) - F.col(
        "_rows"
    )
    cutoff_slices = (
        counts.select(
            F.struct(*strata).alias("_stratum"),
            "_slice",
            "_rows",
            offset.alias("start"),
        )
        .join(broadcast_lookup(cutoffs, "cuts array<long>"), "_stratum")
        .selectExpr("*", "explode(cuts) AS cut")
        .filter("start <= cut AND cut < start + _rows")
        .selectExpr("_stratum", "_slice", "cut - start")
    )
    cutoff_positions = {stratum: [] for stratum in cutoffs}
    for stratum, slice_id, rank in cutoff_slices.collect():
        cutoff_positions[tuple(stratum)].append((slice_id, rank))

    cutoff_lookup = broadcast_lookup(
        cutoff_positions, "_cuts array<struct<slice long, rank long>>"
    )
    with_cutoffs = sliced.join(cutoff_lookup, "_stratum")
    in_cutoff_slice = F.array_contains("_cuts.slice", F.col("_slice"))
    rank = (
        F.row_number().over(
            Window.partitionBy(*strata, "_slice").orderBy("_draw", *keys)
        )
        - 1
    )
    ranked = with_cutoffs.filter(~in_cutoff_slice).withColumn("_rank", F.lit(0))
    ranked = ranked.union(
        with_cutoffs.filter(in_cutoff_slice).withColumn("_rank", rank)
    )
    preceding_cutoffs = "filter(_cuts, cut -> cut.slice < _slice OR cut.slice = _slice AND cut.rank <= _rank)"
    assigned = ranked.withColumn("_part", F.size(F.expr(preceding_cutoffs)))
    return assigned.select(*map(quoted, df.columns), output_col)
