"""Deduplication operators that keep one row per group.

These operators are aggregations, so duplicates are combined map-side and a group of any size
shuffles only one row per task.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from natalink.functions.cells import quoted
from natalink.names import COPIES
from natalink.operators.columns import columns_except
from natalink.operators.packing import data_columns
from natalink.runtime.scratch import checkpoint

# Target for row count metrics: an Observation, or a name reported to the session's query listeners.
Counts = Observation | str | None

# Size, in 64-bit words, of the bitmap that marks duplicate hashes.
BITMAP_WORDS = 1 << 19


def sum_copies(df: DataFrame) -> Column:
    """Return a row count aggregate, weighted by ``n_copies`` if that column exists."""
    return F.sum(COPIES) if COPIES in df.columns else F.count("*")


def collapse_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with their occurrence counts in ``n_copies``."""
    return df.groupBy(*columns_except(df, [COPIES])).agg(sum_copies(df).alias(COPIES))


def first_per_key(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Return the row with the lowest ``position`` for each key.

    ``position`` must be unique. Rows with a null in any key column are dropped.
    """
    value_cols = columns_except(df, [*keys, position])
    valid_df = df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    return valid_df.groupBy(*keys).agg(
        *(F.min_by(name, position).alias(name) for name in value_cols)
    )


def dedupe_ignoring(
    df: DataFrame, ignore: Sequence[str], prefer: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on all columns except ``ignore``, keeping the row that sorts first by ``prefer``.

    Nulls compare equal, and ties go to the smallest values in the ignored columns. ``n_copies``
    holds each group's row count. If the input already has that column, its counts are summed.
    """
    columns = columns_except(df, [COPIES])
    ignored_cols = [quoted(name) for name in columns if name in ignore]
    key_cols = [quoted(name) for name in columns if name not in ignore]
    candidate = F.struct(F.struct(*prefer).alias("_preference"), *ignored_cols)
    # Grouping by the hash first resolves nearly all sort comparisons without reading the wide row.
    key_hash = F.expr(f"xxhash64({', '.join(key_cols)})").alias("_digest")
    groups = df.groupBy(key_hash, *key_cols).agg(
        F.min(candidate).alias("_kept"), sum_copies(df).alias(COPIES)
    )
    output_cols = (
        f"_kept.{quoted(name)}" if name in ignore else quoted(name) for name in columns
    )
    return groups.selectExpr(*output_cols, COPIES)


def dedupe_stored(
    df: DataFrame,
    ignore: Sequence[str],
    prefer: Sequence[Column | str],
    screen: Sequence[Column | str] | None = None,
    convert: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply :func:`dedupe_ignoring` to input that is cheap to scan three times, like a stored table.

    Rows known to be unique skip the sort and shuffle. ``convert`` is applied once to every row
    before comparison. ``screen`` lists columns or expressions of ``df`` on which duplicates must
    match; it defaults to all columns except ``ignore``.
    """
    screen = screen or [quoted(name) for name in columns_except(df, [*ignore, COPIES])]
    splits = split_duplicate_candidates(df, screen)
    unique_df, candidates_df = map(convert, splits) if convert else splits
    count_expr = COPIES if COPIES in unique_df.columns else f"1L AS {COPIES}"
    unique_df = unique_df.selectExpr(
        *map(quoted, columns_except(unique_df, [COPIES])), count_expr
    )
    return unique_df.union(dedupe_ignoring(candidates_df, ignore, prefer))


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows known to be unique on ``keys`` and possible duplicates.

    Only hashes are shuffled. Duplicate hashes are marked in a fixed-size bitmap; as it fills up,
    more unique rows become false positives among the possible duplicates.
    """
    key_hash = F.xxhash64(*keys).alias("_hash")
    word_index = F.expr(f"shiftright(_hash, 6) & {BITMAP_WORDS - 1} AS _word")
    duplicate_hashes = df.groupBy(key_hash).count().filter("count > 1")
    bitmap = duplicate_hashes.groupBy(word_index).agg(
        F.expr("bit_or(shiftleft(1L, int(_hash & 63))) AS _bits")
    )
    hashed = df.select("*", key_hash).select("*", word_index)
    joined = hashed.join(F.broadcast(checkpoint(bitmap)), "_word", "left")
    is_candidate = F.expr("bit_get(_bits, int(_hash & 63)) <=> 1")
    columns = [quoted(name) for name in df.columns]
    return joined.filter(~is_candidate).select(*columns), joined.filter(
        is_candidate
    ).select(*columns)


def observe_dedup_counts(deduped: DataFrame, counts: Counts) -> DataFrame:
    """Drop ``n_copies``. The next action reports the rows before and after, and the columns."""
    if counts is not None:
        deduped = deduped.observe(
            counts,
            F.coalesce(F.sum(COPIES), F.lit(0)).alias("rows_before"),
            F.count("*").alias("rows_after"),
            F.lit(len(data_columns(deduped))).alias("columns"),
        )
    return deduped.drop(COPIES)


def log_dedup_counts(
    log: logging.Logger, description: str, counts: Observation
) -> None:
    """Log the metrics from :func:`observe_dedup_counts` once its action has run."""
    metrics = (
        counts.get.get(name, 0) for name in ("rows_before", "rows_after", "columns")
    )
    log.info(
        "%s: %d rows before and %d after removing duplicates, %d columns",
        description,
        *metrics,
    )
