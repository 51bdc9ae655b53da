"""Profile many numeric columns in one pass.

The columns are unpivoted into (group, value) rows and aggregated into a frequency table, which
gives the distinct count, mode and exact quantiles. No task ever holds all values of a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalink.operators.packing import assemble_array
from natalink.operators.running import running_totals_by_value

MAX_CATEGORY_LEVELS = 9
_HLL_PRECISION = 14
_QUANTILE_ACCURACY = 2000


def unpivot_values(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell, with ``place`` (its column index in ``names``) and ``value``."""
    return df.select(
        *keep, F.posexplode(assemble_array(df, names)).alias("place", "value")
    )


def ranked_frequencies(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the count ``n`` and cumulative count per group and ``value``, for :func:`quantile`."""
    counts = values.groupBy(*by, "value").agg(F.count("*").alias("n"))
    counts = counts.withColumn("known", F.expr("IF(value IS NULL, 0, n)"))
    return running_totals_by_value(counts, by, "value", ["known"])


def quantile(probability: float) -> Column:
    """Aggregate :func:`ranked_frequencies` to an exact quantile, using linear interpolation."""
    position = f"({probability}D * (total_known - 1))"
    low = f"min(IF(running_known > floor({position}), value, NULL))"
    high = f"min(IF(running_known > ceil({position}), value, NULL))"
    weight = f"max({position} - floor({position}))"
    return F.expr(
        f"IF({low} = {high}, {low}, {low} * (1 - {weight}) + {high} * {weight})"
    )


def profile(
    values: DataFrame, by: Sequence[str], max_levels: int = MAX_CATEGORY_LEVELS
) -> DataFrame:
    """Compute counts, mode (smallest ``value`` on ties), exact median and ``fill_value`` per group.

    Columns with at most ``max_levels`` distinct values are treated as categorical and use the mode
    as their fill value; all others use the median.
    """
    statistics = (
        ranked_frequencies(values, by)
        .groupBy(*by)
        .agg(
            F.expr("sum(n) AS n_records"),
            F.expr("sum(n - known) AS n_null"),
            F.expr("count(value) AS n_distinct"),
            F.expr("min_by(value, struct(-known, value)) AS mode_value"),
            quantile(0.5).alias("median_value"),
        )
    )
    fill_sql = f"coalesce(IF(n_distinct <= {max_levels}, mode_value, median_value), 0D)"
    return statistics.withColumn("fill_value", F.expr(fill_sql))


def approximate_profile(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts and estimate cardinality and quartiles, shuffling only sketches."""
    hashed = F.expr("IF(value IS NULL, NULL, xxhash64(value))")
    sketches = values.groupBy(*by).agg(
        F.expr("count(*) AS n_records"),
        F.expr("count(*) - count(value) AS n_null"),
        F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _HLL_PRECISION)).alias(
            "approx_distinct"
        ),
        F.percentile_approx("value", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY).alias("q"),
    )
    return sketches.selectExpr(
        "* EXCEPT (q)", "q[0] AS q25", "q[1] AS q50", "q[2] AS q75"
    )


def unit_variance_scale(column: str) -> Column:
    """Aggregate to the population standard deviation, or to 1 if the column is constant."""
    return F.when(F.min(column) < F.max(column), F.stddev_pop(column)).otherwise(1.0)


def scale_unit_variance(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale each column to unit variance without centering, preserving zeros and signs."""
    scales = df.agg(*map(unit_variance_scale, columns)).first()
    return df.withColumns(
        {name: df[name] / scale for name, scale in zip(columns, scales)}
    )
