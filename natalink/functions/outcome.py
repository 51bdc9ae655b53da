"""Column expressions for the low birth weight label, score thresholds and risk tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalink.names import SEX, WEIGHT

MALE = 1
MEDIUM_RISK_THRESHOLD = 0.5
HIGH_RISK_THRESHOLD = 0.75
RISK_TIERS = ("low", "medium", "high")


def is_low_weight(
    weight_col: str = WEIGHT,
    sex: Column | str = SEX,
    male_cutoff: float = 2500,
    default_cutoff: float = 2400,
) -> Column:
    """Return 1 if the weight in grams is below the sex-specific cutoff, else 0; null if missing."""
    cutoff = F.when(F.equal_null(sex, F.lit(MALE)), male_cutoff).otherwise(
        default_cutoff
    )
    return (F.col(weight_col) < cutoff).cast("int")


def stratum_key(*columns: str) -> Column:
    """Concatenate column values into a readable stratum key, such as ``2024_1``."""
    return F.concat_ws("_", *columns)


def is_probability(score_col: str) -> Column:
    """Check whether the score is in [0, 1]. Returns false for NaN and null for null."""
    return F.col(score_col).between(0.0, 1.0)


def apply_threshold(score_col: str, threshold: float) -> Column:
    """Return 1 if the score is at least ``threshold``, else 0; null for an invalid probability."""
    return F.when(
        is_probability(score_col), (F.col(score_col) >= threshold).cast("int")
    )


def risk_tier(score_col: str) -> Column:
    """Bucket a score as ``low`` (below 0.5), ``high`` (above 0.75) or ``medium``.

    Returns null if the score is not a valid probability.
    """
    low, medium, high = RISK_TIERS
    score = F.col(score_col)
    tier = F.when(score < MEDIUM_RISK_THRESHOLD, low).when(
        score > HIGH_RISK_THRESHOLD, high
    )
    return F.when(is_probability(score_col), tier.otherwise(medium))
