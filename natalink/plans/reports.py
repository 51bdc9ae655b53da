"""Reports on low birth weight rates, distances and predicted risk, by region and risk factor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalink.functions.geo import to_province_code
from natalink.functions.ordering import fraction_sort_key
from natalink.functions.outcome import RISK_TIERS, is_low_weight
from natalink.names import (
    DISTANCE,
    HOUSEHOLD,
    HOUSEHOLD_KEY,
    LABEL,
    PROVINCE,
    ROW,
    SEX,
    WEIGHT,
    YEAR,
)
from natalink.operators.dedupe import first_per_key
from natalink.operators.joins import Side, join_sides
from natalink.operators.metrics import SCORE
from natalink.operators.packing import unpack
from natalink.operators.profile import quantile, ranked_frequencies
from natalink.operators.running import with_position
from natalink.plans.births import labelled_births
from natalink.plans.modules import with_household_id
from natalink.runtime.scratch import checkpoint
from natalink.sources.layouts import RECH0
from natalink.sources.survey import Survey

MACROREGION = "macroregion_inei"
SURVEY_WEIGHT = "factor_ponderacion_hogar"
POVERTY = "pct_pobreza_total"
RISK_FACTORS = (
    "controles_prenatales_num",
    "tiene_carnet_salud",
    "consumio_suplemento_hierro_embarazo",
    MACROREGION,
    "deseo_mas_hijos",
)


def low_weight_by_macroregion(master: DataFrame) -> DataFrame:
    """Return the low birth weight rate and mean distance to the capital by year and macro-region."""
    births = _births_with_weight(master, [YEAR, MACROREGION, DISTANCE])
    mean_distance = F.avg(DISTANCE).alias("mean_distance_km")
    return births.groupBy(YEAR, MACROREGION).agg(
        *_low_weight_aggregates(), mean_distance
    )


def low_weight_by_risk_factor(
    master: DataFrame, factors: Sequence[str] = RISK_FACTORS
) -> DataFrame:
    """Return the low birth weight rate per factor level, and its ``lift`` over the cohort rate."""
    string_columns = [F.col(name).cast("string").alias(name) for name in factors]
    unpivoted = _births_with_weight(master, factors).unpivot(
        LABEL, string_columns, "factor", "category"
    )
    rates = checkpoint(
        unpivoted.groupBy("factor", "category").agg(*_low_weight_aggregates())
    )
    # Every factor covers the whole cohort, so aggregating over all levels gives the cohort rate.
    (cohort_rate,) = rates.agg(F.sum("n_low") / F.sum("n_births")).first()
    return rates.withColumn(
        "lift", F.try_divide("low_rate", F.lit(cohort_rate).cast("double"))
    )


def province_priority(survey: Survey) -> DataFrame:
    """Rank provinces by low birth weight rate, adding the survey-weighted rate and poverty rate."""
    households = survey.records(RECH0, [HOUSEHOLD, "ubigeo", SURVEY_WEIGHT])
    located_households = first_per_key(households, HOUSEHOLD_KEY, ROW).filter(
        "ubigeo IS NOT NULL"
    )
    births = with_household_id(labelled_births(survey))
    joined = join_sides(
        births, [Side(located_households, HOUSEHOLD_KEY, "inner", reduced=True)]
    )
    weight = F.when(F.col(SURVEY_WEIGHT) > 0, F.col(SURVEY_WEIGHT).cast("double"))
    weighted_rate = (F.sum(weight * F.col(LABEL)) / F.sum(weight)).alias(
        "weighted_rate"
    )
    rates = joined.groupBy(to_province_code("ubigeo").alias(PROVINCE)).agg(
        *_low_weight_aggregates(), weighted_rate
    )
    poverty = survey.provinces().groupBy(PROVINCE).agg(F.max(POVERTY).alias(POVERTY))
    rate_sort_key = fraction_sort_key("n_low", "n_births")
    provinces = rates.join(poverty, PROVINCE, "left").withColumn("exact", rate_sort_key)
    return with_position(provinces, [F.desc("exact")]).drop("exact")


def distance_by_province(distances: DataFrame) -> DataFrame:
    """Summarize household distance to the capital by province: mean, exact median, p90 and max."""
    values = distances.select(PROVINCE, F.col(DISTANCE).alias("value"))
    return (
        ranked_frequencies(values, [PROVINCE])
        .groupBy(PROVINCE)
        .agg(
            F.expr("sum(n) AS n_records"),
            F.expr("sum(known) AS n_located"),
            F.expr("try_divide(sum(value * n), sum(known)) AS mean_km"),
            quantile(0.5).alias("median_km"),
            quantile(0.9).alias("p90_km"),
            F.expr("max(value) AS max_km"),
        )
    )


def predicted_risk_by_province(scored: DataFrame) -> DataFrame:
    """Count births per province and risk tier, ranking by high-risk and then medium-risk count.

    ``scored`` must have an ``ubigeo`` column.
    """
    tier_counts = (
        F.count_if(F.col("risk_tier") == tier).alias(f"n_{tier}_risk")
        for tier in RISK_TIERS
    )
    provinces = scored.groupBy(to_province_code("ubigeo").alias(PROVINCE)).agg(
        F.count("*").alias("n_births"),
        *tier_counts,
        F.avg(SCORE).alias("mean_probability"),
    )
    return with_position(
        provinces, [F.desc("n_high_risk"), F.desc("n_medium_risk"), PROVINCE]
    )


def _births_with_weight(master: DataFrame, columns: Sequence[str]) -> DataFrame:
    births = unpack(master, list(dict.fromkeys([*columns, WEIGHT, SEX])))
    return births.filter(F.col(WEIGHT).isNotNull()).withColumn(LABEL, is_low_weight())


def _low_weight_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS n_births"),
        F.expr(f"sum({LABEL}) AS n_low"),
        F.expr(f"sum({LABEL}) / count(*) AS low_rate"),
    ]
