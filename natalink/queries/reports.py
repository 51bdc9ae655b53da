"""Reports on low birth weight, distance and predicted risk, by location and risk factor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from natalink.plans import households, reports
from natalink.plans.master import survey_master
from natalink.queries.shared import prepare_scoring_inputs
from natalink.sources.tables import SurveyTables


def low_weight_by_macroregion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the low-weight rate and mean distance to the capital by macro-region and year."""
    return reports.low_weight_by_macroregion(
        survey_master(SurveyTables(spark, data_dir))
    )


def low_weight_by_risk_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the low-weight rate at each level of five leading risk factors."""
    return reports.low_weight_by_risk_factor(
        survey_master(SurveyTables(spark, data_dir))
    )


def province_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by low-weight rate and include their poverty figures."""
    return reports.province_priority(SurveyTables(spark, data_dir))


def distance_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate household distances to the provincial capital by province."""
    return reports.distance_by_province(
        households.household_capital_distances(SurveyTables(spark, data_dir))
    )


def predicted_risk_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count births in the scoring year by province and predicted risk tier."""
    model, scoring_df = prepare_scoring_inputs(spark, data_dir)
    return reports.predicted_risk_by_province(model.score(scoring_df, keep=["ubigeo"]))
