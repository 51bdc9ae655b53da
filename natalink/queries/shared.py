"""Inputs and helpers shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalink.names import YEAR
from natalink.plans.master import survey_master
from natalink.plans.scoring import RiskModel
from natalink.plans.selection import fit_for_scoring
from natalink.runtime.scratch import materialize, scratch_path
from natalink.sources.tables import SurveyTables

# Saved preprocessors and models are fitted on one year and applied to the next.
FITTING_YEAR, SCORING_YEAR = "2023", "2024"


def output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return a path for a query artifact under ``output``, or a temporary path if it is unset."""
    return f"{output.rstrip('/')}/{name}" if output else scratch_path(spark, name)


def materialize_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the master table so that repeated reads do not recompute it."""
    return materialize(survey_master(SurveyTables(spark, data_dir)), "master")


def fit_and_store_model(master_df: DataFrame, output: str | None = None) -> RiskModel:
    """Train a model on the fitting year's master rows, save it and return the reloaded model."""
    path = output_path(master_df.sparkSession, output, "model")
    fit_for_scoring(master_df.filter(F.col(YEAR) == FITTING_YEAR)).save(path)
    return RiskModel.load(master_df.sparkSession, path)


def prepare_scoring_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> tuple[RiskModel, DataFrame]:
    """Train, save and reload the fitting year's model; return it with the scoring year's rows."""
    master_df = materialize_master(spark, data_dir)
    return fit_and_store_model(master_df, output), master_df.filter(
        F.col(YEAR) == SCORING_YEAR
    )
