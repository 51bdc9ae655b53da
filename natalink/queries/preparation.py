"""Preprocessing queries: imputation, encoding, scaling and labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalink.functions.cells import CellType
from natalink.names import ROW, YEAR
from natalink.operators import profile
from natalink.operators.preparation import Preparation
from natalink.plans import births, modules, training
from natalink.queries.shared import FITTING_YEAR, materialize_master
from natalink.runtime.scratch import scratch_path
from natalink.sources.layouts import REC42, RECH0, RECH23, Field
from natalink.sources.survey import read_fields
from natalink.sources.tables import SurveyTables

HOUSEHOLD_TEXT_COLUMNS = ("acepta", "zona", "localidad", "ubigeo")
HOUSEHOLD_NUMERIC_COLUMNS = ("altitud_metros", "area_residencia")


def impute_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in dwelling records with each column's mode or median."""
    dwellings_df = modules.dwelling(SurveyTables(spark, data_dir))
    return Preparation.fit(dwellings_df, RECH23.answers).transform(dwellings_df)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories and their integer codes for the household text columns."""
    return Preparation.fit(
        _read_households(spark, data_dir), HOUSEHOLD_TEXT_COLUMNS
    ).vocabulary


def apply_saved_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on one year, save and reload it, then encode all households."""
    households_df = _read_households(spark, data_dir)
    path = scratch_path(spark, "preparation")
    train_df = households_df.filter(F.col(YEAR) == FITTING_YEAR)
    Preparation.fit(
        train_df, [*HOUSEHOLD_TEXT_COLUMNS, *HOUSEHOLD_NUMERIC_COLUMNS]
    ).save(path)
    return Preparation.load(spark, path).transform(
        households_df, unseen_count="n_unseen"
    )


def scale_unit_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each maternal measurement by its standard deviation."""
    measurements_df = SurveyTables(spark, data_dir).records(REC42, REC42.answers)
    return profile.scale_unit_variance(measurements_df, REC42.answers)


def low_weight_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each birth with a recorded weight as low or normal using sex-specific cutoffs."""
    return births.labelled_births(SurveyTables(spark, data_dir))


def prepare_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode, label and split the master table, excluding post-birth columns."""
    return training.prepare_training(materialize_master(spark, data_dir)).table


def prepare_fitted_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare births with a recorded weight, fitting imputation and encoding on train rows only."""
    return training.prepare_fitted_on_train(materialize_master(spark, data_dir)).table


def _read_households(spark: SparkSession, data_dir: str) -> DataFrame:
    text_fields = (
        Field(name.upper(), name, CellType.TEXT) for name in HOUSEHOLD_TEXT_COLUMNS
    )
    raw_df = SurveyTables(spark, data_dir).table(RECH0.table)
    return read_fields(
        raw_df,
        [*text_fields, *map(RECH0.field, HOUSEHOLD_NUMERIC_COLUMNS)],
        keep=(ROW, YEAR),
    )
