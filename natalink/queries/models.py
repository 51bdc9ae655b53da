"""Queries that train, compare and apply the classifiers. Each starts from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalink.functions.outcome import apply_threshold
from natalink.models.explanation import explain, tally_rows
from natalink.models.fitted import score
from natalink.models.validation import MODEL
from natalink.names import BIRTH_ROW, FEATURES, LABEL, YEAR
from natalink.operators.metrics import SCORE
from natalink.plans import evaluation, selection
from natalink.plans.study import IMPORTANCE_TABLE, SCORED_TABLE, Study, StudySettings
from natalink.plans.training import PreparedDataset, prepare_training, prepare_unsplit
from natalink.queries.shared import (
    output_path,
    materialize_master,
    prepare_scoring_inputs,
)
from natalink.runtime.scratch import release_materialized, scratch_path
from natalink.sources.sinks import write_result
from natalink.sources.tables import SurveyTables

# Health card status and age at the development check are only known after birth.
POST_BIRTH_FEATURES = ("tiene_carnet_salud", "edad_meses_eval_desarrollo")
# English display labels for common risk factors.
CHART_LABELS = {
    "altitud_metros": "Altitude of the home",
    "consumio_suplemento_hierro_embarazo": "Iron during pregnancy",
    "controles_prenatales_num": "Antenatal visits",
    "distance_km_capital_province": "Distance to the province capital",
    "intervalo_nacimiento_anterior_meses": "Time since the previous birth",
    "madre_hemoglobina_ajustada": "Mother's haemoglobin",
    "madre_imc": "Mother's body mass index",
    "madre_peso_kg": "Mother's weight",
    "madre_talla_cm": "Mother's height",
    "puntaje_riqueza": "Household wealth",
}


def fit_balanced_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on class-balanced samples and score all prepared births."""
    return _fit_and_score(_prepare_dataset(spark, data_dir), "balanced_forest")


def fit_boosted_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with balanced class weights and score all prepared births."""
    return _fit_and_score(_prepare_dataset(spark, data_dir), "boosted_balanced")


def fit_boosted_sqrt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit shallow boosted trees with a dampened class weight and score all prepared births."""
    return _fit_and_score(_prepare_dataset(spark, data_dir), "boosted_sqrt")


def fit_l1_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced L1 logistic regression and score all prepared births."""
    return _fit_and_score(_prepare_dataset(spark, data_dir), "l1_logistic")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero coefficients of an L1 logistic regression fitted on all births."""
    prepared = prepare_unsplit(materialize_master(spark, data_dir))
    model = selection.fit_model(prepared.table, selection.CANDIDATES["l1_logistic"])
    return evaluation.coefficient_table(spark, model, prepared.features)


def cross_validate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores on the training set for each of the four candidate models."""
    return selection.cross_validate(_prepare_dataset(spark, data_dir))


def early_stopping_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out average precision per boosting round, stopping after 50 without a gain."""
    return selection.trace_early_stopping(_prepare_dataset(spark, data_dir))


def train_and_select(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return validation metrics for the four candidates, and refit and save the best model."""
    return _select_and_store(spark, data_dir, output, resample=False)


def train_and_select_resampled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like :func:`train_and_select`, but oversample and remove Tomek links before each fit."""
    return _select_and_store(spark, data_dir, output, resample=True)


def evaluation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out births with the best model's score and human-readable attributes."""
    master_df = materialize_master(spark, data_dir)
    prepared = prepare_training(master_df)
    best_model = selection.train_and_select(prepared).winner
    scored_df = evaluation.evaluation_table(master_df, prepared, best_model)
    return write_result(scored_df, f"{scratch_path(spark, 'results')}/{SCORED_TABLE}")


def held_out_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the best model on held-out births at the threshold chosen during validation."""
    prepared = _prepare_dataset(spark, data_dir)
    return evaluation.held_out_metrics(
        prepared, selection.train_and_select(prepared).winner
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by their importance in the best model."""
    best_model = selection.train_and_select(_prepare_dataset(spark, data_dir)).winner
    importance_df = evaluation.feature_importance(spark, best_model)
    return write_result(
        importance_df, f"{scratch_path(spark, 'results')}/{IMPORTANCE_TABLE}"
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model's five most important features with their chart labels."""
    return evaluation.top_features(feature_importance(spark, data_dir), CHART_LABELS)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score births in the scoring year with a saved model fitted on the previous year."""
    model, scoring_df = prepare_scoring_inputs(spark, data_dir, output)
    return model.score(scoring_df)


def full_study_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the study end to end and return the number of rows written by each stage."""
    return Study(
        SurveyTables(spark, data_dir), output_path(spark, output, "study")
    ).run()


def study_without_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the study without post-birth features and score the full leakage-free dataset."""
    settings = StudySettings(fit_on_train=True, exclude=POST_BIRTH_FEATURES)
    study = Study(
        SurveyTables(spark, data_dir), output_path(spark, output, "study"), settings
    )
    study.run()
    prepared_df = study.prepared.table
    best_model = study.model
    return prepared_df.select(
        BIRTH_ROW,
        YEAR,
        LABEL,
        "split",
        F.lit(best_model.name).alias(MODEL),
        F.lit(best_model.threshold).alias("threshold"),
        F.lit(len(best_model.features)).alias("n_features"),
        best_model.probability(prepared_df),
    ).withColumn("predicted", apply_threshold(SCORE, best_model.threshold))


def explain_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each score from the shallow boosted trees into per-feature contributions."""
    prepared = _prepare_dataset(spark, data_dir)
    model = selection.fit_model(prepared.train, selection.CANDIDATES["boosted_sqrt"])
    row_counts = tally_rows(model, prepared.train, len(prepared.features))
    explained_df = prepared.table.withColumn(
        "found", explain(spark, model, row_counts, prepared.features)
    )
    return explained_df.select(BIRTH_ROW, YEAR, LABEL, "split", "found.*")


def _prepare_dataset(spark: SparkSession, data_dir: str) -> PreparedDataset:
    master_df = materialize_master(spark, data_dir)
    prepared = prepare_training(master_df)
    release_materialized(master_df)
    return prepared


def _fit_and_score(prepared: PreparedDataset, model_name: str) -> DataFrame:
    model = selection.fit_model(prepared.train, selection.CANDIDATES[model_name])
    probability = score(prepared.table.sparkSession, model, FEATURES)
    return prepared.table.select(
        BIRTH_ROW, YEAR, LABEL, "split", probability.alias(SCORE)
    )


def _select_and_store(
    spark: SparkSession, data_dir: str, output: str | None, resample: bool
) -> DataFrame:
    prepared = _prepare_dataset(spark, data_dir)
    result = selection.train_and_select(prepared, resample=resample)
    result.winner.with_train_rows(prepared.train).save(
        output_path(spark, output, "model")
    )
    return result.comparison
