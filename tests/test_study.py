from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from natalink.models.fitted import score
from natalink.operators import metrics
from natalink.operators.packing import packed_columns, unpack
from natalink.plans import evaluation, reports, selection, training
from natalink.plans.study import Study, StudySettings
from natalink.queries import models
from natalink.sources.tables import SurveyTables
from natalink.streaming.endpoints import (
    AppendedTable,
    read_parquet_stream,
    process_available_data,
)
from tests.support import assert_same_rows, data_dir, rows_of


@pytest.fixture(scope="module")
def prepared(odd_master):
    return training.prepare_training(odd_master)


@pytest.fixture(scope="module")
def selected(prepared, short_candidates):
    return selection.train_and_select(prepared, short_candidates)


@pytest.fixture(scope="module")
def last_years_model(odd_master, short_candidates):
    return selection.fit_for_scoring(
        odd_master.filter("anio = '2023'"), candidates=short_candidates
    )


def test_model_comparison_uses_out_of_fold_scores(prepared, short_candidates, selected):
    scores = selection.cross_validate(prepared, short_candidates).checkpoint()
    train_rows = rows_of(prepared.train.select("birth_row", "bajo_peso"))
    expected = [(name, *row) for name in short_candidates for row in train_rows]
    assert_same_rows(scores.select("modelo", "birth_row", "bajo_peso"), expected)

    metric_cols = [*metrics.METRICS, "threshold"]
    by_fold = metrics.binary_metrics(scores, ["modelo", "fold"], label="bajo_peso")
    assert_same_rows(
        selected.comparison.drop("is_best"), by_fold.groupBy("modelo").avg(*metric_cols)
    )
    best = max(selected.comparison.collect(), key=lambda row: row.auc_pr)
    assert (selected.winner.name, selected.winner.threshold, True) == (
        best.modelo,
        *best[-2:],
    )


def test_model_selection_ignores_test_rows(prepared, short_candidates, selected):
    train_only = training.PreparedDataset(prepared.train, prepared.preparation)
    rerun = selection.train_and_select(train_only, short_candidates)
    assert_same_rows(rerun.comparison, selected.comparison)
    assert rerun.winner.model.importances() == pytest.approx(
        selected.winner.model.importances()
    )


def test_resampling_affects_only_training_folds(prepared, short_candidates):
    candidates = {"l1_logistic": short_candidates["l1_logistic"]}
    row = selection.train_and_select(
        prepared, candidates, resample=True
    ).comparison.first()
    with_folds = training.assign_folds(prepared.train)
    folds, labels = np.array(rows_of(with_folds.select("fold", "bajo_peso"))).T
    class_counts = [np.bincount(labels[folds != fold]) for fold in range(1, 6)]
    assert row.n_added == sum(
        negatives // 5 - positives for negatives, positives in class_counts
    )
    assert (
        row.n_validated == len(labels) and row.n_removed > 0 and row.n_removed % 2 == 0
    )


def test_one_best_round_per_model_and_fold(prepared, short_candidates):
    trace = selection.trace_early_stopping(prepared, short_candidates)
    summary = trace.groupBy("modelo", "fold").agg(
        F.count("*"), F.max("round_no"), F.count_if("is_best")
    )
    max_rounds = {"boosted_balanced": 12, "boosted_sqrt": 24}
    expected = [
        (name, fold, n, n, 1) for name, n in max_rounds.items() for fold in range(1, 6)
    ]
    assert_same_rows(summary, expected)


@pytest.mark.parametrize(
    "prepare", [training.prepare_training, training.prepare_fitted_on_train]
)
def test_evaluation_table_joins_each_test_row_to_master_once(
    spark, odd_master, selected, prepare
):
    prepared = prepare(odd_master)
    df = evaluation.evaluation_table(odd_master, prepared, selected.winner).checkpoint()
    probability = score(spark, selected.winner.model, "features")
    expected = prepared.test.select("birth_row", "bajo_peso", probability)
    assert_same_rows(df.select("birth_row", "real", "probability"), expected)
    unpacked = unpack(df).drop("real", "probability")
    assert set(rows_of(unpacked)) <= set(rows_of(unpack(odd_master, unpacked.columns)))
    assert len(packed_columns(df)["other_values"]) == 63


def test_held_out_metrics_use_cross_validated_threshold(prepared, selected):
    row = evaluation.held_out_metrics(prepared, selected.winner).first()
    labels, features = map(
        np.array, zip(*rows_of(prepared.test.select("bajo_peso", "features")))
    )
    predicted_positive = (
        selected.winner.model.probability(features) >= selected.winner.threshold
    )
    assert (row.n_test, row.tp + row.fn) == (len(labels), labels.sum())
    assert (row.tp, row.tp + row.fp) == (
        labels[predicted_positive].sum(),
        predicted_positive.sum(),
    )


def test_features_are_ranked_and_top_features_labelled(spark, selected):
    ranking = evaluation.feature_importance(spark, selected.winner)
    rows = sorted(ranking.collect(), key=lambda row: (-row.importance, row.feature))
    assert [row.position for row in rows] == list(range(1, 75))
    top = evaluation.top_features(
        ranking, {rows[1].feature: "Second", rows[5].feature: "Sixth"}
    )
    assert [row.label for row in top.collect()] == [None, "Second", None, None, None]


def test_single_class_fit_has_null_coefficients(spark, prepared):
    negatives = prepared.table.filter("bajo_peso = 0")
    model = selection.fit_model(negatives, selection.CANDIDATES["l1_logistic"])
    coefficients = evaluation.coefficient_table(spark, model, prepared.features)
    actual = coefficients.selectExpr("scale > 0", "coefficient", "objective")
    assert_same_rows(actual, [(True, None, None)] * 75)


def test_survey_coefficients_satisfy_l1_optimality_conditions(spark, prepared):
    model = selection.fit_model(prepared.table, selection.CANDIDATES["l1_logistic"])
    *terms, intercept = evaluation.coefficient_table(
        spark, model, prepared.features
    ).collect()
    labels, features = map(
        np.array, zip(*prepared.table.select("bajo_peso", "features").collect())
    )
    scaled = features / [row.scale for row in terms]
    coefs = np.array([row.coefficient for row in terms])
    probability = 1 / (1 + np.exp(-scaled @ coefs - intercept.coefficient))
    residual = (
        0.05
        / np.where(labels, labels.mean(), 1 - labels.mean())
        * (probability - labels)
    )
    gradient = residual @ (scaled - scaled.mean(axis=0))
    assert [row.feature for row in terms] == prepared.features and 0 < (
        coefs != 0
    ).sum() < 74
    assert gradient[coefs != 0] == pytest.approx(-np.sign(coefs[coefs != 0]), abs=1e-4)
    assert np.abs(gradient).max() < 1 + 1e-4 and residual.sum() == pytest.approx(
        0, abs=1e-4
    )


def test_study_excludes_configured_features(spark, tmp_path, tiny, short_candidates):
    excluded = [
        "tiene_carnet_salud",
        "unknown",
        "tiene_carnet_salud",
        "macroregion_inei",
    ]
    settings = StudySettings(fit_on_train=True, exclude=excluded)
    candidates = {"boosted_balanced": short_candidates["boosted_balanced"]}
    study = Study(SurveyTables(spark, tiny), tmp_path, settings, candidates)
    counts = dict(study.run().collect())
    assert (
        counts["importancia_variables"] == 72
        and counts["datos_con_probabilidad"] == counts["test"]
    )
    assert set(study.prepared.features) - set(study.model.features) == set(excluded) - {
        "unknown"
    }

    without_excluded = unpack(study.master).drop(*excluded)
    scores = study.model.score(study.master, ["birth_row"]).select(
        "birth_row", "probability"
    )
    explained = study.model.explain(without_excluded, ["birth_row"])
    logit_sql = "aggregate(contributions, base_value, (sum, part) -> sum + part)"
    assert_same_rows(
        explained.selectExpr("birth_row", f"1 / (1 + exp(-{logit_sql}))"), scores
    )
    held_out = study.prepared.test.select(
        "birth_row", study.model.probability(study.prepared.test)
    )
    assert set(rows_of(held_out)) <= set(rows_of(scores))

    label_settings = replace(
        settings, labels={name: name.upper() for name in study.model.features}
    )
    top = (
        Study(study.survey, tmp_path, label_settings, candidates)
        .top_features()
        .collect()
    )
    assert len(top) == 5 and all(row.label == row.feature.upper() for row in top)


def test_stream_scoring_matches_batch_scoring(
    spark, tmp_path, odd_master, last_years_model
):
    input_dir = str(tmp_path / "inbox")
    for year in ("2024", "2023"):
        odd_master.filter(F.col("anio") == year).write.mode("append").parquet(input_dir)
        stream = last_years_model.score(
            read_parquet_stream(spark, input_dir, odd_master.schema)
        )
        stored = process_available_data(AppendedTable(stream, str(tmp_path / "scored")))
    assert_same_rows(
        stored, last_years_model.score(odd_master.filter("anio IN ('2023', '2024')"))
    )


def test_provinces_are_ranked_by_predicted_risk(odd_master, last_years_model):
    scored = last_years_model.score(odd_master, ["ubigeo"])
    rows = reports.predicted_risk_by_province(scored).collect()
    rows.sort(key=lambda row: (-row.n_high_risk, -row.n_medium_risk, row.ubigeo_prov))
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    total_births = sum(
        row.n_low_risk + row.n_medium_risk + row.n_high_risk for row in rows
    )
    assert total_births == odd_master.count()


@pytest.mark.parametrize("query", [models.fit_boosted_sqrt, models.fit_balanced_forest])
def test_full_size_models_reach_expected_auc(spark, query):
    scores = query(spark, data_dir("sf0.01")).filter("split = 'test'").checkpoint()
    assert (
        0.58
        < metrics.auc_metrics(scores, ["split"], "bajo_peso").first().auc_roc
        < 0.92
    )
