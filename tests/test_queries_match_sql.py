"""Tests that queries expressible in SQL return the same results as their reference SQL."""

import pytest

from natalink.queries import (
    linkage,
    loading,
    metrics,
    preparation,
    reports,
    sampling,
    streams,
)
from natalink.queries.sql import load_statement
from tests.support import assert_matches_sql, data_dir
from tests.surveys import write_empty_survey

MODULE_QUERIES = [
    query for name, query in vars(loading).items() if name.startswith("module_")
]
SAME_NAME_QUERIES = [
    *MODULE_QUERIES,
    loading.load_survey_years,
    loading.csv_header_check,
    loading.csv_bad_lines,
    linkage.link_births,
    linkage.build_master,
    linkage.linkage_attrition,
    linkage.unlinked_births,
    linkage.birth_parents,
    linkage.link_remaining_modules,
    linkage.calendar_by_woman,
    linkage.decode_dwellings,
    linkage.dedupe_dwellings,
    linkage.capital_distance,
    preparation.impute_dwellings,
    preparation.category_vocabulary,
    preparation.apply_saved_preparation,
    preparation.scale_unit_variance,
    preparation.low_weight_label,
    sampling.class_balance,
    sampling.split_shares,
    metrics.confusion_metrics,
    metrics.pr_curve,
    metrics.roc_area,
    metrics.average_precision,
    metrics.select_threshold,
    metrics.fold_metrics,
    metrics.model_leaderboard,
    metrics.risk_tiers,
    reports.low_weight_by_macroregion,
    reports.low_weight_by_risk_factor,
    reports.province_priority,
    reports.distance_by_province,
]
SQL_NAME_BY_QUERY = {query: query.__name__ for query in SAME_NAME_QUERIES} | {
    linkage.add_survey_year: "build_master",
    linkage.upsert_deliveries: "current_deliveries",
    streams.stream_ingest_deliveries: "validated_deliveries",
    streams.stream_distinct_members: "distinct_members",
    streams.stream_link_deliveries: "paired_deliveries",
    streams.stream_monthly_low_weight: "monthly_low_weight",
    streams.stream_risk_alerts: "risk_alerts",
}


def check(spark, query, survey_dir):
    assert_matches_sql(
        query(spark, survey_dir), load_statement(SQL_NAME_BY_QUERY[query]), survey_dir
    )


@pytest.mark.parametrize(
    "query",
    [
        linkage.build_master,
        metrics.fold_metrics,
    ],
)
def test_matches_sql_on_larger_survey(spark, query):
    check(spark, query, data_dir("sf0.01"))


@pytest.mark.parametrize(
    "query",
    [
        loading.load_survey_years,
        linkage.add_survey_year,
        linkage.upsert_deliveries,
        preparation.apply_saved_preparation,
        sampling.class_balance,
        sampling.split_shares,
        metrics.model_leaderboard,
        reports.province_priority,
        streams.stream_ingest_deliveries,
        streams.stream_monthly_low_weight,
    ],
)
def test_matches_sql_on_empty_survey(spark, tmp_path, query):
    check(spark, query, write_empty_survey(tmp_path))
