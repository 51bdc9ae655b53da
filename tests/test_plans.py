"""Tests that physical query plans scale to large inputs."""

import re

import pytest

from natalink.queries import linkage, loading, metrics, preparation, reports, sampling


@pytest.fixture
def plan_of(spark, tiny, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(query):
        query(spark, tiny).explain()
        return capsys.readouterr().out

    return explain


def scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_scans_prune_unused_columns(plan_of):
    assert scanned_columns(plan_of(preparation.low_weight_label)) == [
        {"row_no", "anio", "caseid", "midx", "m19"},
        {"row_no", "anio", "caseid", "bidx", "b4"},
    ]


@pytest.mark.parametrize("query", [loading.module_autonomy, loading.module_programs])
def test_single_file_load_avoids_shuffle_and_pushes_down_filter(plan_of, query):
    plan = plan_of(query)
    assert "Exchange" not in plan and "EqualTo(source_file," in plan


def test_build_master_broadcasts_only_province_lookup(plan_of):
    plan = plan_of(linkage.build_master)
    assert plan.count("BroadcastExchange") == 1
    assert not re.search("Cartesian|NestedLoop|Python|Window|SinglePartition", plan)
    assert "sh11a" not in set().union(*scanned_columns(plan))


def test_deduplication_and_join_share_one_shuffle_per_file(plan_of):
    assert plan_of(linkage.build_master).count("Exchange hashpartitioning") <= 32


@pytest.mark.parametrize(
    "query",
    [
        metrics.fold_metrics,
        sampling.stratified_folds,
        reports.distance_by_province,
        reports.province_priority,
    ],
)
def test_windows_are_partitioned_by_slice(plan_of, query):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(query)
    )
    assert windows and all("_slice" in window for window in windows)
