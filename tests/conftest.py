from dataclasses import replace

import pytest

from natalink.operators import joins
from natalink.plans.selection import CANDIDATES
from natalink.queries.shared import materialize_master
from natalink.runtime.session import build_session
from tests.support import data_dir
from tests.surveys import write_csv_tree, write_edge_case_survey


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def setting(spark):
    """Override Spark configuration values for one test."""
    originals = {}

    def set_conf(key, value):
        originals.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in originals.items():
        spark.conf.set(key, value)


@pytest.fixture
def small_keys_are_hot(monkeypatch):
    """Lower the skew thresholds so joins split every key with more than three rows."""
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(joins, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_PART", 3)


@pytest.fixture(scope="session")
def tiny():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_edge_case_survey(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def csv_tree(tmp_path_factory):
    return write_csv_tree(tmp_path_factory.mktemp("published"))


@pytest.fixture(scope="session")
def odd_master(spark, odd):
    return materialize_master(spark, odd)


@pytest.fixture(scope="session")
def short_candidates():
    """Return the four candidate models with fewer trees, for testing the jobs that use them."""
    return {
        "balanced_forest": replace(
            CANDIDATES["balanced_forest"], trees=30, max_depth=4
        ),
        "boosted_balanced": replace(CANDIDATES["boosted_balanced"], rounds=12),
        "boosted_sqrt": replace(CANDIDATES["boosted_sqrt"], rounds=24),
        "l1_logistic": CANDIDATES["l1_logistic"],
    }
