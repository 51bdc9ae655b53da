"""Deduplicating a stored table compares only the candidate duplicate rows."""

import math

import pytest
from pyspark.sql import functions as F

from natalink.names import BIRTH_ROW, IDS, SEX, WEIGHT, YEAR
from natalink.operators import dedupe
from natalink.operators.dedupe import dedupe_ignoring, dedupe_stored
from natalink.plans import training
from natalink.plans.attrition import trace_births
from natalink.sources.tables import SurveyTables
from tests.support import frame


@pytest.fixture
def compared(monkeypatch):
    """Record how many rows each ``dedupe_stored`` call compares in full."""
    row_counts = []

    def dedupe_spy(df, *args):
        row_counts.append(df.count())
        return dedupe_ignoring(df, *args)

    monkeypatch.setattr(dedupe, "dedupe_ignoring", dedupe_spy)
    return row_counts


@pytest.mark.parametrize("words, dropped", [(1 << 19, []), (1, ["n_copies"])])
def test_dedupe_stored_matches_full_comparison(spark, monkeypatch, words, dropped):
    monkeypatch.setattr(dedupe, "BITMAP_WORDS", words)
    arrays = [None, [], [None, 1.0], [1.0, None], [0.0], [-0.0], [math.nan]]
    answers = [(a, b) for a in (None, "x") for b in arrays] + [
        (str(n), [2.0]) for n in range(99)
    ]
    rows = [(n, a, b, 1.0 + n % 3) for n, (a, b) in enumerate(answers + answers[::3])]
    df = frame(spark, rows, "id long, a string, b array<double>, n_copies double").drop(
        *dropped
    )
    actual = dedupe_stored(df, ["id"], ["id"])
    expected = dedupe_ignoring(df, ["id"], ["id"])
    assert actual.dtypes == expected.dtypes
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))


def test_unique_rows_are_not_compared(spark, compared):
    df = spark.range(1000).selectExpr("id", "id % 990 AS answer")
    assert dedupe_stored(df, ["id"], ["id"]).count() == 990
    assert compared == [20]


def test_trace_births_compares_only_candidate_duplicates_across_years(
    spark, odd, compared
):
    trace_births(SurveyTables(spark, odd))
    assert len(compared) == 1


def make_births_with_duplicates(spark):
    """Build 100 births at one location, where the last five duplicate the first five."""
    context_exprs = [
        f"1D AS {name}" for name in training.CONTEXT_COLUMNS if name != WEIGHT
    ]
    id_exprs = [f"id AS {name}" for name in (BIRTH_ROW, *IDS)]
    answers = (
        f"'2023' AS {YEAR}",
        f"2000 + 10 * (id % 95) AS {WEIGHT}",
        f"1 AS {SEX}",
        "3 AS rooms",
    )
    return spark.range(100).selectExpr(*id_exprs, *context_exprs, *answers)


def test_prepare_unsplit_compares_only_births_with_same_location_and_weight(
    spark, compared
):
    df = training.prepare_unsplit(make_births_with_duplicates(spark)).table
    assert sorted(row[BIRTH_ROW] for row in df.collect()) == list(range(95))
    assert compared == [10]


def test_births_identical_after_imputation_are_deduplicated(spark):
    weight = F.expr(f"IF({BIRTH_ROW} = 0, NULL, 3000)")
    df = training.prepare_unsplit(
        make_births_with_duplicates(spark).withColumn(WEIGHT, weight)
    ).table
    assert [row[BIRTH_ROW] for row in df.collect()] == [0]


def test_fitted_on_train_compares_only_births_with_same_location_and_weight(
    spark, compared
):
    df = training.prepare_fitted_on_train(make_births_with_duplicates(spark)).table
    assert sorted(row[BIRTH_ROW] for row in df.collect()) == list(range(95))
    assert compared == [10]
