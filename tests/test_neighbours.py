import numpy as np
import pytest
from hypothesis import settings
from natalink.queries import sampling as queries
from natalink.queries.sql import load_statement
from tests.support import assert_same_rows, data_dir, make_examples_df, rows_of, run_sql


def brute_force_neighbours(points, k, ids=None):
    ids = np.arange(len(points)) if ids is None else ids
    rows = []
    for index, point in enumerate(points):
        distances = np.sqrt(np.square(points - point).sum(axis=1))
        nearest = [
            other for other in np.lexsort((ids, distances))[: k + 1] if other != index
        ][:k]
        rows += [
            (ids[index], rank, ids[i], distances[i])
            for rank, i in enumerate(nearest, 1)
        ]
    return rows


def make_edge_case_points(seed, num_points, num_features=4):
    """Generate grid points with many distance ties, about a third duplicates and a few outliers."""
    rng = np.random.default_rng(seed)
    points = np.round(
        rng.normal(size=(num_points, num_features)) * 3.0 ** np.arange(num_features)
    )
    points[rng.random(num_points) < 1 / 3] = points[0]
    points[rng.random(num_points) < 0.02, 0] = 1e15
    return points


def make_unlabelled_df(spark, cohorts):
    return make_examples_df(
        spark, {c: (points, [0] * len(points)) for c, points in cohorts.items()}
    )


def load_survey_points(survey_dir):
    table = run_sql(load_statement("birth_points"), survey_dir)
    return [np.array(column.to_pylist()) for column in table.columns]


def test_minority_neighbours_match_brute_force(spark, odd):
    for survey_dir in (odd, data_dir("sf0.01")):
        ids, labels, points = load_survey_points(survey_dir)
        expected = brute_force_neighbours(points[labels == 1], 5, ids[labels == 1])
        assert_same_rows(queries.minority_neighbours(spark, survey_dir), expected)
    radius_by_id = {row[0]: row[3] for row in expected}
    approx_rows = rows_of(queries.approx_minority_neighbours(spark, survey_dir))
    assert len(approx_rows) == len(expected)
    assert np.mean([row[3] <= radius_by_id[row[0]] for row in approx_rows]) >= 0.9


def test_tomek_links_match_brute_force(spark, odd):
    ids, labels, points = load_survey_points(odd)
    label_by_id = dict(zip(ids, labels))
    nearest = {row[0]: row[2:] for row in brute_force_neighbours(points, 1, ids)}
    expected = [
        (
            row_id,
            label_by_id[row_id],
            neighbour_id,
            distance,
            nearest[neighbour_id][0] == row_id
            and label_by_id[row_id] != label_by_id[neighbour_id],
        )
        for row_id, (neighbour_id, distance) in nearest.items()
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.remove_tomek_links(spark, odd), expected)


def test_smote_samples_interpolate_between_neighbours(spark):
    survey_dir = data_dir("sf0.01")
    ids, labels, points = load_survey_points(survey_dir)
    point_by_id = dict(zip(ids, points))
    nearest = brute_force_neighbours(points[labels == 1], 5, ids[labels == 1])
    rank_by_pair = {(base, neighbour): rank for base, rank, neighbour, _ in nearest}
    synthetic_rows = rows_of(queries.synthetic_oversample(spark, survey_dir))
    assert len(synthetic_rows) == (labels == 0).sum() // 5 - labels.sum()
    for base, neighbour, step, *coordinates, label in synthetic_rows:
        assert 0 <= step < 1 and label == 1
        assert np.allclose(
            coordinates,
            point_by_id[base] + step * (point_by_id[neighbour] - point_by_id[base]),
        )
    assert np.mean([rank_by_pair[row[:2]] for row in synthetic_rows]) == pytest.approx(
        3, abs=0.3
    )
    assert np.mean([row[2] for row in synthetic_rows]) == pytest.approx(0.5, abs=0.06)
