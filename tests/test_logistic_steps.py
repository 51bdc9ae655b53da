import numpy as np
import pytest

from natalink.models.logistic import _minimize_quadratic


@pytest.mark.parametrize(
    "best, pull", [([0.5, 1, 2], [0, 1, 1]), ([0.5, 0, 3], [0, 0.9, 1])]
)
def test_converges_in_one_step_with_nearly_collinear_features(best, pull):
    hessian = 1e5 * np.array([[1, 0, 0], [0, 1, 0.99999], [0, 0.99999, 1]])
    gradient = -hessian @ best - pull
    assert _minimize_quadratic(np.zeros(3), gradient, hessian) == pytest.approx(
        best, abs=1e-8
    )


def test_duplicate_features_share_total_weight():
    hessian = 1e5 * np.array([[1, 0, 0], [0, 1, 1], [0, 1, 1]])
    weights = _minimize_quadratic(
        np.zeros(3), -hessian @ [0, 3, 0] - [0, 1, 1], hessian
    )
    assert weights[1:].sum() == pytest.approx(3) and weights.min() >= 0
