from dataclasses import replace
from operator import itemgetter

import numpy as np
import pytest

from natalink.models import blocks, boosting
from natalink.models.blocks import Block, ClassSizes, TrainingSet, to_bins
from natalink.models.boosting import BoostedTrees, Boosting, histogram, sampled_rows
from natalink.models.fitted import model_from_bytes, model_to_bytes, score, sigmoid
from natalink.models.forest import BalancedForest, sample_balanced_rows
from natalink.models.logistic import SparseLogistic
from natalink.models.trees import SplitRule
from natalink.plans.selection import CANDIDATES
from tests.support import make_examples_df

BOOSTER = BoostedTrees(
    rounds=30,
    learning_rate=0.1,
    max_depth=4,
    max_leaves=7,
    balance=0.5,
    feature_share=0.7,
    rule=SplitRule(l1=0.5, l2=10.0, min_rows=20),
)
FOREST = BalancedForest(trees=30, max_depth=5, min_leaf_rows=5)
LEARNERS = {
    "booster": replace(BOOSTER, row_share=0.6),
    "forest": FOREST,
    "logistic": SparseLogistic(),
}
WIDTH, CONSTANT = 9, 4


def make_classification_data(seed, num_rows=3000):
    """Generate data where features 0 and 1 are informative, 2 and 3 are nearly collinear,
    and 4 is constant."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(num_rows, WIDTH))
    features[:, 1] = rng.choice([1, 2, 8], num_rows)
    risk = sigmoid(1.5 * features[:, 0] + 1.5 * (features[:, 1] == 8) - 3.5)
    labels = rng.random(num_rows) < risk
    features[:, 2] = 1000 * features[:, 3] + 50 * features[:, 2] + 1e6
    features[:, CONSTANT] = 0.1
    return features, labels


def make_training_set(spark, cohorts):
    return TrainingSet(make_examples_df(spark, cohorts), list(cohorts), WIDTH)


def fit(spark, learner, features, labels):
    with make_training_set(spark, {0: (features, labels)}) as data:
        return learner.fit(data, seed=1)[0]


def roc_auc(labels, scores):
    return (scores[labels, None] > scores[~labels]).mean()


def average_precision(labels, scores):
    return np.mean([labels[scores >= threshold].mean() for threshold in scores[labels]])


@pytest.mark.parametrize("name", LEARNERS)
def test_each_model_learns_only_from_its_cohort(spark, name):
    (features, labels), (test_features, test_labels) = make_classification_data(
        0
    ), make_classification_data(1)
    cohorts = {
        1: (features, labels),
        2: (features, ~labels),
        3: (features, np.roll(labels, 1)),
        4: (features[:50], [0] * 50),
        5: (features[:1], [1]),
        6: ([], []),
    }
    with make_training_set(spark, cohorts) as data:
        models = LEARNERS[name].fit(data, seed=1)
    scores = {
        cohort: model.probability(test_features) for cohort, model in models.items()
    }
    assert (
        roc_auc(test_labels, scores[1]) > 0.8 and roc_auc(~test_labels, scores[2]) > 0.8
    )
    assert roc_auc(np.roll(test_labels, 1), scores[3]) == pytest.approx(0.5, abs=0.06)
    assert scores[4].max() < 0.5 < scores[5].min()
    assert all(((probs >= 0) & (probs <= 1)).all() for probs in scores.values())
    importances = models[1].importances()
    assert list(np.argsort(-importances)[:2]) == [0, 1] and importances[CONSTANT] == 0


@pytest.mark.parametrize("name", LEARNERS)
def test_scores_are_reproducible_after_repartitioning_and_serialization(spark, name):
    features, labels = make_classification_data(0)
    expected = fit(spark, LEARNERS[name], features, labels).probability(features)
    examples_df = make_examples_df(spark, {0: (features, labels)}).repartition(5)
    with TrainingSet(examples_df, [0], WIDTH) as data:
        restored_model = model_from_bytes(
            model_to_bytes(LEARNERS[name].fit(data, seed=1)[0])
        )
    scored_rows = examples_df.select(
        "row_id", score(spark, restored_model, "features")
    ).collect()
    assert [prob for _, prob in sorted(scored_rows)] == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("name", LEARNERS)
def test_model_fitted_on_empty_data_returns_valid_scores(spark, name):
    scores = fit(spark, LEARNERS[name], [], []).probability(np.zeros((1, WIDTH)))
    assert 0 <= scores[0] <= 0.5


def test_histograms_match_brute_force_sums():
    rng = np.random.default_rng(0)
    num_rows = 40_000
    num_bins = np.array([1, 64, 3])
    bins = rng.integers(num_bins[:, None], size=(3, num_rows)).astype(np.uint8)
    weights = rng.normal(size=num_rows) + 1j * rng.random(num_rows)
    leaf_ids = rng.integers(5, size=num_rows)
    masks = [
        (leaf_ids == leaf_id) & (bins[feature] == bin_index)
        for feature, bin_count in enumerate(num_bins)
        for leaf_id in range(5)
        for bin_index in range(bin_count)
    ]
    assert histogram(bins, num_bins, leaf_ids, 5, None).tolist() == [
        mask.sum() for mask in masks
    ]
    expected = [weights[mask].sum() for mask in masks]
    assert histogram(bins, num_bins, leaf_ids, 5, weights) == pytest.approx(expected)


def test_bin_edges_separate_rare_values_in_large_input(spark):
    rare_flag_expr = "double(id % 50000 = 7)"
    capped_expr = "least(id, 300)"
    features = f"CAST(array({rare_flag_expr}, {capped_expr}, id % 1000) AS array<double>) AS features"
    ids_df = spark.range(2_000_000)
    examples_df = ids_df.selectExpr(
        "0 AS cohort", "id AS row_id", "0 AS bajo_peso", features
    )
    edges = TrainingSet(examples_df, [0], 3, max_bins=4)._fit_edges()[0]
    assert edges.tolist() == [
        [0.5, np.inf, np.inf],
        [299.5, np.inf, np.inf],
        [249.5, 499.5, 749.5],
    ]


def derivatives(learner, labels, log_odds):
    weights = np.where(labels, ((~labels).sum() / labels.sum()) ** learner.balance, 1)
    probs = sigmoid(log_odds)
    return weights * (probs - labels), weights * probs * (1 - probs)


def newton_step(learner, gradient, hessian):
    soft_thresholded = np.sign(gradient) * np.maximum(
        np.abs(gradient) - learner.rule.l1, 0
    )
    return -learner.learning_rate * soft_thresholded / (hessian + learner.rule.l2)


def reference_booster_log_odds(learner, bins, labels, prior):
    """Return log-odds from a reference booster that grows trees sequentially and leaf-wise."""

    def leaf_score(rows):
        soft_thresholded = max(abs(gradient[rows].sum()) - learner.rule.l1, 0)
        return soft_thresholded**2 / (hessian[rows].sum() + learner.rule.l2)

    def find_best_split(rows, depth):
        masks = (
            column[rows] <= edge for column in bins for edge in np.unique(column[rows])
        )
        splits = (
            (rows[left], rows[~left]) for left in masks if depth < learner.max_depth
        )
        valid_splits = (
            split for split in splits if min(map(len, split)) >= learner.rule.min_rows
        )
        gains = (
            (sum(map(leaf_score, split)) - leaf_score(rows), split)
            for split in valid_splits
        )
        return *max(gains, key=itemgetter(0), default=(0, ())), rows, depth

    log_odds = np.full(len(labels), prior)
    for _ in range(learner.rounds):
        gradient, hessian = derivatives(learner, labels, log_odds)
        leaves = [find_best_split(np.arange(len(labels)), 0)]
        while len(leaves) < learner.max_leaves and leaves[-1][0] > 0:
            _, children, _, depth = leaves.pop()
            leaves += [find_best_split(rows, depth + 1) for rows in children]
            leaves.sort(key=itemgetter(0))
        for _, _, rows, _ in leaves:
            log_odds[rows] += newton_step(
                learner, gradient[rows].sum(), hessian[rows].sum()
            )
    return log_odds


def test_boosting_matches_reference_and_has_similar_loss_when_pipelined(spark):
    (features, labels), learner = make_classification_data(0, 1500), replace(
        BOOSTER, rounds=12, feature_share=1.0
    )
    with make_training_set(spark, {0: (features, labels)}) as data:
        sequential, pipelined = (
            replace(learner, pipelined=enabled).fit(data, 1)[0]
            for enabled in (False, True)
        )
    bins = to_bins(features, sequential.edges)
    expected = sigmoid(
        reference_booster_log_odds(learner, bins, labels, sequential.offset)
    )
    assert sequential.probability(features) == pytest.approx(expected, abs=1e-8)

    def log_loss(probs):
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    assert log_loss(pipelined.probability(features)) == pytest.approx(
        log_loss(expected), rel=0.01
    )


@pytest.mark.parametrize("name", ["boosted_balanced", "boosted_sqrt"])
def test_each_tree_takes_newton_step_and_respects_leaf_limits(spark, name):
    (features, labels), learner = make_classification_data(0), replace(
        CANDIDATES[name], rounds=30
    )
    model = fit(spark, learner, features, labels)
    bins = to_bins(features, model.edges)
    log_odds = np.full(len(labels), model.offset)
    assert model.trees.size == learner.rounds
    for tree, values in enumerate(model.trees.value):
        rows = sampled_rows(
            np.arange(len(labels), dtype=np.uint64), learner.row_share, 1, tree
        )
        assert len(rows) / len(labels) == pytest.approx(learner.row_share, abs=0.04)
        leaf_ids, grad_hess = model.trees.leaves(bins, tree), derivatives(
            learner, labels, log_odds
        )
        leaf_sums = (
            np.bincount(leaf_ids[rows], deriv[rows], len(values)) for deriv in grad_hess
        )
        assert values == pytest.approx(newton_step(learner, *leaf_sums), abs=1e-8)
        sizes = np.unique(leaf_ids, return_counts=True)[1]
        assert (
            1 < len(sizes) <= learner.max_leaves
            and sizes.min() >= learner.rule.min_rows
        )
        log_odds += values[leaf_ids]


@pytest.mark.parametrize("name", ["booster", "forest"])
def test_fit_is_independent_of_other_cohorts(spark, monkeypatch, name):
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 200)
    features, labels = make_classification_data(0, 1000)
    with make_training_set(
        spark, {3: make_classification_data(1, 4000), 0: (features, labels)}
    ) as data:
        actual = LEARNERS[name].fit(data, seed=1)[0].probability(features)
        assert data.binned()[1].glom().map(len).collect() == [7, 7, 6, 5]
    assert (
        actual == fit(spark, LEARNERS[name], features, labels).probability(features)
    ).all()


def test_boosting_recovers_from_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 400)
    features, labels = make_classification_data(0)
    learner = replace(LEARNERS["booster"], rounds=16)
    expected = fit(spark, learner, features, labels).probability(features)
    monkeypatch.setattr(boosting, "TREES_PER_RENEWAL", 2)
    monkeypatch.setattr(boosting, "RENEWALS_PER_CHECKPOINT", 3)
    monkeypatch.setattr(boosting, "SUMS_PER_REDUCER", 3)
    monkeypatch.setattr(boosting, "MAX_COLLECTED_SUMS", 2)
    with make_training_set(spark, {0: (features, labels)}) as data, Boosting(
        learner, data, 1
    ) as trainer:
        for num_trees in (4, 10):
            trainer.advance(num_trees, [0])
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
        assert (trainer.advance(16, [0])[0].probability(features) == expected).all()


def test_balanced_samples_are_exact_across_blocks():
    labels = [
        np.random.default_rng(size).random(size) < 0.15 for size in (200, 31, 1, 90)
    ]
    class_sizes = ClassSizes(*np.bincount(np.concatenate(labels)).tolist())
    counts_by_block, negative_offset = [], 0
    for block_index, block_labels in enumerate(labels):
        samples = sample_balanced_rows(
            Block(0, block_index, None, block_labels, None, (negative_offset, 0)),
            class_sizes,
            2000,
            [1],
        )
        counts_by_block.append(
            [np.bincount(rows, minlength=len(block_labels)) for rows in samples]
        )
        negative_offset += int((~block_labels).sum())
    sample_counts = np.hstack(counts_by_block)
    is_minority = np.concatenate(labels)
    assert sample_counts.max() == 1 and sample_counts[:, is_minority].all()
    assert (sample_counts[:, ~is_minority].sum(axis=1) == class_sizes.positives).all()
    sampling_rate = class_sizes.positives / class_sizes.negatives
    assert sample_counts[:, ~is_minority].mean(axis=0) == pytest.approx(
        sampling_rate, abs=0.04
    )


def test_forest_leaves_store_positive_rate_and_root_splits_minimize_gini(spark):
    features, _ = make_classification_data(0, 2400)
    labels = np.argsort(np.argsort(features[:, 0] + features[:, 5])) >= 1200
    model = fit(spark, FOREST, features, labels)
    bins = to_bins(features, model.edges)

    def impurity(left_mask):
        children = [labels[left_mask], labels[~left_mask]]
        if min(map(len, children)) < 5:
            return np.inf
        return sum(len(child) * child.var() for child in children)

    for tree in range(FOREST.trees):
        leaves, inverse, leaf_sizes = np.unique(
            model.trees.leaves(bins, tree), False, True, True
        )
        assert leaf_sizes.min() >= 5
        positive_rates = np.bincount(inverse, labels) / leaf_sizes
        assert model.trees.value[tree, leaves] * FOREST.trees == pytest.approx(
            positive_rates
        )
        root_bins = bins[model.trees.feature[tree, 1]]
        min_impurity = min(
            impurity(root_bins <= edge) for edge in range(blocks.MAX_BINS)
        )
        assert impurity(root_bins <= model.trees.cut[tree, 1]) == pytest.approx(
            min_impurity
        )


def test_logistic_fit_satisfies_optimality_conditions(spark):
    features, labels = make_classification_data(0)
    model = fit(spark, SparseLogistic(c=0.1), features, labels)
    stddevs = np.delete(features.std(axis=0), CONSTANT)
    assert np.delete(model.scale, CONSTANT) == pytest.approx(stddevs)
    probs = model.probability(features)
    weights = 0.05 / np.where(labels, labels.mean(), 1 - labels.mean())
    residual = weights * (probs - labels)
    gradient = residual @ ((features - features.mean(axis=0)) / model.scale)
    is_nonzero = model.coefficients != 0
    assert residual.sum() == pytest.approx(0, abs=1e-5)
    assert gradient[is_nonzero] == pytest.approx(
        -np.sign(model.coefficients[is_nonzero]), abs=1e-5
    )
    assert not is_nonzero.all() and (np.abs(gradient[~is_nonzero]) <= 1).all()
    loss = -weights @ np.log(np.where(labels, probs, 1 - probs))
    assert model.objective == pytest.approx(loss + np.abs(model.coefficients).sum())
