"""Tests that held-out rows are binned and ranked only as much as their metrics require."""

from dataclasses import replace

import numpy as np
import pytest
from natalink.models.blocks import TrainingSet
from natalink.models.validation import fitting_examples, out_of_fold_scores
from natalink.plans.selection import CANDIDATES
from tests.support import frame


def test_boosters_share_binned_held_out_rows(spark, monkeypatch):
    rows = [
        (n, 1 + n % 2, int(n % 3 == 0), [float(n % 3), float(n % 7)])
        for n in range(200)
    ]
    folds_df = frame(
        spark, rows, "row_id long, fold int, bajo_peso int, features array<double>"
    )
    boosters = dict.fromkeys(
        ["one", "other"], replace(CANDIDATES["boosted_sqrt"], rounds=2)
    )
    original_cached_blocks = TrainingSet.cached_blocks
    created_blocks = []

    def cached_blocks_spy(self, edges):
        created_blocks.append(original_cached_blocks(self, edges))
        return created_blocks[-1]

    monkeypatch.setattr(TrainingSet, "cached_blocks", cached_blocks_spy)
    with TrainingSet(fitting_examples(folds_df, [1, 2]), [1, 2], 2) as train_set:
        assert (
            out_of_fold_scores(
                boosters, train_set, folds_df, ["row_id"], seed=1
            ).count()
            == 400
        )
    assert [blocks.is_cached for blocks in created_blocks] == [False, False]
