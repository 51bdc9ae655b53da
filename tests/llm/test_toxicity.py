"""Tests for the toxicity classifier chain. The abusive words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from natalink.llm import queries, toxicity
from natalink.llm.linear import SparseMatrix, fit_logistic, sigmoid
from natalink.llm.toxicity import (
    ChainSettings,
    fit_chain,
    load_chain,
    save_chain,
    score_toxicity,
)
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, data_dir, frame

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
INSULTS = ["blorp", "snarfle", "gribbet"]
THREATS = ["zorch", "kerplax"]


def make_comments(count):
    """Yield (document, labels) pairs. ``toxic`` is null if the text has any of ``INSULTS[1:]``."""
    rng = random.Random(0)
    filler = words("filler", 300)
    for doc_id in range(count):
        insult = rng.choice(INSULTS + [""] * 6)
        threat = rng.choice(THREATS + [""] * 8)
        text = " ".join(
            [*rng.choices(filler, k=rng.choice([5, 40, 400])), insult, threat]
        )
        toxic = None if insult in INSULTS[1:] else int(bool(insult or threat))
        yield (doc_id, text), (doc_id, int(bool(insult)), int(bool(threat)), toxic)


@pytest.fixture(scope="module")
def corpus(spark):
    docs, labels = map(list, zip(*make_comments(600)))
    docs += [(None, "no id"), (900, None), docs[0]]
    labels += [
        (None, 1, 1, 1),
        (900, 0, 0, 0),
        (901, 1, 1, 1),
        labels[1],
        (2, None, None, None),
    ]
    conflicting_cols = "id labels fold words insult"
    return with_conflicting_columns(
        make_documents_df(spark, docs), conflicting_cols
    ), frame(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory, corpus):
    path = str(tmp_path_factory.mktemp("toxicity") / "chain.npz")
    save_chain(spark, fit_chain(*corpus, CATEGORIES), path)
    return load_chain(spark, path)


def test_fit_logistic_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    dense = np.column_stack([rng.random((500, 20)) < 0.1, np.ones(500)])
    targets = rng.random(500) < sigmoid(6 * dense[:, 0] - 2)
    train_mask = np.arange(500) % 5 > 0
    matrix = SparseMatrix(*dense.nonzero(), dense[dense > 0], dense.shape)
    weights = fit_logistic(matrix, targets, train_mask, 0.1)
    gradient = (sigmoid(dense @ weights) - targets)[train_mask] @ dense[
        train_mask
    ] + 0.1 * weights
    assert np.abs(gradient).max() < 0.01


def test_scores_unseen_and_edge_case_texts(spark, chain):
    long_text = random_text("long", 100_000)
    cases = [
        ("You BLORP!", True, False, True),
        ("i will zorch,you", False, True, True),
        (f"{long_text} kerplax", False, True, True),
        (long_text, False, False, False),
        ("blorpish", True, False, True),
        ("bland", False, False, False),
        ("", False, False, False),
        (None, False, False, False),
        (None, False, False, False),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, case[0]) for case in cases]), "is_toxic added"
    )
    scored_df = score_toxicity(docs_df, chain)
    assert_same_rows(
        scored_df.select("text", "is_insult", "is_threat", "is_toxic"), cases
    )
    assert score_toxicity(make_documents_df(spark, []), chain).collect() == []


def test_later_category_uses_earlier_predictions(spark, chain):
    scored_df = score_toxicity(
        make_documents_df(spark, [(1, "gribbet"), (2, "harmless")]), chain
    )
    scores = dict(scored_df.select("doc_id", "toxic_score").collect())
    assert not np.isin(
        toxicity._hash_words(pa.array(["gribbet"])).flatten(), chain[2].words
    ).any()
    assert scores[1] > 10 * scores[2]


def test_later_models_train_on_out_of_fold_probabilities_of_capped_sample(
    corpus, monkeypatch
):
    fits = []

    def fit_logistic_spy(features, targets, counts, penalty):
        fits.append(
            (features, counts > 0, fit_logistic(features, targets, counts, penalty))
        )
        return fits[-1][2]

    monkeypatch.setattr(toxicity, "fit_logistic", fit_logistic_spy)
    fit_chain(
        *corpus, CATEGORIES[:2], settings=ChainSettings(max_examples=200, folds=3)
    )
    *fold_fits, _, (chained_features, _, _) = fits
    oof_probs = chained_features @ np.eye(chained_features.shape[1])[-2]
    assert (
        len(oof_probs) == 200
        and (sum(~train_mask for _, train_mask, _ in fold_fits) == 1).all()
    )
    for features, train_mask, weights in fold_fits:
        assert oof_probs[~train_mask] == pytest.approx(
            sigmoid(features @ weights)[~train_mask]
        )


def test_chain_fitted_without_labels_flags_nothing(spark):
    docs_df = make_documents_df(spark, [(1, "blorp")])
    scored_df = score_toxicity(
        docs_df, fit_chain(docs_df, frame(spark, [], LABELS_SCHEMA), CATEGORIES)
    )
    assert_same_rows(scored_df.select("toxic_score", "is_toxic"), [(0.5, False)])


def test_precision_and_recall_on_held_out_documents(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    docs_df = queries.read_table(spark, data_dir("sf0.1"), "documents")
    labels_df = queries.read_table(spark, data_dir("sf0.1"), "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    chain = fit_chain(docs_df, labels_df.filter(~is_held_out), ["quality", "toxic"])
    scored_df = score_toxicity(
        docs_df.join(labels_df.filter(is_held_out), "doc_id"), chain
    )
    y_true, y_pred = np.array(scored_df.select("toxic", "is_toxic").collect(), bool).T
    # Recall is limited: 6% of these toxic documents are junk text with no abusive words left.
    assert y_pred[y_true].mean() > 0.9 and y_true[y_pred].mean() > 0.95
