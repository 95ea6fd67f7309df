"""Tests for the lasso, rule ensemble, label model and training sampler on data with known ground truth."""

import numpy as np
import pytest
from pyspark.sql.functions import struct

from fallreach.llm.label_model import LabelModel
from fallreach.llm.lasso import LogisticModel, fit_at_penalty, fit_lasso, sigmoid
from fallreach.llm.rule_ensemble import RuleEnsemble
from fallreach.llm.sampling import sample_training_examples
from tests.llm.corpus import assert_rows_equal, documents, make_prose_rows, table
from tests.support.rows import explain_plan


def make_noisy_examples():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4000, 60))
    features[:, 59] = features[:, 57] + features[:, 58]
    return features, (
        rng.random(4000) < sigmoid(features[:, :3] @ [2, -1, 0.5] - 1)
    ).astype(float)


@pytest.mark.parametrize("penalty", [1.0, 30.0])
def test_lasso_fit_satisfies_kkt_conditions(penalty):
    features, labels = make_noisy_examples()
    intercept, weights = fit_at_penalty(
        features, labels, penalty, LogisticModel(0.0, np.zeros(60))
    )
    residuals = labels - sigmoid(intercept + features @ weights)
    assert residuals.sum() == pytest.approx(0, abs=0.01)
    assert np.abs(residuals @ features).max() <= penalty + 0.01
    assert (residuals @ features)[weights != 0] == pytest.approx(
        penalty * np.sign(weights[weights != 0]), abs=0.01
    )


def test_lasso_selects_informative_features():
    weights = fit_lasso(*make_noisy_examples()).weights
    assert (
        weights[:3] == pytest.approx([2, -1, 0.5], abs=0.45)
        and np.count_nonzero(weights) <= 8
    )


def test_rule_ensemble_learns_interaction_and_compiles_to_native_expressions(spark):
    rng = np.random.default_rng(1)
    features = rng.random((6000, 4))
    true_labels = ((features[:, 0] > 0.5) & (features[:, 1] <= 0.4)) | (
        features[:, 2] > 0.9
    )
    noisy_labels = true_labels ^ (rng.random(6000) < 0.05)
    model = RuleEnsemble.fit(
        dict(zip("abcd", features[:4000].T)), noisy_labels[:4000].astype(float)
    )
    assert len(model.rules) < 40 and " and " in str(model)

    held_out = dict(zip("abcd", features[4000:].T))
    held_out_df = table(
        spark, features[4000:].tolist(), "a double, b double, c double, d double"
    )
    scored_df = held_out_df.select(model.probability(struct("*")))
    scores = np.array(scored_df.collect()).ravel()
    contributions = (
        weight * np.all([cond.holds(held_out) for cond in rule], 0)
        for rule, weight in model.rules.items()
    )
    assert scores == pytest.approx(sigmoid(model.intercept + sum(contributions)))
    assert ((scores >= 0.5) == true_labels[4000:]).mean() > 0.98
    assert "Python" not in explain_plan(scored_df)


def test_label_model_recovers_accuracies_and_dependency_without_labels():
    rng = np.random.default_rng(2)
    true_labels = rng.random(100_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None],
        [0.7, 0.6, 0.5, 0.8, 0.05, 0.4],
        [0.02, 0.05, 0.1, 0.03, 0.5, 0.15],
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack(
        [votes, votes[:, 5] ^ (rng.random(len(true_labels)) < 0.02)]
    )
    polarities = np.arange(7) != 4
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        vote_patterns, counts, np.full(len(counts), np.nan), polarities
    )
    empirical_accuracies = [
        (true_labels[votes[:, i]] == polarities[i]).mean() for i in range(7)
    ]
    assert model.accuracies() == pytest.approx(empirical_accuracies, abs=0.015)
    assert model.dependencies() == [(5, 6)]
    assert model.correlations()[5, 6] > 0.9 > 0.02 > abs(model.correlations()[0, 1])
    assert model.posterior(
        np.array([[0, 0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0, 0]], bool)
    ).round().tolist() == [0, 1]


def test_training_sample_is_bounded_deterministic_and_deduplicated(spark):
    rows = make_prose_rows(100, longest=50) + [
        (doc_id, "one text, copied many times over") for doc_id in range(100, 200)
    ]
    labels_df = table(
        spark, [(doc_id, 1) for doc_id in range(0, 900, 2)], "doc_id long, label int"
    )
    first, second = (
        sample_training_examples(
            documents(spark, rows).repartition(n), labels_df, 60
        ).collect()
        for n in (1, 4)
    )
    assert_rows_equal(first, second)
    assert 20 < len(first) < 45 and sum(row.doc_id >= 100 for row in first) == 1
    assert all(row.doc_id % 2 == 0 for row in first)
