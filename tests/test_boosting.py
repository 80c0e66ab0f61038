"""Test the gradient-boosted tree learners on a small synthetic feature matrix with a known signal."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from tests.support import assert_same_rows, average_precision
from txrisk.models.boosting import TrainingSet, depth_limited, leaf_limited
from txrisk.models.trees import LEAVES_COLUMN, BoostedTrees, with_vectors
from txrisk.settings import Boosting
from txrisk.sources.tables import create_local_table

FEATURE_COLUMNS = ("noise", "strong", "weak", "constant", "gappy")
BOOSTING = Boosting()


@pytest.fixture(scope="module")
def matrix(spark):
    rng = np.random.default_rng(4)
    features = rng.random((3_000, len(FEATURE_COLUMNS)))
    features[:, 3], features[::3, 4] = 1, -999
    labels = rng.random(len(features)) < 0.02 + 0.7 * (features[:, 1] > 0.85) + 0.1 * (
        features[:, 2] > 0.6
    )
    rows = [
        (f"t{i:04d}", "fit" if i < 2_000 else "stop", int(label), list(row))
        for i, (label, row) in enumerate(zip(labels, features, strict=True))
    ]
    df = create_local_table(
        spark, rows, "id string, role string, fraud_flag int, features array<float>"
    )
    return with_vectors(df, len(FEATURE_COLUMNS)).repartition(2).persist()


@pytest.fixture(scope="module")
def training(matrix):
    with TrainingSet(
        matrix.filter("role = 'fit'"), FEATURE_COLUMNS, "the test matrix"
    ) as training:
        yield training


@pytest.fixture(scope="module")
def model(training):
    return training.fit(leaf_limited(BOOSTING), BOOSTING, trees=10, seed=42)


def score_rows(model, df):
    return model.score(df, "p").select("id", "fraud_flag", "p").orderBy("id")


def holdout_ap(model, matrix):
    scored = score_rows(model, matrix.filter("role = 'stop'")).collect()
    return average_precision(
        [row.fraud_flag for row in scored], [row.p for row in scored]
    )


def test_model_learns_synthetic_signal(model, matrix):
    assert holdout_ap(model, matrix) > 0.5
    splits = model.split_counts()
    assert splits["constant"] == 0 < splits["strong"]
    assert sum(model.first(8).split_counts().values()) == sum(
        tree.numNodes // 2 for tree in model.fitted.trees[:8]
    )


def get_staged_margins(model, df):
    """Return the staged margins as a matrix with one row per id, sorted by id, and one column per tree count."""
    margins_df = model.staged_margins(
        df.selectExpr("*", "id AS name"), ["name"]
    ).orderBy("name", "trees")
    return margins_df.toArrow()["margin"].to_numpy().reshape(-1, model.trees)


def test_staged_margins_match_truncated_models_and_mllib(model, matrix):
    margins = get_staged_margins(model, matrix)
    for num_trees in (1, 4, 10):
        expected = [
            row.p for row in score_rows(model.first(num_trees), matrix).collect()
        ]
        assert 1 / (1 + np.exp(-margins[:, num_trees - 1])) == pytest.approx(
            expected, abs=1e-12
        )


def test_truncated_model_matches_model_fitted_with_fewer_trees(training, model, matrix):
    smaller_model = training.fit(leaf_limited(BOOSTING), BOOSTING, trees=4, seed=42)
    assert_same_rows(
        score_rows(model.first(4), matrix),
        score_rows(smaller_model, matrix),
        tolerance=1e-12,
    )


def test_save_and_load_preserves_scores(spark, model, matrix, tmp_path):
    model.save(str(tmp_path))
    loaded_model = BoostedTrees.load(spark, str(tmp_path))
    assert loaded_model.inputs == FEATURE_COLUMNS
    assert_same_rows(
        score_rows(loaded_model, matrix), score_rows(model, matrix), tolerance=0
    )


@pytest.mark.parametrize("learner", [leaf_limited, depth_limited])
def test_each_tree_fits_updated_gradient_within_leaf_constraints(
    training, matrix, learner
):
    unsampled_config = replace(BOOSTING, row_fraction=1.0, feature_fraction=1.0)
    train_df = matrix.filter("role = 'fit'")
    model = training.fit(learner(unsampled_config), unsampled_config, trees=12, seed=1)
    margins = get_staged_margins(model, train_df)
    leaf_assignments = (
        model.fitted.transform(train_df)
        .orderBy("id")
        .select("fraud_flag", vector_to_array(LEAVES_COLUMN))
        .collect()
    )
    labels, leaves = map(np.array, zip(*leaf_assignments, strict=True))
    weights = np.where(labels == 1, (1 - labels.mean()) / labels.mean(), 1)

    margin_deltas = np.diff(margins, axis=1)
    assert len({tuple(delta.round(9)) for delta in margin_deltas.T}) == 11
    for tree in range(1, 12):
        residuals = labels - 1 / (1 + np.exp(-margins[:, tree - 1]))
        assert 2 < len(set(leaves[:, tree])) <= 64
        for leaf_mask in (leaves[:, tree] == leaf for leaf in set(leaves[:, tree])):
            # MLlib's margin is half the log-odds, and its gradient is four times the residual.
            expected_delta = (
                8
                * unsampled_config.learning_rate
                * np.average(residuals[leaf_mask], weights=weights[leaf_mask])
            )
            assert margin_deltas[leaf_mask, tree - 1] == pytest.approx(expected_delta)
            assert (
                leaf_mask.sum() >= 30
                if learner is leaf_limited
                else weights[leaf_mask].sum() >= 120
            )


@pytest.mark.parametrize("kept", ["fraud_flag = 0", "fraud_flag = 1", "false"])
def test_training_set_requires_both_classes(matrix, kept):
    with pytest.raises(
        ValueError,
        match="cannot train on the test matrix: it needs both frauds and honest rows",
    ):
        TrainingSet(matrix.filter(kept), FEATURE_COLUMNS, "the test matrix")
