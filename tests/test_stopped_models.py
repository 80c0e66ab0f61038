"""Tests for the cost of using a model truncated to its best tree count, on a small synthetic feature matrix."""

import pytest

from tests.metering import metered
from txrisk.models.boosting import Learner, TrainingSet
from txrisk.models.trees import LEAVES_COLUMN, BoostedTrees, with_vectors
from txrisk.settings import Boosting


@pytest.fixture(scope="module")
def matrix(spark):
    columns = (
        "int(id % 10 > 7 OR id % 21 = 0) AS fraud_flag",
        "array(float(id % 10), float(id % 7)) AS features",
    )
    return with_vectors(spark.range(200).selectExpr("id", *columns), 2)


@pytest.fixture(scope="module")
def model(matrix):
    with TrainingSet(matrix, ["x", "y"], "the test matrix") as training_set:
        return training_set.fit(Learner(2), Boosting(), trees=5, seed=1)


def leaves(model, df):
    return [
        list(row[LEAVES_COLUMN])
        for row in model.score(df, "p", with_leaves=True).orderBy("id").collect()
    ]


def test_truncated_model_evaluates_only_retained_trees(model, matrix):
    assert leaves(model.first(2), matrix) == [
        leaf_indices[:2] for leaf_indices in leaves(model, matrix)
    ]


def test_truncated_model_reuses_cached_tree_metadata(spark, model):
    model.leaf_moves()
    with metered(spark) as metrics:
        truncated_model = model.first(2)
        actual = (
            truncated_model.leaf_moves(),
            truncated_model.split_counts(),
            truncated_model.paths(),
        )
    uncached_model = BoostedTrees(spark, model.inputs, model.fitted, 2)
    assert actual == (
        uncached_model.leaf_moves(),
        uncached_model.split_counts(),
        uncached_model.paths(),
    )
    assert metrics.rows_read == 0
