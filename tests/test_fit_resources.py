"""Tests for how model fits share cluster cores and memory."""

import time

import pytest

from txrisk.models import boosting
from txrisk.models.boosting import Learner, TrainingSet, choose_num_fit_tasks
from txrisk.models.trees import with_vectors
from txrisk.parallel import map_concurrently
from txrisk.settings import Boosting


def matrix(spark, num_rows):
    df = spark.range(num_rows).selectExpr(
        "id", "int(id % 10 = 0) AS fraud_flag", "array(float(id % 10)) AS features"
    )
    return with_vectors(df, 1)


def test_large_training_set_uses_all_cores_and_persists_to_disk_only(
    spark, monkeypatch
):
    monkeypatch.setattr(boosting, "ROWS_WORTH_A_TASK", 100)
    cores = spark.sparkContext.defaultParallelism
    with TrainingSet(
        matrix(spark, 300 * cores), ["x"], "the test matrix"
    ) as training_set:
        assert training_set.rows.rdd.getNumPartitions() == max(2, cores)
        assert (
            training_set.rows.storageLevel.useDisk
            and not training_set.rows.storageLevel.useMemory
        )


@pytest.mark.parametrize("rows", [500_000, 3_300_000, 20_000_000])
def test_task_count_of_large_fit_is_multiple_of_core_count(rows):
    assert choose_num_fit_tasks(rows, cores=12) % 12 == 0


@pytest.mark.parametrize(("room_per_core", "at_once"), [(10, 1), (50, 2), (1_000, 4)])
def test_concurrent_fits_are_limited_by_memory(
    spark, monkeypatch, room_per_core, at_once
):
    active_fits, concurrency_samples = [], []

    def slow_fit(classifier, _):
        active_fits.append(classifier)
        concurrency_samples.append(len(active_fits))
        time.sleep(2)
        active_fits.remove(classifier)

    monkeypatch.setattr(boosting, "MAX_FITTING_ROWS_PER_CORE", room_per_core)
    monkeypatch.setattr(boosting.GBTClassifier, "fit", slow_fit)
    with TrainingSet(
        matrix(spark, 20 * spark.sparkContext.defaultParallelism),
        ["x"],
        "the test matrix",
    ) as training_set:
        map_concurrently(
            spark,
            lambda seed: training_set.fit(Learner(1), Boosting(), 1, seed),
            range(4),
        )
    assert (len(concurrency_samples), max(concurrency_samples)) == (4, at_once)


@pytest.mark.parametrize("cores", [1, 12, 400])
@pytest.mark.parametrize("rows", [900_000, 5_000_000, 2_000_000_000])
def test_rows_per_fit_task_are_bounded(rows, cores):
    assert rows / choose_num_fit_tasks(rows, cores) <= 200_000
