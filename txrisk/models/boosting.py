"""Two class-weighted gradient boosting learners with logistic loss, fitting one tree per boosting iteration."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from txrisk.models.trees import LEAVES_COLUMN, BoostedTrees
from txrisk.parallel import WeightedSemaphore
from txrisk.settings import Boosting
from txrisk.sources.schemas import LABEL
from txrisk.sources.scratch import enable_checkpoints

# Upper bound on the Hessian p(1 - p). A row's child weight is its class weight times its Hessian.
MAX_HESSIAN = 0.25

# Cap on the minimum weight fraction per leaf. Without it, a small dataset could not be split at all.
MAX_LEAF_FRACTION = 0.1

# Every task shuffles its histograms at every tree level, and folds, learners and seeds are fitted concurrently. Each
# fit therefore uses this fraction of the session's cores, unless its row count requires more tasks.
CORE_FRACTION = 0.25

# Approximate row count above which a task spends more time building histograms than shuffling them.
ROWS_WORTH_A_TASK = 40_000

# A task reads its binned rows three times at the root of a tree, which is about 400 MB at this row count.
MAX_ROWS_PER_TASK = 200_000

# Each running fit caches its own binned and sampled rows, about 1.3 KB each, and reads them at every tree level.
# Above this combined row count per core, fits are queued so that they do not evict each other's cache to disk.
MAX_FITTING_ROWS_PER_CORE = 600_000

_fit_limiter = WeightedSemaphore()


class Learner(NamedTuple):
    """Tree growth constraints: maximum depth, and minimum row count and child weight per leaf."""

    max_depth: int
    min_leaf_rows: int = 1
    min_child_weight: float = 0.0


def leaf_limited(boosting: Boosting) -> Learner:
    """Build learner A. MLlib grows trees level-wise, so the leaf limit is rounded up to a power of two."""
    return Learner(
        math.ceil(math.log2(boosting.max_leaves)), min_leaf_rows=boosting.min_leaf_rows
    )


def depth_limited(boosting: Boosting) -> Learner:
    """Build learner B, constrained by maximum depth and minimum child weight."""
    return Learner(boosting.max_depth, min_child_weight=boosting.min_child_weight)


class ClassBalance(NamedTuple):
    """Total and fraud row counts of a labelled dataset."""

    rows: int
    frauds: int

    @classmethod
    def of(cls, labelled_df: DataFrame) -> ClassBalance:
        return cls(*labelled_df.agg(count("*"), count_if(col(LABEL) == 1)).first())

    def require_both_classes(self, description: str) -> None:
        if self.frauds in (0, self.rows):
            raise ValueError(
                f"cannot train on {description}: it needs both frauds and honest rows, "
                f"but has {self.frauds} frauds among {self.rows} rows"
            )

    def weight(self) -> Column:
        """Return balanced class weights: 1 for non-fraud rows, and the non-fraud to fraud ratio for fraud rows."""
        return when(
            col(LABEL) == 1, (self.rows - self.frauds) / max(self.frauds, 1)
        ).otherwise(1.0)


def choose_num_fit_tasks(num_rows: int, cores: int) -> int:
    """Choose a fit's task count. Each tree level waits for its last task, so large inputs use full task waves."""
    num_waves = math.ceil(num_rows / (cores * MAX_ROWS_PER_TASK))
    return math.ceil(
        max(
            2,
            CORE_FRACTION * cores,
            min(num_rows / ROWS_WORTH_A_TASK, num_waves * cores),
        )
    )


class TrainingSet:
    """A labelled, class-weighted model matrix, cached for reuse across fits. Use it as a context manager.

    Rows are partitioned and sorted by id only, so a given seed always draws the same samples on the same number of
    cores. They are persisted to disk because a fit reads them only for binning, and needs the memory for its binned
    copy.
    """

    def __init__(
        self, matrix_df: DataFrame, inputs: Sequence[str], description: str
    ) -> None:
        balance = ClassBalance.of(matrix_df)
        balance.require_both_classes(description)
        self.spark = matrix_df.sparkSession
        self.inputs = tuple(inputs)
        self.size = balance.rows
        self.total_weight = 2 * (balance.rows - balance.frauds)
        num_tasks = choose_num_fit_tasks(
            balance.rows, self.spark.sparkContext.defaultParallelism
        )
        weighted_df = matrix_df.select(
            "id", LABEL, "features", balance.weight().alias("weight")
        )
        self.rows = (
            weighted_df.repartition(num_tasks, "id")
            .sortWithinPartitions("id")
            .persist(StorageLevel.DISK_ONLY)
        )
        self.rows.count()

    def fit(
        self, learner: Learner, boosting: Boosting, trees: int, seed: int
    ) -> BoostedTrees:
        """Fit a fixed number of trees. MLlib checkpoints its margins, limiting recomputation after executor loss."""
        enable_checkpoints(self.spark)
        classifier = GBTClassifier(
            labelCol=LABEL,
            weightCol="weight",
            leafCol=LEAVES_COLUMN,
            maxIter=trees,
            stepSize=boosting.learning_rate,
            maxDepth=learner.max_depth,
            minInstancesPerNode=learner.min_leaf_rows,
            minWeightFractionPerNode=min(
                learner.min_child_weight / MAX_HESSIAN / self.total_weight,
                MAX_LEAF_FRACTION,
            ),
            subsamplingRate=boosting.row_fraction,
            featureSubsetStrategy=str(float(boosting.feature_fraction)),
            seed=seed,
        )
        with _fit_limiter.take(
            self.size,
            MAX_FITTING_ROWS_PER_CORE * self.spark.sparkContext.defaultParallelism,
        ):
            return BoostedTrees(
                self.spark, self.inputs, classifier.fit(self.rows), trees
            )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.rows.unpersist()
