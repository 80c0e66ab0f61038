"""Single-pass Pearson correlation of all column pairs, with pairwise deletion of missing values.

MLlib's correlation matrix requires complete rows, and one `corr` per pair would need over ten thousand aggregates.
Instead, each task computes partial statistics with matrix products and shuffles one row per pair. These hold means,
standard deviations and a correlation rather than raw sums of squares, to avoid overflow and catastrophic cancellation.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, signum, sqrt, try_divide, when

from txrisk.sources.tables import create_local_table

# Pickle this module by value so that executors do not need txrisk installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTIAL_STATS_SCHEMA = "pair long, n long, mean_a double, mean_b double, deviation_a double, deviation_b double, correlation double"


def pairwise_correlations(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute the `correlation` of each pair `feature_a` < `feature_b` over the `n` rows where both are finite.

    The correlation is null if either feature is constant over those rows, including when there are fewer than two.
    """
    feature_cols = sorted(feature_cols)
    idx_a, idx_b = np.triu_indices(len(feature_cols), 1)

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        group_stats = (
            _PairwiseStats.of(group)
            for batch in batches
            for group in _split_by_missing_pattern(batch)
        )
        n, mean, std, correlation = reduce(
            _PairwiseStats.merge, group_stats, _PairwiseStats.empty(len(feature_cols))
        )
        moment_arrays = [
            matrix[indices]
            for matrix in (mean, std)
            for indices in ((idx_a, idx_b), (idx_b, idx_a))
        ]
        arrays = [
            np.arange(len(idx_a)),
            n[idx_a, idx_b].astype(np.int64),
            *moment_arrays,
            correlation[idx_a, idx_b],
        ]
        yield pa.record_batch(
            arrays, [field.split()[0] for field in _PARTIAL_STATS_SCHEMA.split(",")]
        )

    partial_stats_df = (
        df.select([col(name).cast("double") for name in feature_cols])
        .mapInArrow(compute_partial_stats, _PARTIAL_STATS_SCHEMA)
        .filter("n > 0")
    )
    indexed_pairs = [
        (pair_id, *pair) for pair_id, pair in enumerate(combinations(feature_cols, 2))
    ]
    pairs_df = create_local_table(
        df.sparkSession, indexed_pairs, "pair long, feature_a string, feature_b string"
    )
    return (
        pairs_df.join(_merge_partial_stats(partial_stats_df), "pair", "left")
        .drop("pair")
        .fillna(0, ["n"])
    )


class _PairwiseStats(NamedTuple):
    """Mergeable statistics. Entry (i, j) of each matrix describes column i over the rows where i and j are both finite."""

    n: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray
    correlation: np.ndarray

    @classmethod
    def empty(cls, num_columns: int) -> _PairwiseStats:
        return cls(*np.zeros((4, num_columns, num_columns)))

    @classmethod
    def of(cls, rows: np.ndarray) -> _PairwiseStats:
        """Compute statistics for rows that share a missing-value pattern.

        Values are divided by 4 so that their differences cannot overflow.
        """
        finite_mask = np.isfinite(rows[0])
        values = np.where(finite_mask, rows / 4, 0)
        pair_mask = np.outer(finite_mask, finite_mask)
        offsets = values - values[0]
        scale = np.abs(offsets).max(axis=0)
        scaled = _safe_divide(offsets, scale)
        scaled_mean = scaled.mean(axis=0)
        scaled_std = scaled.std(axis=0)
        z_scores = _safe_divide(scaled - scaled_mean, scaled_std)
        mean = values[0] + scale * scaled_mean
        std = scale * scaled_std
        return cls(
            pair_mask * len(rows),
            pair_mask * mean[:, None],
            pair_mask * std[:, None],
            z_scores.T @ z_scores / len(rows),
        )

    def merge(self, other: _PairwiseStats) -> _PairwiseStats:
        """Merge two sets of statistics by combining both within-group variances with the between-group variance."""
        n = self.n + other.n
        mean_delta = other.mean - self.mean
        self_weight = _safe_divide(self.n, n)
        other_weight = _safe_divide(other.n, n)
        components = (
            np.sqrt(self_weight) * self.deviation,
            np.sqrt(other_weight) * other.deviation,
            np.sqrt(self_weight * other_weight) * mean_delta,
        )
        std = reduce(np.hypot, components)
        within_self, within_other, between = (
            _safe_divide(component, std) for component in components
        )
        correlation = (
            self.correlation * within_self * within_self.T
            + other.correlation * within_other * within_other.T
            + between * between.T
        )
        return _PairwiseStats(
            n, self.mean + other_weight * mean_delta, std, correlation
        )


def _split_by_missing_pattern(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    values = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    patterns, row_pattern_ids = np.unique(
        np.packbits(np.isfinite(values), axis=1), axis=0, return_inverse=True
    )
    return (
        values[row_pattern_ids.ravel() == pattern_id]
        for pattern_id in range(len(patterns))
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator == 0, 1, denominator)


def _merge_partial_stats(partial_stats_df: DataFrame) -> DataFrame:
    """Merge the per-task statistics for each `pair`, rescaling them first so that no value exceeds 1."""
    pair_window = Window.partitionBy("pair")
    n = col("n")
    scaled_cols, centred_cols = {}, {}
    for side in "ab":
        mean = col(f"mean_{side}")
        std = col(f"deviation_{side}")
        min_mean = F.min(mean).over(pair_window)
        scale = greatest(
            F.max(std).over(pair_window), F.max(mean).over(pair_window) - min_mean
        )
        scaled_cols[f"mean_{side}"] = try_divide(mean - min_mean, scale)
        scaled_cols[f"deviation_{side}"] = try_divide(std, scale)
        centred_cols[f"mean_{side}"] = mean - F.sum(n * mean).over(pair_window) / F.sum(
            n
        ).over(pair_window)

    def root_sum_of_squares(side: str) -> Column:
        return sqrt(
            F.sum(n * (col(f"deviation_{side}") ** 2 + col(f"mean_{side}") ** 2))
        )

    co_moment = expr(
        "sum(n * (correlation * deviation_a * deviation_b + mean_a * mean_b))"
    )
    correlation = try_divide(
        co_moment, root_sum_of_squares("a") * root_sum_of_squares("b")
    )
    clipped_correlation = when(F.abs(correlation) > 1, signum(correlation)).otherwise(
        correlation
    )
    standardised_df = partial_stats_df.withColumns(scaled_cols).withColumns(
        centred_cols
    )
    return standardised_df.groupBy("pair").agg(
        F.sum(n).alias("n"), clipped_correlation.alias("correlation")
    )
