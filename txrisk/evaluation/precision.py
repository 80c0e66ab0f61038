"""Grouped precision, recall and non-interpolated average precision.

Average precision is the sum of precision times the increase in recall over the distinct scores in descending order.
Tied scores share one threshold and, unlike MLlib's `areaUnderPR`, there is no interpolation. It is 0 without frauds.

Scored DataFrames must contain `score`, the label and the `group_cols` columns, all non-null.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from txrisk.operators.ordered import add_running_totals
from txrisk.sources.schemas import LABEL
from txrisk.sources.scratch import Stage


def compute_threshold_counts(
    scored_df: DataFrame, group_cols: Sequence[str], stage: Stage | None = None
) -> DataFrame:
    """Count rows (`n`) and `frauds` per group and score, with `_running` sums by descending score and `_total` sums."""
    return add_running_totals(
        _count_by_score(scored_df, group_cols),
        group_cols,
        "score",
        ["n", "frauds"],
        descending=True,
        stage=stage,
    )


def precision_recall_curve(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the alert count, true positives, precision and recall for scores at or above each `threshold`."""
    return compute_threshold_counts(scored_df, group_cols).selectExpr(
        *group_cols,
        "score AS threshold",
        "n_running AS flagged",
        "frauds_running AS caught",
        "frauds_running / n_running AS precision",
        "try_divide(frauds_running, frauds_total) AS recall",
    )


def find_operating_points(
    scored_df: DataFrame, group_cols: Sequence[str], precision_targets: Sequence[int]
) -> DataFrame:
    """Return the highest-recall operating point that meets each precision target (`target_pct`), per group.

    Ties are broken by the fewest alerts. Targets that no threshold meets are omitted.
    """
    curve_df = precision_recall_curve(scored_df, group_cols).withColumn(
        "target_pct", explode(lit(list(precision_targets)))
    )
    point = struct("threshold", "flagged", "caught", "precision", "recall")
    return (
        curve_df.filter("100 * caught >= target_pct * flagged")
        .groupBy(*group_cols, "target_pct")
        .agg(max_by(point, struct("caught", "threshold")).alias("point"))
        .select(*group_cols, "target_pct", "point.*")
    )


def average_precision(
    scored_df: DataFrame, group_cols: Sequence[str], stage: Stage | None = None
) -> DataFrame:
    """Return the row count (`n`), fraud count (`frauds`) and exact average precision (`ap`) for each group."""
    return average_precision_from_counts(
        compute_threshold_counts(scored_df, group_cols, stage), group_cols
    )


def approximate_average_precision(
    scored_df: DataFrame, group_cols: Sequence[str], num_bins: int = 8_000
) -> DataFrame:
    """Approximate `average_precision` for a small number of groups by binning scores and treating each bin as a tie.

    Bin edges are approximate quantiles of the group's fraud scores, so they adapt to skewed distributions, and scores
    equal to an edge get their own bin. Every other bin holds about 1 / `num_bins` of the frauds. This limits how much
    precision can vary within a bin, so the worst-case error is about 2 ln(num_bins) / num_bins (under 0.005 by default).
    Rows are binned before the shuffle, so each task emits at most one row per bin.
    """
    percentiles_sql = ", ".join(f"{i / num_bins!r}D" for i in range(num_bins + 1))
    quantiles = expr(
        f"array_distinct(percentile_approx(score + 0D, array({percentiles_sql}), {4 * num_bins}))"
    )
    group_quantiles = (
        scored_df.filter(col(LABEL) == 1).groupBy(*group_cols).agg(quantiles).collect()
    )

    # Adding 0 normalises -0.0 to 0.0 so that the two tie. A group without frauds has a single bin.
    binned_df = scored_df.select(
        *group_cols, LABEL, (col("score") + 0.0).alias("value"), lit(0.0).alias("score")
    )
    for *group_values, edges in group_quantiles:
        splits = sorted(
            {
                -math.inf,
                0.0,
                math.inf,
                *edges,
                *(math.nextafter(edge, math.inf) for edge in edges),
            }
        )
        in_group = struct(*group_cols) == struct(
            *[
                lit(value).alias(name)
                for name, value in zip(group_cols, group_values, strict=True)
            ]
        )
        bucketized_df = Bucketizer(
            splits=splits, inputCol="value", outputCol="bin"
        ).transform(binned_df)
        binned_df = bucketized_df.withColumn(
            "score", when(in_group, col("bin")).otherwise(col("score"))
        ).drop("bin")

    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy(desc("score"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_running": F.sum(name).over(cumulative_window)
        for name in ("n", "frauds")
    }
    return average_precision_from_counts(
        _count_by_score(binned_df, group_cols).withColumns(running_totals), group_cols
    )


def average_precision_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate the output of `compute_threshold_counts` into `n`, `frauds` and `ap` for each group.

    Terms are summed as decimals so that the result does not depend on task completion order. Identical rankings
    therefore produce identical results, which tree count and weight selection rely on.
    """
    area_expr = "sum(IF(frauds > 0, CAST(frauds * (frauds_running / n_running) AS DECIMAL(36, 20)), NULL))"
    return counts_df.groupBy(*group_cols).agg(
        F.sum("n").alias("n"),
        F.sum("frauds").alias("frauds"),
        expr(
            f"coalesce(try_divide(CAST({area_expr} AS DOUBLE), sum(frauds)), 0) AS ap"
        ),
    )


def _count_by_score(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return scored_df.groupBy(*group_cols, "score").agg(
        count("*").alias("n"), F.sum(LABEL).alias("frauds")
    )
