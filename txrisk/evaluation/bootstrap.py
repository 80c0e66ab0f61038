"""Bootstrap confidence intervals for average precision."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, percentile, sequence

from txrisk.evaluation.precision import (
    average_precision_from_counts,
    compute_threshold_counts,
)
from txrisk.functions.draws import sample_poisson
from txrisk.operators.ordered import add_running_totals
from txrisk.session import get_shuffle_partitions


def bootstrap_average_precision(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    num_resamples: int = 200,
    confidence_level: float = 0.9,
    seed: int = 42,
) -> DataFrame:
    """Return each group's exact `ap` and its bootstrap percentile interval, `ap_low` to `ap_high`.

    Uses the Poisson bootstrap: each resample weights every row by a Poisson(1) sample and computes its own exact
    average precision. Non-fraud rows ranked between two frauds contribute only through their total count, so k such
    rows need a single Poisson(k) sample. Resampling cost therefore scales with the fraud count, not the row count.
    """
    thresholds_df = compute_threshold_counts(scored_df, group_cols)
    frauds_above = (col("frauds_running") - col("frauds")).alias("frauds_above")
    steps_df = thresholds_df.groupBy(*group_cols, frauds_above).agg(
        F.sum("frauds").alias("frauds"), F.sum(col("n") - col("frauds")).alias("honest")
    )

    def resample_count(count_col: str) -> Column:
        sampling_key = [
            lit(seed),
            lit(count_col),
            *map(col, [*group_cols, "frauds_above", "resample"]),
        ]
        return sample_poisson(col(count_col), *sampling_key)

    # Repartition before the explode; the input is small enough that it would otherwise end up in a single partition.
    resampled_df = (
        steps_df.repartition(
            get_shuffle_partitions(scored_df.sparkSession), "frauds_above"
        )
        .withColumn("resample", explode(sequence(lit(1), lit(num_resamples))))
        .withColumns(
            {"frauds": resample_count("frauds"), "honest": resample_count("honest")}
        )
        .selectExpr(
            *group_cols, "resample", "frauds_above", "frauds", "frauds + honest AS n"
        )
    )
    resample_cols = [*group_cols, "resample"]
    tail_prob = (1 - confidence_level) / 2
    bounds_df = (
        average_precision_from_counts(
            add_running_totals(
                resampled_df, resample_cols, "frauds_above", ["n", "frauds"]
            ),
            resample_cols,
        )
        .groupBy(*group_cols)
        .agg(
            percentile("ap", tail_prob).alias("ap_low"),
            percentile("ap", 1 - tail_prob).alias("ap_high"),
        )
    )
    return (
        average_precision_from_counts(thresholds_df, group_cols)
        .join(bounds_df, list(group_cols))
        .select(*group_cols, "ap", "ap_low", "ap_high")
    )
