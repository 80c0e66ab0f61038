"""Reliability metrics and probability calibration for model scores."""

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, least, lit

from txrisk.sources.schemas import LABEL


def build_reliability_table(
    scored_df: DataFrame, group_cols: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Return the mean score, observed fraud rate and Brier score per group and equal-width `bin` of `score`."""
    score, label = col("score"), col(LABEL)
    return scored_df.groupBy(
        *group_cols,
        least(floor(score * num_bins), lit(num_bins - 1)).cast("int").alias("bin")
    ).agg(
        count("*").alias("n"),
        F.sum(label).alias("frauds"),
        avg(score).alias("mean_score"),
        avg(label).alias("fraud_rate"),
        avg((score - label) ** 2).alias("brier"),
    )


def calibrate(df: DataFrame, labelled_df: DataFrame, score_col: str) -> DataFrame:
    """Add a `calibrated` fraud probability to `df`, fitted on `labelled_df`. It is null if `labelled_df` is empty.

    Class weights inflate scores. Isotonic regression corrects this without reordering them; it interpolates linearly
    between fitted scores and is constant outside their range. Tied scores are aggregated first, so a very common
    score becomes a single weighted point in the fit.
    """
    if labelled_df.isEmpty():
        return df.withColumn("calibrated", lit(None).cast("double"))
    rates_df = labelled_df.groupBy(score_col).agg(
        avg(LABEL).alias("rate"), count("*").alias("n")
    )
    regression = IsotonicRegression(
        featuresCol=score_col,
        labelCol="rate",
        weightCol="n",
        predictionCol="calibrated",
    )
    return regression.fit(rates_df).transform(df)
