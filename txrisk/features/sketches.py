"""Approximate profile statistics with mergeable sketches, for when exact aggregation is too expensive.

Sketches have a bounded size and are combined map-side, so even the hottest account shuffles no more than that bound
per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from txrisk.operators.periods import period_window
from txrisk.settings import Settings
from txrisk.sources.schemas import DESTINATION, ORIGIN

# The relative rank error of an approximate quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 1_000

# 2**14 HyperLogLog registers give a standard error of 0.8%. Small sets use a sparse, nearly exact representation.
HLL_LG_CONFIG_K = 14


def amount_quantiles(history: DataFrame) -> DataFrame:
    """Estimate each sender's upper quartile of clean and of risk amounts, along with the global median amount."""

    def approx_upper_quartile(condition: Column) -> Column:
        return percentile_approx(
            when(condition, col("amount")), 0.75, QUANTILE_ACCURACY
        )

    is_risk = col("is_risk")
    (median,) = history.approxQuantile("amount", [0.5], 1 / QUANTILE_ACCURACY) or [None]
    return (
        history.filter(col(ORIGIN).isNotNull())
        .groupBy(ORIGIN)
        .agg(
            approx_upper_quartile(~is_risk).alias("orig_clean_q75"),
            approx_upper_quartile(is_risk).alias("orig_op03_q75"),
        )
        .withColumn("median_amount", lit(median).cast("double"))
    )


def account_degrees(history: DataFrame) -> DataFrame:
    """Estimate each account's number of distinct receivers, senders, and senders of risk transfers."""
    endpoints = array(
        struct(
            col(ORIGIN).alias("account"),
            _hash_account(DESTINATION).alias("other"),
            lit(True).alias("sends"),
        ),
        struct(
            col(DESTINATION).alias("account"),
            _hash_account(ORIGIN).alias("other"),
            lit(False).alias("sends"),
        ),
    )

    def estimate_degree(condition: Column) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(when(condition, col("other")), HLL_LG_CONFIG_K)
        )

    is_sender = col("sends")
    return (
        history.select("is_risk", inline(endpoints))
        .filter(col("account").isNotNull())
        .groupBy("account")
        .agg(
            estimate_degree(is_sender).alias("orig_n_unique_dests"),
            estimate_degree(~is_sender).alias("dest_n_unique_origs"),
            estimate_degree(~is_sender & col("is_risk")).alias(
                "dest_n_unique_origs_op03"
            ),
        )
    )


def approx_distinct_senders_by_window(
    history: DataFrame, settings: Settings
) -> DataFrame:
    """Count risk rows per receiver and period, and estimate their distinct senders over trailing windows."""
    per_period_df = (
        history.filter(col("is_risk") & col(DESTINATION).isNotNull())
        .groupBy(DESTINATION, "period")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(_hash_account(ORIGIN), HLL_LG_CONFIG_K).alias("senders"),
        )
    )

    def estimate_senders(window_size: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("senders").over(
                period_window(DESTINATION, 1 - window_size, 0)
            )
        )

    short_count = estimate_senders(settings.short_window)
    long_count = estimate_senders(settings.long_window)
    return per_period_df.select(
        DESTINATION,
        "period",
        "n",
        short_count.alias("senders_5"),
        long_count.alias("senders_20"),
    )


def _hash_account(account_col: str) -> Column:
    """Hash non-null account IDs, because HLL sketches ignore the empty string, which is a valid ID."""
    return when(col(account_col).isNotNull(), xxhash64(account_col))
