"""Point-in-time training features, computed only from periods before each row's own.

Profiles are a single snapshot taken at the end of the history, so they leak future activity into early training rows.
These variants avoid that leakage.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from txrisk.functions.formulas import smoothed_rate
from txrisk.operators.joins import find_hot_keys, salted_join
from txrisk.operators.periods import aggregate_by_period, period_window
from txrisk.settings import Settings
from txrisk.sources.schemas import DESTINATION, LABEL, ORIGIN
from txrisk.sources.scratch import materialize


def compute_past_velocity(history_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute sender and receiver velocity for each risk row, over trailing windows that exclude its own period."""
    short = settings.short_window
    mid = settings.mid_window
    long = settings.long_window
    specs_by_account = {
        ORIGIN: {
            "orig_prev5_op03_n": ("op03_n", short),
            "orig_prev20_op03_n": ("op03_n", long),
            "orig_prev20_amt_sum": ("amt_sum", long),
        },
        DESTINATION: {
            "dest_prev5_op03_n": ("op03_n", short),
            "dest_prev10_op03_n": ("op03_n", mid),
            "dest_prev20_op03_n": ("op03_n", long),
            "dest_prev5_amt_sum": ("amt_sum", short),
            "dest_prev10_amt_sum": ("amt_sum", mid),
            "dest_prev20_amt_sum": ("amt_sum", long),
        },
    }
    risk_df = history_df.filter("is_risk")
    hot_keys = find_hot_keys(
        risk_df, [[account_col, "period"] for account_col in specs_by_account]
    )
    for account_col, specs in specs_by_account.items():
        rolling_sums = {
            name: F.sum(source_col).over(period_window(account_col, -window_size, -1))
            for name, (source_col, window_size) in specs.items()
        }
        velocity_df = (
            aggregate_by_period(history_df, account_col)
            .withColumns(rolling_sums)
            .filter("has_risk")
        )
        risk_df = salted_join(
            risk_df,
            velocity_df.select(account_col, "period", *specs),
            [account_col, "period"],
            hot=hot_keys,
        )
    feature_cols = [name for specs in specs_by_account.values() for name in specs]
    return risk_df.select("id", *feature_cols).fillna(0, feature_cols)


def compute_past_fraud_rate(history_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute the receiver's smoothed fraud rate for each risk row. The rate and its prior use only earlier periods."""
    risk_df = history_df.filter("is_risk")
    label_aggs = [count(LABEL).alias("n"), F.sum(LABEL).alias("frauds")]

    receiver_window = period_window(DESTINATION, Window.unboundedPreceding, -1)
    receiver_counts_df = (
        risk_df.filter(col(DESTINATION).isNotNull())
        .groupBy(DESTINATION, "period")
        .agg(*label_aggs)
        .withColumns(
            {
                "past_n": F.sum("n").over(receiver_window),
                "past_frauds": F.sum("frauds").over(receiver_window),
            }
        )
        .drop("n", "frauds")
    )
    # An unpartitioned window is safe here because its input has only one row per period.
    global_window = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    prior = try_divide(
        F.sum("frauds").over(global_window), F.sum("n").over(global_window)
    )
    priors_df = (
        risk_df.groupBy("period")
        .agg(*label_aggs)
        .select("period", prior.alias("past_prior"))
    )

    joined_df = salted_join(
        risk_df,
        receiver_counts_df,
        [DESTINATION, "period"],
        hot=find_hot_keys(risk_df, [[DESTINATION, "period"]]),
    )
    joined_df = salted_join(joined_df, materialize(priors_df, "priors"), ["period"])
    rate_expr = smoothed_rate("past_frauds", "past_n", "past_prior", settings.smoothing)
    return joined_df.fillna(0, ["past_n", "past_frauds"]).selectExpr(
        "id", "past_n", "past_frauds", "past_prior", f"{rate_expr} AS past_fraud_rate"
    )
