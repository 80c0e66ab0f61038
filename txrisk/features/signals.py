"""Spark SQL formulas for all derived model features.

A formula may reference the transaction's columns, its profile values, the historical fraud `prior`, and any
preceding formula.
"""

from txrisk.functions.formulas import (
    EPSILON,
    clip,
    double_literal,
    flag,
    safe_divide,
    clipped_ratio,
    smoothed_rate,
    zscore,
)
from txrisk.settings import Settings

# Mismatches between balance changes and the amount, and flags for drained, empty or overdrawn accounts.
BALANCE_CHECKS = {
    "mismatch_orig": "abs(origin_balance_before - origin_balance_after - amount)",
    "mismatch_orig_log": "log1p(mismatch_orig)",
    "mismatch_dest": "abs(destination_balance_after - destination_balance_before - amount)",
    "net_flow_norm": safe_divide(
        "(origin_balance_after - origin_balance_before) + (destination_balance_after - destination_balance_before)",
        "amount",
    ),
    "orig_neg_after": flag("origin_balance_after < 0"),
    "orig_zero_after": flag("origin_balance_after = 0"),
    "orig_drained": flag(
        f"origin_balance_after < 0.01D * abs(origin_balance_before) + {EPSILON}"
    ),
    "exceeds_orig": flag("amount > origin_balance_before"),
    "dest_zero_before": flag("destination_balance_before = 0"),
    "dest_zero_after": flag("destination_balance_after < 1"),
    "dest_bal_decrease": flag("destination_balance_after < destination_balance_before"),
}

# Log-scaled amount and balances, and the ratios between them.
MAGNITUDES = {
    "amount_log": "log1p(amount)",
    "orig_bal_log": "signum(origin_balance_before) * log1p(abs(origin_balance_before))",
    "dest_bal_log": "log1p(abs(destination_balance_before))",
    "amt_ratio_orig": clipped_ratio("amount", "abs(origin_balance_before)", 0, 10),
    "amt_ratio_dest": clipped_ratio("amount", "abs(destination_balance_before)", 0, 10),
    "balance_ratio": clipped_ratio(
        "destination_balance_before", "abs(origin_balance_before)", -10, 10
    ),
}

# Flags for accounts with no history in this role, either at all or outside the risk segment.
NOVELTY = {
    "orig_is_new": flag("orig_has_clean IS NULL"),
    "dest_is_new": flag("dest_has_clean IS NULL"),
    "orig_no_clean_hist": flag("orig_has_clean IS NOT TRUE"),
    "dest_no_clean_hist": flag("dest_has_clean IS NOT TRUE"),
}

# Z-scores against each account's history. With no history the standard deviation is 0 and the score saturates.
ZSCORES = {
    "amt_z_clean_orig": zscore("amount", "orig_clean"),
    "amt_z_all_orig": zscore("amount", "orig_all"),
    "amt_z_all_dest": zscore("amount", "dest_all"),
    "amt_z_op03_orig": zscore("amount", "orig_op03"),
    "bal_z_clean_orig": zscore("origin_balance_before", "orig_clean_bal"),
}

# The amount relative to the sender's historical maximum and upper quartile.
AMOUNT_VS_HISTORY = {
    "amt_pct_clean_max": clipped_ratio("amount", "orig_clean_max", 0, 5),
    "amt_pct_op03_max": clipped_ratio("amount", "orig_op03_max", 0, 5),
    "amt_vs_q75_clean": flag("amount > orig_clean_q75"),
    "amt_vs_q75_op03": flag("amount > orig_op03_q75"),
}

# Historical transaction counts and account tenure.
VOLUME = {
    "orig_vol_clean_log": "log1p(orig_clean_n)",
    "dest_vol_clean_log": "log1p(dest_clean_n)",
    "orig_vol_op03_log": "log1p(orig_op03_n)",
    "dest_vol_op03_log": "log1p(dest_op03_n)",
    "orig_tenure_log": "log1p(orig_tenure)",
}

# Distinct counterparty counts. A collection account receives one transfer each from many senders (fan-in).
NETWORK = {
    "orig_net_log": "log1p(orig_n_unique_dests)",
    "dest_net_log": "log1p(dest_n_unique_origs)",
    "dest_origs_op03_log": "log1p(dest_n_unique_origs_op03)",
    "dest_avg_op03_per_orig": clipped_ratio(
        "dest_op03_n", "dest_n_unique_origs_op03", 0, 20
    ),
}

# Deviation from earlier transfers between the same sender and receiver.
PAIR_DEVIATION = {
    "pair_is_new": flag("pair_n = 0"),
    "pair_amt_z": zscore("amount", "pair_amt"),
    "pair_exceeds_max": flag("amount > pair_amt_max"),
}

# Account activity in the long window, both absolute and as a share of the account's history.
LONG_VELOCITY = {
    "orig_vel_op03_log": "log1p(orig_vel_op03_n)",
    "dest_vel_op03_log": "log1p(dest_vel_op03_n)",
    "orig_vel_ratio": clipped_ratio("orig_vel_op03_n", "orig_op03_n", 0, 1),
    "dest_vel_ratio": clipped_ratio("dest_vel_op03_n", "dest_op03_n", 0, 1),
    "orig_vel_active": flag("orig_vel_op03_n > 0"),
    "dest_vel_active": flag("dest_vel_op03_n > 0"),
    "orig_vel_amt_log": "log1p(orig_vel_amt_sum)",
}

# Account activity in the short and mid windows.
RECENT_VELOCITY = {
    "orig_vel5_op03_log": "log1p(orig_vel5_op03_n)",
    "dest_vel5_amt_log": "log1p(dest_vel5_amt_sum)",
    "dest_vel5_op03_log": "log1p(dest_vel5_op03_n)",
    "dest_vel10_amt_log": "log1p(dest_vel10_amt_sum)",
    "dest_vel10_op03_log": "log1p(dest_vel10_op03_n)",
}

# The sender's average transfers per active period, and its short-window count relative to that average.
DENSITY = {
    "orig_op03_per_period": clipped_ratio(
        "orig_op03_n", "orig_op03_active_periods", 0, 20
    ),
    "orig_op03_burst_ratio": clipped_ratio(
        "orig_vel5_op03_n", "orig_op03_per_period", 0, 10
    ),
}

# The receiver's outgoing activity, which can indicate a money mule forwarding funds.
MULE_INDICATORS = {
    "dest_as_orig_log": "log1p(dest_as_orig_n)",
    "dest_mule_ratio": safe_divide("dest_as_orig_n", "dest_as_orig_n + dest_all_n"),
    "dest_as_orig_sum_log": "log1p(dest_as_orig_sum)",
    "dest_relay_score": clip("dest_as_orig_log * dest_vol_op03_log", 0, 25),
}

# Interaction terms for features that are more predictive in combination.
_SPENDS_OVER_HALF = flag("amt_ratio_orig > 0.5")
INTERACTIONS = {
    "drain_to_new": "orig_drained * dest_is_new",
    "drain_to_newpair": "orig_drained * pair_is_new",
    "high_ratio_newdest": f"{_SPENDS_OVER_HALF} * dest_is_new",
    "exceed_and_newpair": "pair_exceeds_max * pair_is_new",
    "bal_z_x_ratio": clip("bal_z_clean_orig * amt_ratio_orig", -10, 10),
    "vel_x_drain": "orig_vel_op03_n * orig_drained",
    "new_dest_vel_burst": "dest_is_new * orig_vel_op03_log",
    "large_to_mule": f"{_SPENDS_OVER_HALF} * dest_mule_ratio",
    "burst_drain": "orig_vel5_op03_n * orig_drained",
    "new_dest_burst5": "dest_is_new * orig_vel5_op03_log",
}


def receiver_fraud_rate_formulas(settings: Settings) -> dict[str, str]:
    """Return formulas for the receiver's fraud rate and count. Smoothing stops a single fraud giving a 100% rate."""
    rate = smoothed_rate(
        "dest_fraud_count_op03", "dest_fraud_n_op03", "prior", settings.smoothing
    )
    return {
        "dest_fraud_rate_op03": rate,
        "dest_fraud_count_log": "log1p(dest_fraud_count_op03)",
    }


def acceleration_formulas(settings: Settings) -> dict[str, str]:
    """Return formulas for the ratio of velocity in a shorter window to a longer one. Constant velocity gives 1."""
    long_to_short_ratio = double_literal(settings.long_window / settings.short_window)
    long_to_mid_ratio = double_literal(settings.long_window / settings.mid_window)
    mid_to_short_ratio = double_literal(settings.mid_window / settings.short_window)
    return {
        "orig_burst_accel": clipped_ratio(
            "orig_vel5_op03_n", f"orig_vel_op03_n / {long_to_short_ratio}", 0, 10
        ),
        "dest_burst_accel": clipped_ratio(
            "dest_vel5_op03_n", f"dest_vel_op03_n / {long_to_short_ratio}", 0, 10
        ),
        "dest_recv_accel": clipped_ratio(
            "dest_vel5_amt_sum", f"dest_vel_amt_sum / {long_to_short_ratio}", 0, 10
        ),
        "dest_accel_10_20": clipped_ratio(
            "dest_vel10_amt_sum", f"dest_vel_amt_sum / {long_to_mid_ratio}", 0, 4
        ),
        "dest_accel_5_10": clipped_ratio(
            "dest_vel5_amt_sum", f"dest_vel10_amt_sum / {mid_to_short_ratio}", 0, 4
        ),
    }


def all_formulas(settings: Settings) -> dict[str, str]:
    """Return all feature formulas in dependency order."""
    return {
        **BALANCE_CHECKS,
        **MAGNITUDES,
        **NOVELTY,
        **receiver_fraud_rate_formulas(settings),
        **ZSCORES,
        **AMOUNT_VS_HISTORY,
        **VOLUME,
        **NETWORK,
        **PAIR_DEVIATION,
        **LONG_VELOCITY,
        **RECENT_VELOCITY,
        **acceleration_formulas(settings),
        **DENSITY,
        **MULE_INDICATORS,
        **INTERACTIONS,
    }
