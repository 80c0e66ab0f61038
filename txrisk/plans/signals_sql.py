"""DuckDB SQL equivalents of the feature group jobs."""

from txrisk.plans.feature_tables_sql import FEATURE_CTES, WITH_SCORING_FEATURES
from txrisk.plans.inputs_sql import HISTORY_CTE

_WITH_HISTORY_FEATURES = f"WITH {HISTORY_CTE}, subject AS (SELECT *, false AS own FROM history), {FEATURE_CTES}"

LEDGER_CONSISTENCY = f"""{_WITH_HISTORY_FEATURES}
SELECT id, mismatch_orig, mismatch_orig_log, mismatch_dest, net_flow_norm, orig_neg_after, orig_zero_after,
       orig_drained, exceeds_orig, dest_zero_before, dest_zero_after, dest_bal_decrease
FROM features"""

MAGNITUDES_AND_RATIOS = f"""{_WITH_HISTORY_FEATURES}
SELECT id, amount_log, orig_bal_log, dest_bal_log, amt_ratio_orig, amt_ratio_dest, balance_ratio FROM features"""

NOVELTY_FLAGS = f"""{WITH_SCORING_FEATURES}
SELECT id, orig_is_new, dest_is_new, orig_no_clean_hist, dest_no_clean_hist FROM features"""

SMOOTHED_TARGET_RATE = f"""{WITH_SCORING_FEATURES}
SELECT id, dest_fraud_rate_op03, dest_fraud_count_log FROM features"""

PROFILE_ZSCORES = f"""{WITH_SCORING_FEATURES}
SELECT id, amt_z_clean_orig, amt_z_all_orig, amt_z_all_dest, amt_z_op03_orig, bal_z_clean_orig FROM features"""

AMOUNT_VS_HISTORY = f"""{WITH_SCORING_FEATURES}
SELECT id, amt_pct_clean_max, amt_pct_op03_max, amt_vs_q75_clean, amt_vs_q75_op03 FROM features"""

ACTIVITY_VOLUME = f"""{WITH_SCORING_FEATURES}
SELECT id, orig_vol_clean_log, dest_vol_clean_log, orig_vol_op03_log, dest_vol_op03_log, orig_tenure_log
FROM features"""

NETWORK_DIVERSITY = f"""{WITH_SCORING_FEATURES}
SELECT id, orig_net_log, dest_net_log, dest_origs_op03_log, dest_avg_op03_per_orig FROM features"""

PAIR_DEVIATION = f"""{WITH_SCORING_FEATURES}
SELECT id, pair_is_new, pair_amt_z, pair_exceeds_max FROM features"""

VELOCITY_LONG_FEATURES = f"""{WITH_SCORING_FEATURES}
SELECT id, orig_vel_op03_log, dest_vel_op03_log, orig_vel_ratio, dest_vel_ratio, orig_vel_active, dest_vel_active,
       orig_vel_amt_log
FROM features"""

VELOCITY_RECENT_FEATURES = f"""{WITH_SCORING_FEATURES}
SELECT id, orig_vel5_op03_log, dest_vel5_amt_log, dest_vel5_op03_log, dest_vel10_amt_log, dest_vel10_op03_log
FROM features"""

BURST_ACCELERATION = f"""{WITH_SCORING_FEATURES}
SELECT id, orig_burst_accel, dest_burst_accel, dest_recv_accel, dest_accel_10_20, dest_accel_5_10 FROM features"""

ACTIVITY_DENSITY = f"""{WITH_SCORING_FEATURES}
SELECT id, orig_op03_per_period, orig_op03_burst_ratio FROM features"""

MULE_SIGNALS = f"""{WITH_SCORING_FEATURES}
SELECT id, dest_as_orig_log, dest_mule_ratio, dest_as_orig_sum_log, dest_relay_score FROM features"""

RISK_INTERACTIONS = f"""{WITH_SCORING_FEATURES}
SELECT id, drain_to_new, drain_to_newpair, high_ratio_newdest, exceed_and_newpair, bal_z_x_ratio, vel_x_drain,
       new_dest_vel_burst, large_to_mule, burst_drain, new_dest_burst5
FROM features"""

RISKIEST_RECEIVER_TRANSFERS = f"""{WITH_SCORING_FEATURES}
SELECT id, (row_number() OVER (ORDER BY dest_fraud_rate_op03 DESC, id))::INTEGER AS place, destination_account,
       dest_fraud_rate_op03, orig_drained
FROM features QUALIFY place <= 20"""
