"""DuckDB SQL equivalents of the leave-one-out and point-in-time feature jobs."""

from txrisk.plans.feature_tables_sql import WITH_TRAINING_FEATURES
from txrisk.plans.inputs_sql import HISTORY_CTE

_SAME_SENDER = "history other WHERE other.origin_account = this.origin_account"
_SAME_RECEIVER = (
    "history other WHERE other.destination_account = this.destination_account"
)

LEAVE_ONE_OUT_MOMENTS = f"""{WITH_TRAINING_FEATURES}
SELECT id, orig_all_n, orig_all_mean, orig_all_std, dest_all_n, dest_all_mean, dest_all_std, dest_all_bal_mean,
       dest_all_bal_std, orig_op03_n, orig_op03_mean, orig_op03_std, dest_op03_n, dest_op03_mean, dest_op03_std,
       pair_n, pair_amt_mean, pair_amt_std
FROM features"""

LEAVE_ONE_OUT_TARGET_RATE = f"""
WITH {HISTORY_CTE}
SELECT *,
       (dest_fraud_count_op03 + 10 * (SELECT avg(fraud_flag) FROM history WHERE risk)) / (dest_fraud_n_op03 + 10)
           AS dest_fraud_rate_op03,
       ln(1 + dest_fraud_count_op03) AS dest_fraud_count_log
FROM (SELECT id,
             count(*) FILTER (fraud_flag = 1 AND destination_account IS NOT NULL) OVER rest AS dest_fraud_count_op03,
             count(destination_account) OVER rest AS dest_fraud_n_op03
      FROM history WHERE risk
      WINDOW rest AS (PARTITION BY destination_account
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))"""

LEAVE_ONE_OUT_VELOCITY_NETWORK = f"""
WITH {HISTORY_CTE}
SELECT id,
       (SELECT count(DISTINCT destination_account) FROM {_SAME_SENDER} AND id <> this.id) AS orig_n_unique_dests,
       (SELECT count(DISTINCT origin_account) FROM {_SAME_RECEIVER} AND id <> this.id) AS dest_n_unique_origs,
       (SELECT count(DISTINCT origin_account) FROM {_SAME_RECEIVER} AND id <> this.id AND risk)
           AS dest_n_unique_origs_op03,
       (SELECT count(amount) FROM {_SAME_SENDER} AND id <> this.id AND risk AND period > latest - 20)
           AS orig_vel_op03_n,
       (SELECT count(amount) FROM {_SAME_SENDER} AND id <> this.id AND risk AND period > latest - 5)
           AS orig_vel5_op03_n,
       (SELECT count(amount) FROM {_SAME_RECEIVER} AND id <> this.id AND risk AND period > latest - 20)
           AS dest_vel_op03_n,
       (SELECT count(amount) FROM {_SAME_RECEIVER} AND id <> this.id AND risk AND period > latest - 5)
           AS dest_vel5_op03_n
FROM (SELECT *, (SELECT max(period) FROM history) AS latest FROM history WHERE risk) this"""


def _in_previous_periods(num_periods: int) -> str:
    return f"period BETWEEN this.period - {num_periods} AND this.period - 1"


POINT_IN_TIME_VELOCITY = f"""
WITH {HISTORY_CTE}
SELECT id,
       (SELECT count(amount) FROM {_SAME_SENDER} AND risk AND {_in_previous_periods(5)}) AS orig_prev5_op03_n,
       (SELECT count(amount) FROM {_SAME_SENDER} AND risk AND {_in_previous_periods(20)}) AS orig_prev20_op03_n,
       (SELECT coalesce(sum(amount), 0) FROM {_SAME_SENDER} AND {_in_previous_periods(20)}) AS orig_prev20_amt_sum,
       (SELECT count(amount) FROM {_SAME_RECEIVER} AND risk AND {_in_previous_periods(5)}) AS dest_prev5_op03_n,
       (SELECT count(amount) FROM {_SAME_RECEIVER} AND risk AND {_in_previous_periods(10)}) AS dest_prev10_op03_n,
       (SELECT count(amount) FROM {_SAME_RECEIVER} AND risk AND {_in_previous_periods(20)}) AS dest_prev20_op03_n,
       (SELECT coalesce(sum(amount), 0) FROM {_SAME_RECEIVER} AND {_in_previous_periods(5)}) AS dest_prev5_amt_sum,
       (SELECT coalesce(sum(amount), 0) FROM {_SAME_RECEIVER} AND {_in_previous_periods(10)}) AS dest_prev10_amt_sum,
       (SELECT coalesce(sum(amount), 0) FROM {_SAME_RECEIVER} AND {_in_previous_periods(20)}) AS dest_prev20_amt_sum
FROM history this WHERE risk"""

POINT_IN_TIME_TARGET_RATE = f"""
WITH {HISTORY_CTE}
SELECT *, (past_frauds + 10 * past_prior) / (past_n + 10) AS past_fraud_rate
FROM (SELECT id,
             (SELECT count(*) FROM {_SAME_RECEIVER} AND risk AND period < this.period) AS past_n,
             (SELECT count(*) FROM {_SAME_RECEIVER} AND risk AND period < this.period AND fraud_flag = 1)
                 AS past_frauds,
             (SELECT avg(fraud_flag) FROM history WHERE risk AND period < this.period) AS past_prior
      FROM history this WHERE risk)"""
