"""DuckDB SQL equivalents of the exact (non-approximate) profile jobs."""

from txrisk.plans.inputs_sql import (
    HISTORY_CTE,
    MERGED_HISTORY,
    prepare_transactions_sql,
)

_HISTORY_WITH_AGE = (
    "(SELECT *, max(period::BIGINT) OVER () - period AS age FROM history)"
)


def _stable_mean(column: str, condition: str = "true") -> str:
    """Return SQL for a mean that is exact when all values are equal, where `avg` can introduce floating-point error."""
    return f"""CASE WHEN count(DISTINCT {column}) FILTER ({condition}) = 1 THEN max({column}) FILTER ({condition})
            ELSE avg({column}) FILTER ({condition}) END"""


# The sender, receiver and pair profile queries expect a relation named `history` to be in scope.
SENDER_PROFILES = f"""
SELECT origin_account,
       count(amount) FILTER (NOT risk) AS orig_clean_n,
       {_stable_mean("amount", "NOT risk")} AS orig_clean_mean,
       coalesce(stddev_samp(amount) FILTER (NOT risk), 0) AS orig_clean_std,
       max(amount) FILTER (NOT risk) AS orig_clean_max,
       quantile_cont(amount, 0.75) FILTER (NOT risk) AS orig_clean_q75,
       {_stable_mean("origin_balance_before", "NOT risk")} AS orig_clean_bal_mean,
       coalesce(stddev_samp(origin_balance_before) FILTER (NOT risk), 0) AS orig_clean_bal_std,
       count(amount) AS orig_all_n,
       {_stable_mean("amount")} AS orig_all_mean,
       coalesce(stddev_samp(amount), 0) AS orig_all_std,
       coalesce(sum(amount), 0) AS orig_all_sum,
       coalesce(sum(amount * amount), 0) AS orig_all_sumsq,
       max(period) - min(period) AS orig_tenure,
       count(DISTINCT destination_account) AS orig_n_unique_dests,
       count(amount) FILTER (risk) AS orig_op03_n,
       {_stable_mean("amount", "risk")} AS orig_op03_mean,
       coalesce(stddev_samp(amount) FILTER (risk), 0) AS orig_op03_std,
       coalesce(sum(amount) FILTER (risk), 0) AS orig_op03_sum,
       coalesce(sum(amount * amount) FILTER (risk), 0) AS orig_op03_sumsq,
       max(amount) FILTER (risk) AS orig_op03_max,
       quantile_cont(amount, 0.75) FILTER (risk) AS orig_op03_q75,
       count(DISTINCT period) FILTER (risk) AS orig_op03_active_periods,
       count(amount) FILTER (age < 20) AS orig_vel_n,
       count(DISTINCT operation) FILTER (age < 20) AS orig_vel_n_ops,
       coalesce(sum(amount) FILTER (age < 20), 0) AS orig_vel_amt_sum,
       count(amount) FILTER (age < 20 AND risk) AS orig_vel_op03_n,
       coalesce(sum(amount) FILTER (age < 20 AND risk), 0) AS orig_vel_op03_sum,
       count(amount) FILTER (age < 5 AND risk) AS orig_vel5_op03_n
FROM {_HISTORY_WITH_AGE} WHERE origin_account IS NOT NULL GROUP BY origin_account"""

RECEIVER_PROFILES = f"""
SELECT destination_account,
       count(amount) FILTER (NOT risk) AS dest_clean_n,
       {_stable_mean("amount", "NOT risk")} AS dest_clean_mean,
       coalesce(stddev_samp(amount) FILTER (NOT risk), 0) AS dest_clean_std,
       {_stable_mean("destination_balance_before", "NOT risk")} AS dest_clean_bal_mean,
       count(amount) AS dest_all_n,
       {_stable_mean("amount")} AS dest_all_mean,
       coalesce(stddev_samp(amount), 0) AS dest_all_std,
       coalesce(sum(amount), 0) AS dest_all_sum,
       coalesce(sum(amount * amount), 0) AS dest_all_sumsq,
       {_stable_mean("destination_balance_before")} AS dest_all_bal_mean,
       coalesce(stddev_samp(destination_balance_before), 0) AS dest_all_bal_std,
       coalesce(sum(destination_balance_before), 0) AS dest_all_bal_sum,
       coalesce(sum(destination_balance_before * destination_balance_before), 0) AS dest_all_bal_sumsq,
       count(DISTINCT origin_account) AS dest_n_unique_origs,
       count(amount) FILTER (risk) AS dest_op03_n,
       {_stable_mean("amount", "risk")} AS dest_op03_mean,
       coalesce(stddev_samp(amount) FILTER (risk), 0) AS dest_op03_std,
       coalesce(sum(amount) FILTER (risk), 0) AS dest_op03_sum,
       coalesce(sum(amount * amount) FILTER (risk), 0) AS dest_op03_sumsq,
       {_stable_mean("destination_balance_before", "risk")} AS dest_op03_bal_mean,
       count(DISTINCT origin_account) FILTER (risk) AS dest_n_unique_origs_op03,
       count(amount) FILTER (age < 20) AS dest_vel_n,
       coalesce(sum(amount) FILTER (age < 20), 0) AS dest_vel_amt_sum,
       count(amount) FILTER (age < 20 AND risk) AS dest_vel_op03_n,
       coalesce(sum(amount) FILTER (age < 10), 0) AS dest_vel10_amt_sum,
       count(amount) FILTER (age < 10 AND risk) AS dest_vel10_op03_n,
       count(amount) FILTER (age < 5) AS dest_vel5_n,
       coalesce(sum(amount) FILTER (age < 5), 0) AS dest_vel5_amt_sum,
       count(amount) FILTER (age < 5 AND risk) AS dest_vel5_op03_n,
       count(*) FILTER (risk AND fraud_flag = 1) AS dest_fraud_count_op03,
       count(*) FILTER (risk) AS dest_fraud_n_op03
FROM {_HISTORY_WITH_AGE} WHERE destination_account IS NOT NULL GROUP BY destination_account"""

PAIR_PROFILES = f"""
SELECT origin_account, destination_account,
       count(amount) AS pair_n,
       {_stable_mean("amount")} AS pair_amt_mean,
       coalesce(stddev_samp(amount), 0) AS pair_amt_std,
       coalesce(sum(amount), 0) AS pair_amt_sum,
       coalesce(sum(amount * amount), 0) AS pair_amt_sumsq,
       max(amount) AS pair_amt_max
FROM history WHERE risk AND origin_account IS NOT NULL AND destination_account IS NOT NULL
GROUP BY origin_account, destination_account"""

ORIGIN_PROFILE_TABLE = f"WITH {HISTORY_CTE} {SENDER_PROFILES}"
DEST_PROFILE_TABLE = f"WITH {HISTORY_CTE} {RECEIVER_PROFILES}"
PAIR_PROFILE_TABLE = f"WITH {HISTORY_CTE} {PAIR_PROFILES}"
REFRESH_PAIR_PROFILES = (
    f"WITH history AS {prepare_transactions_sql(MERGED_HISTORY)} {PAIR_PROFILES}"
)

KNOWN_ACCOUNTS = f"""
WITH {HISTORY_CTE}
SELECT account,
       EXISTS (FROM history WHERE origin_account = account) AS is_origin,
       EXISTS (FROM history WHERE destination_account = account) AS is_dest,
       EXISTS (FROM history WHERE origin_account = account AND NOT risk) AS is_clean_origin,
       EXISTS (FROM history WHERE destination_account = account AND NOT risk) AS is_clean_dest
FROM (SELECT origin_account AS account FROM history UNION SELECT destination_account FROM history)
WHERE account IS NOT NULL"""
