"""DuckDB reference queries for the feature tables."""

from txrisk.plans.inputs_sql import HISTORY_CTE, prepare_transactions_sql
from txrisk.plans.profiles_sql import PAIR_PROFILES, RECEIVER_PROFILES, SENDER_PROFILES


def _log1p(value: str) -> str:
    return f"CASE WHEN {value} > -1 THEN ln(1 + {value}) END"


def _flag(condition: str) -> str:
    return f"coalesce({condition}, false)::INTEGER"


def _clip(value: str, low: int, high: int) -> str:
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def _clipped_ratio(numerator: str, denominator: str, low: int, high: int) -> str:
    return _clip(f"({numerator}) / nullif({denominator} + 1e-6, 0)", low, high)


def _zscore(value: str, prefix: str) -> str:
    return _clipped_ratio(f"{value} - {prefix}_mean", f"{prefix}_std", -5, 5)


def _leave_one_out_moments(
    prefix: str, n: str, x: str = "amount", fallback: str = "median_amount"
) -> str:
    mean = f"(({prefix}_sum - {x}) / ({n} - 1))"
    variance = (
        f"(({prefix}_sumsq - {x} * {x} - ({n} - 1) * ({mean} * {mean})) / ({n} - 2))"
    )
    unchanged = (
        f"NOT own OR {n} > 1 AND {prefix}_std = 0 AND {prefix}_mean = amount"
        if x == "amount"
        else "NOT own"
    )
    return f"""
        CASE WHEN {unchanged} THEN {prefix}_mean WHEN {n} < 2 THEN {fallback} ELSE {mean} END AS {prefix}_mean,
        CASE WHEN {unchanged} THEN {prefix}_std WHEN {n} < 3 OR {variance} < 0 THEN 0 ELSE sqrt({variance}) END
            AS {prefix}_std"""


def _leave_one_out_counts(*count_cols: str) -> str:
    return ", ".join(f"greatest({n} - own::INTEGER, 0) AS {n}" for n in count_cols)


def _double_array(names: str) -> str:
    return f"[{', '.join(f'{name}::DOUBLE' for name in names.split())}]"


_TRANSACTION_INPUTS = """
    amount origin_balance_before origin_balance_after destination_balance_before destination_balance_after
    mismatch_orig mismatch_orig_log mismatch_dest orig_neg_after dest_zero_before orig_zero_after dest_zero_after
    orig_drained dest_bal_decrease amount_log orig_bal_log dest_bal_log amt_ratio_orig amt_ratio_dest exceeds_orig
    net_flow_norm balance_ratio orig_is_new dest_is_new orig_no_clean_hist dest_no_clean_hist"""

_PROFILE_GROUPS = {
    "orig_clean": "n mean std max q75 bal_mean bal_std",
    "dest_clean": "n mean std bal_mean",
    "orig_all": "n mean std sum sumsq",
    "orig_tenure": "",
    "dest_all": "n mean std sum sumsq bal_mean bal_std bal_sum bal_sumsq",
    "orig_n_unique_dests": "",
    "dest_n_unique_origs": "",
    "orig_op03": "n mean std sum sumsq max q75 active_periods",
    "dest_op03": "n mean std sum sumsq bal_mean",
    "dest_n_unique_origs_op03": "",
    "dest_as_orig_n": "",
    "dest_as_orig_sum": "",
    "orig_vel": "n n_ops amt_sum op03_n op03_sum",
    "dest_vel": "n amt_sum op03_n",
    "dest_vel10": "amt_sum op03_n",
    "orig_vel5_op03_n": "",
    "dest_vel5": "n amt_sum op03_n",
    "dest_fraud_count_op03": "",
    "dest_fraud_n_op03": "",
    **dict.fromkeys(
        "pair_n pair_amt_mean pair_amt_std pair_amt_sum pair_amt_sumsq pair_amt_max".split(),
        "",
    ),
}
_COLUMNS_BY_GROUP = {
    group: " ".join(f"{group}_{suffix}" for suffix in suffixes.split()) or group
    for group, suffixes in _PROFILE_GROUPS.items()
}
_PROFILE_COLUMNS = " ".join(_COLUMNS_BY_GROUP.values())

_SIGNAL_COLUMNS = """
    dest_fraud_rate_op03 dest_fraud_count_log amt_z_clean_orig amt_z_all_orig amt_z_all_dest amt_z_op03_orig
    bal_z_clean_orig amt_pct_clean_max amt_pct_op03_max amt_vs_q75_clean amt_vs_q75_op03 orig_vol_clean_log
    dest_vol_clean_log orig_vol_op03_log dest_vol_op03_log orig_tenure_log orig_net_log dest_net_log pair_is_new
    pair_amt_z pair_exceeds_max orig_vel_op03_log dest_vel_op03_log orig_vel_ratio dest_vel_ratio orig_vel_active
    dest_vel_active orig_vel_amt_log orig_vel5_op03_log dest_vel5_amt_log dest_vel5_op03_log orig_burst_accel
    dest_burst_accel dest_recv_accel orig_op03_per_period orig_op03_burst_ratio dest_as_orig_log dest_mule_ratio
    dest_as_orig_sum_log dest_relay_score drain_to_new drain_to_newpair high_ratio_newdest exceed_and_newpair
    bal_z_x_ratio vel_x_drain new_dest_vel_burst large_to_mule burst_drain new_dest_burst5 dest_origs_op03_log
    dest_avg_op03_per_orig dest_vel10_amt_log dest_vel10_op03_log dest_accel_10_20 dest_accel_5_10"""

_MEDIAN_IMPUTED_COLUMNS = """
    orig_clean_mean orig_clean_max orig_clean_q75 dest_clean_mean orig_all_mean dest_all_mean orig_op03_mean
    dest_op03_mean pair_amt_mean""".split()
_IMPUTED_PROFILE_COLUMNS = ", ".join(
    f"coalesce({name}, {'median_amount' if name in _MEDIAN_IMPUTED_COLUMNS else 0}) AS {name}"
    for name in _PROFILE_COLUMNS.split()
)

# CTEs that compute `features` for the `subject` rows from `history`. `own` marks subject rows that are also in `history`.
FEATURE_CTES = f"""
senders AS ({SENDER_PROFILES}),
enriched AS (
    SELECT * REPLACE ({_IMPUTED_PROFILE_COLUMNS})
    FROM subject
    CROSS JOIN (SELECT median(amount) AS median_amount, avg(fraud_flag) FILTER (risk) AS prior FROM history)
    LEFT JOIN senders USING (origin_account)
    LEFT JOIN ({RECEIVER_PROFILES}) USING (destination_account)
    LEFT JOIN (SELECT origin_account AS destination_account, orig_all_n AS dest_as_orig_n,
                      orig_all_sum AS dest_as_orig_sum FROM senders) USING (destination_account)
    LEFT JOIN ({PAIR_PROFILES}) USING (origin_account, destination_account)),
corrected AS (
    SELECT * REPLACE (
               {_leave_one_out_moments("orig_all", "orig_all_n")},
               {_leave_one_out_moments("dest_all", "dest_all_n")},
               {_leave_one_out_moments("dest_all_bal", "dest_all_n", "destination_balance_before", "0")},
               {_leave_one_out_moments("orig_op03", "orig_op03_n")},
               {_leave_one_out_moments("dest_op03", "dest_op03_n")},
               {_leave_one_out_moments("pair_amt", "pair_n")},
               {_leave_one_out_counts("orig_all_n", "dest_all_n", "orig_op03_n", "dest_op03_n", "pair_n", "dest_fraud_n_op03")},
               greatest(dest_fraud_count_op03 - CASE WHEN own THEN fraud_flag ELSE 0 END, 0) AS dest_fraud_count_op03),
           amount AS a, origin_balance_before AS ob, origin_balance_after AS oa,
           destination_balance_before AS db, destination_balance_after AS da
    FROM enriched),
basic AS (
    SELECT *,
           abs(ob - oa - a) AS mismatch_orig,
           {_log1p("abs(ob - oa - a)")} AS mismatch_orig_log,
           abs(da - db - a) AS mismatch_dest,
           ((oa - ob) + (da - db)) / nullif(a + 1e-6, 0) AS net_flow_norm,
           {_flag("oa < 0")} AS orig_neg_after,
           {_flag("oa = 0")} AS orig_zero_after,
           {_flag("oa < 1e-2 * abs(ob) + 1e-6")} AS orig_drained,
           {_flag("a > ob")} AS exceeds_orig,
           {_flag("db = 0")} AS dest_zero_before,
           {_flag("da < 1")} AS dest_zero_after,
           {_flag("da < db")} AS dest_bal_decrease,
           {_log1p("a")} AS amount_log,
           sign(ob) * ln(1 + abs(ob)) AS orig_bal_log,
           ln(1 + abs(db)) AS dest_bal_log,
           {_clipped_ratio("a", "abs(ob)", 0, 10)} AS amt_ratio_orig,
           {_clipped_ratio("a", "abs(db)", 0, 10)} AS amt_ratio_dest,
           {_clipped_ratio("db", "abs(ob)", -10, 10)} AS balance_ratio,
           (NOT EXISTS (FROM history h WHERE h.origin_account = c.origin_account))::INTEGER AS orig_is_new,
           (NOT EXISTS (FROM history h WHERE h.destination_account = c.destination_account))::INTEGER AS dest_is_new,
           (NOT EXISTS (FROM history h WHERE h.origin_account = c.origin_account AND NOT h.risk))::INTEGER
               AS orig_no_clean_hist,
           (NOT EXISTS (FROM history h WHERE h.destination_account = c.destination_account AND NOT h.risk))::INTEGER
               AS dest_no_clean_hist,
           (dest_fraud_count_op03 + 10 * prior) / (dest_fraud_n_op03 + 10) AS dest_fraud_rate_op03,
           ln(1 + dest_fraud_count_op03) AS dest_fraud_count_log,
           {_zscore("a", "orig_clean")} AS amt_z_clean_orig,
           {_zscore("a", "orig_all")} AS amt_z_all_orig,
           {_zscore("a", "dest_all")} AS amt_z_all_dest,
           {_zscore("a", "orig_op03")} AS amt_z_op03_orig,
           {_zscore("ob", "orig_clean_bal")} AS bal_z_clean_orig,
           {_clipped_ratio("a", "orig_clean_max", 0, 5)} AS amt_pct_clean_max,
           {_clipped_ratio("a", "orig_op03_max", 0, 5)} AS amt_pct_op03_max,
           {_flag("a > orig_clean_q75")} AS amt_vs_q75_clean,
           {_flag("a > orig_op03_q75")} AS amt_vs_q75_op03,
           ln(1 + orig_clean_n) AS orig_vol_clean_log,
           ln(1 + dest_clean_n) AS dest_vol_clean_log,
           ln(1 + orig_op03_n) AS orig_vol_op03_log,
           ln(1 + dest_op03_n) AS dest_vol_op03_log,
           ln(1 + orig_tenure) AS orig_tenure_log,
           ln(1 + orig_n_unique_dests) AS orig_net_log,
           ln(1 + dest_n_unique_origs) AS dest_net_log,
           ln(1 + dest_n_unique_origs_op03) AS dest_origs_op03_log,
           {_clipped_ratio("dest_op03_n", "dest_n_unique_origs_op03", 0, 20)} AS dest_avg_op03_per_orig,
           {_flag("pair_n = 0")} AS pair_is_new,
           {_zscore("a", "pair_amt")} AS pair_amt_z,
           {_flag("a > pair_amt_max")} AS pair_exceeds_max,
           ln(1 + orig_vel_op03_n) AS orig_vel_op03_log,
           ln(1 + dest_vel_op03_n) AS dest_vel_op03_log,
           least(orig_vel_op03_n / (orig_op03_n + 1e-6), 1) AS orig_vel_ratio,
           least(dest_vel_op03_n / (dest_op03_n + 1e-6), 1) AS dest_vel_ratio,
           {_flag("orig_vel_op03_n > 0")} AS orig_vel_active,
           {_flag("dest_vel_op03_n > 0")} AS dest_vel_active,
           {_log1p("orig_vel_amt_sum")} AS orig_vel_amt_log,
           ln(1 + orig_vel5_op03_n) AS orig_vel5_op03_log,
           {_log1p("dest_vel5_amt_sum")} AS dest_vel5_amt_log,
           ln(1 + dest_vel5_op03_n) AS dest_vel5_op03_log,
           {_log1p("dest_vel10_amt_sum")} AS dest_vel10_amt_log,
           ln(1 + dest_vel10_op03_n) AS dest_vel10_op03_log,
           {_clipped_ratio("orig_vel5_op03_n", "orig_vel_op03_n / 4", 0, 10)} AS orig_burst_accel,
           {_clipped_ratio("dest_vel5_op03_n", "dest_vel_op03_n / 4", 0, 10)} AS dest_burst_accel,
           {_clipped_ratio("dest_vel5_amt_sum", "dest_vel_amt_sum / 4", 0, 10)} AS dest_recv_accel,
           {_clipped_ratio("dest_vel10_amt_sum", "dest_vel_amt_sum / 2", 0, 4)} AS dest_accel_10_20,
           {_clipped_ratio("dest_vel5_amt_sum", "dest_vel10_amt_sum / 2", 0, 4)} AS dest_accel_5_10,
           {_clipped_ratio("orig_op03_n", "orig_op03_active_periods", 0, 20)} AS orig_op03_per_period,
           ln(1 + dest_as_orig_n) AS dest_as_orig_log,
           dest_as_orig_n / (dest_as_orig_n + dest_all_n + 1e-6) AS dest_mule_ratio,
           {_log1p("dest_as_orig_sum")} AS dest_as_orig_sum_log,
           least(ln(1 + dest_as_orig_n) * ln(1 + dest_op03_n), 25) AS dest_relay_score
    FROM corrected c),
features AS (
    SELECT *,
           {_clipped_ratio("orig_vel5_op03_n", "orig_op03_per_period", 0, 10)} AS orig_op03_burst_ratio,
           orig_drained * dest_is_new AS drain_to_new,
           orig_drained * pair_is_new AS drain_to_newpair,
           {_flag("amt_ratio_orig > 0.5")} * dest_is_new AS high_ratio_newdest,
           pair_exceeds_max * pair_is_new AS exceed_and_newpair,
           {_clip("bal_z_clean_orig * amt_ratio_orig", -10, 10)} AS bal_z_x_ratio,
           orig_vel_op03_n * orig_drained AS vel_x_drain,
           dest_is_new * ln(1 + orig_vel_op03_n) AS new_dest_vel_burst,
           {_flag("amt_ratio_orig > 0.5")} * dest_mule_ratio AS large_to_mule,
           orig_vel5_op03_n * orig_drained AS burst_drain,
           dest_is_new * ln(1 + orig_vel5_op03_n) AS new_dest_burst5
    FROM basic)"""

PACKED_FEATURE_COLUMNS = f"{', '.join(_TRANSACTION_INPUTS.split())}, {_double_array(_PROFILE_COLUMNS)} AS profiles, {_double_array(_SIGNAL_COLUMNS)} AS signals"

WITH_SCORING_FEATURES = f"""
WITH {HISTORY_CTE},
subject AS (SELECT *, NULL::INTEGER AS fraud_flag, false AS own FROM {prepare_transactions_sql("tx_scoring")} WHERE risk),
{FEATURE_CTES}"""

WITH_TRAINING_FEATURES = f"WITH {HISTORY_CTE}, subject AS (SELECT *, true AS own FROM history WHERE risk), {FEATURE_CTES}"

_GROUPED_PROFILE_COLUMNS = ", ".join(
    group if names == group else f"{_double_array(names)} AS {group}"
    for group, names in _COLUMNS_BY_GROUP.items()
)
ENRICH_WITH_PROFILES = (
    f"{WITH_SCORING_FEATURES} SELECT id, {_GROUPED_PROFILE_COLUMNS} FROM enriched"
)

SCORING_FEATURE_TABLE = (
    f"{WITH_SCORING_FEATURES} SELECT id, {PACKED_FEATURE_COLUMNS} FROM features"
)

TRAINING_FEATURE_TABLE = f"{WITH_TRAINING_FEATURES} SELECT id, fraud_flag, {PACKED_FEATURE_COLUMNS} FROM features"

BACKTEST_FOLD_FEATURES = " UNION ALL ".join(f"""(
    WITH history AS (FROM {prepare_transactions_sql("tx_history")} WHERE period < {cut} - 15),
    subject AS (SELECT *, period < {cut} - 15 AS own FROM {prepare_transactions_sql("tx_history")} WHERE risk),
    {FEATURE_CTES}
    SELECT {cut} AS cut, id, CASE WHEN own THEN 'fit' WHEN period < {cut} THEN 'stop' ELSE 'validation' END AS role,
           fraud_flag, {PACKED_FEATURE_COLUMNS}
    FROM features)""" for cut in (75, 85, 95))

_MODEL_INPUTS = f"{_TRANSACTION_INPUTS} {_PROFILE_COLUMNS} {_SIGNAL_COLUMNS}"

FEATURE_MATRIX = f"""{WITH_SCORING_FEATURES}
SELECT id, [coalesce(input, -999)::FLOAT FOR input IN inputs] AS features,
       (len(inputs) - list_count(inputs))::INTEGER AS missing
FROM (SELECT id, {_double_array(_MODEL_INPUTS)} AS inputs FROM features)"""


def _feature_stats_sql(with_clause: str, prefix: str) -> str:
    return f"""(
    {with_clause}
    SELECT feature, count(*) - count(input) AS {prefix}_missing,
           min(input) AS {prefix}_min, avg(input) AS {prefix}_mean, max(input) AS {prefix}_max
    FROM (SELECT unnest({_MODEL_INPUTS.split()}) AS feature, unnest({_double_array(_MODEL_INPUTS)}) AS input FROM features)
    GROUP BY feature)"""


FEATURE_DRIFT_REPORT = f"""
SELECT * REPLACE (coalesce(train_missing, 0) AS train_missing, coalesce(score_missing, 0) AS score_missing)
FROM (SELECT unnest({_MODEL_INPUTS.split()}) AS feature)
LEFT JOIN {_feature_stats_sql(WITH_TRAINING_FEATURES, "train")} USING (feature)
LEFT JOIN {_feature_stats_sql(WITH_SCORING_FEATURES, "score")} USING (feature)"""
