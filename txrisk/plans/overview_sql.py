"""DuckDB SQL equivalents of the overview jobs."""

from txrisk.plans.inputs_sql import FOLD_CUTS, HISTORY_CTE, prepare_transactions_sql

DATASET_SUMMARY = """
SELECT (SELECT count(*) FROM tx_history WHERE operation = 'op_03') AS history_risk_rows,
       (SELECT count(*) FROM tx_scoring WHERE operation = 'op_03') AS scoring_risk_rows,
       (SELECT avg(fraud_flag) FROM tx_history WHERE operation = 'op_03') AS base_rate,
       (SELECT max(period) FROM tx_history) AS last_history_period,
       (SELECT min(period) FROM tx_scoring) AS first_scoring_period,
       (SELECT max(period) FROM tx_scoring) AS last_scoring_period"""

HISTORY_GLOBALS = f"""
WITH {HISTORY_CTE}
SELECT median(amount) AS median_amount, max(period) AS last_period, avg(fraud_flag) FILTER (risk) AS prior
FROM history"""

LABEL_RATE_BY_OPERATION = """
SELECT operation, count(*) AS n, sum(fraud_flag)::BIGINT AS positives, avg(fraud_flag) AS rate,
       sum(fraud_flag) / nullif((SELECT sum(fraud_flag) FROM tx_history), 0) AS share
FROM tx_history GROUP BY operation"""

_DEFECT_CONDITIONS = {
    "missing_operation": "coalesce(operation, '') = ''",
    "misspelt_risk_operation": "operation <> 'op_03' AND regexp_full_match(operation, '(?i) *op_03 *')",
    "missing_account": "concat_ws('', origin_account) = '' OR concat_ws('', destination_account) = ''",
    "padded_account": "regexp_matches(origin_account, '^ | $') OR regexp_matches(destination_account, '^ | $')",
    "self_transfer": "origin_account = destination_account",
    "missing_amount": "amount IS NULL",
    "amount_not_positive": "NOT amount > 0",
    "missing_balance": """
        (origin_balance_before + origin_balance_after + destination_balance_before + destination_balance_after)
        IS NULL""",
}
INPUT_QUALITY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS input, '{defect}' AS defect, count(*) AS n,
           count(*) / nullif((SELECT count(*) FROM {table}), 0) AS share, {fraud_count_expr}::BIGINT AS frauds
    FROM {prepare_transactions_sql(table)} WHERE {condition}"""
    for table, fraud_count_expr in (
        ("tx_history", "coalesce(sum(fraud_flag), 0)"),
        ("tx_scoring", "NULL"),
    )
    for defect, condition in _DEFECT_CONDITIONS.items()
)

SEGMENT_SPLIT = """
SELECT id, period, CASE WHEN operation = 'op_03' THEN 'risk' ELSE 'clean' END AS segment,
       CASE WHEN age < 5 THEN 5 WHEN age < 10 THEN 10 WHEN age < 20 THEN 20 END AS recent_window
FROM (SELECT *, max(period::BIGINT) OVER () - period AS age FROM tx_history)"""

TEMPORAL_FOLDS = f"""
SELECT cut, id, period,
       CASE WHEN period < cut - 15 THEN 'fit' WHEN period < cut THEN 'stop' ELSE 'validation' END AS role,
       operation IS NOT DISTINCT FROM 'op_03' AS modelled
FROM tx_history, {FOLD_CUTS}"""

CLASS_WEIGHTS = """
SELECT id, fraud_flag, CASE WHEN fraud_flag = 1 THEN (1 - rate) / rate ELSE 1 END AS weight
FROM (SELECT *, avg(fraud_flag) OVER () AS rate FROM tx_history WHERE operation = 'op_03')"""
