"""DuckDB SQL equivalents of the streaming jobs' final output after the entire feed has been processed."""

from txrisk.plans.feature_tables_sql import FEATURE_CTES, PACKED_FEATURE_COLUMNS
from txrisk.plans.inputs_sql import (
    CURRENT_VERSIONS,
    HISTORY_CTE,
    MERGED_HISTORY,
    TRANSACTION_COLUMNS,
    prepare_transactions_sql,
)

STREAM_INGEST_FEED = f"""
SELECT {TRANSACTION_COLUMNS}, delivery_id, versions, first_received_at
FROM {CURRENT_VERSIONS}
JOIN (SELECT id, count(DISTINCT delivery_id) AS versions, min(received_at) AS first_received_at
      FROM tx_feed GROUP BY id) USING (id)"""

STREAM_RISK_FEATURES = f"""
WITH {HISTORY_CTE}, subject AS (SELECT DISTINCT *, false AS own FROM {prepare_transactions_sql("tx_feed")} WHERE risk), {FEATURE_CTES}
SELECT delivery_id, id, {PACKED_FEATURE_COLUMNS} FROM features"""

STREAM_DEST_VELOCITY = f"""
WITH versions AS {prepare_transactions_sql(CURRENT_VERSIONS)}
SELECT destination_account, cell.period,
       coalesce(sum(amount) FILTER (v.period > cell.period - 5), 0) AS dest_vel5_amt_sum,
       coalesce(sum(amount) FILTER (v.period > cell.period - 10), 0) AS dest_vel10_amt_sum,
       coalesce(sum(amount), 0) AS dest_vel_amt_sum,
       count(amount) FILTER (risk AND v.period > cell.period - 5) AS dest_vel5_op03_n,
       count(amount) FILTER (risk AND v.period > cell.period - 10) AS dest_vel10_op03_n,
       count(amount) FILTER (risk) AS dest_vel_op03_n
FROM (SELECT DISTINCT destination_account, period FROM versions) cell JOIN versions v USING (destination_account)
WHERE v.period BETWEEN cell.period - 19 AND cell.period
GROUP BY ALL"""

STREAM_ORIGIN_BURSTS = """
WITH sent AS (SELECT DISTINCT id, origin_account, period FROM tx_feed WHERE operation = 'op_03'),
starts AS (
    SELECT DISTINCT origin_account, period AS first_period FROM sent this
    WHERE NOT EXISTS (FROM sent WHERE origin_account = this.origin_account AND period = this.period - 1))
SELECT sent.origin_account, first_period, max(period) AS last_period, count(DISTINCT id) AS transfers
FROM sent ASOF JOIN starts ON sent.origin_account = starts.origin_account AND period >= first_period
GROUP BY ALL HAVING transfers >= 3"""

STREAM_DEST_FRAUD_RATE = f"""
WITH judged AS (FROM {MERGED_HISTORY} WHERE operation = 'op_03' AND fraud_flag IS NOT NULL)
SELECT destination_account, count(*) AS dest_fraud_n_op03, sum(fraud_flag)::BIGINT AS dest_fraud_count_op03,
       (sum(fraud_flag) + 10 * (SELECT avg(fraud_flag) FROM judged)) / (count(*) + 10) AS dest_fraud_rate_op03
FROM judged WHERE destination_account IS NOT NULL GROUP BY destination_account"""

STREAM_NEW_PAIRS = """
SELECT origin_account, destination_account, min(period) AS first_period, min(received_at) AS first_received_at,
       (NOT EXISTS (FROM tx_history h WHERE h.destination_account = f.destination_account))::INTEGER AS dest_is_new
FROM tx_feed f
WHERE operation = 'op_03' AND origin_account IS NOT NULL AND destination_account IS NOT NULL
  AND NOT EXISTS (FROM tx_history h WHERE h.operation = 'op_03' AND h.origin_account = f.origin_account
                                      AND h.destination_account = f.destination_account)
GROUP BY origin_account, destination_account"""
