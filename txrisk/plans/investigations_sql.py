"""DuckDB SQL equivalents of the fraud investigation jobs."""

from txrisk.plans.inputs_sql import HISTORY_CTE

_TRANSFER_CTES = f"{HISTORY_CTE}, transfers AS (FROM history WHERE origin_account <> destination_account AND amount > 0)"
_ONWARD_TRANSFER_CONDITION = "b.origin_account = a.destination_account AND b.period BETWEEN a.period AND a.period::BIGINT + 2"

MULE_PASS_THROUGH = f"""
WITH {_TRANSFER_CTES}
SELECT a.id, count(b.id) AS onward_n, coalesce(sum(b.amount), 0) AS onward_amount,
       min(b.period - a.period) AS first_delay, least(coalesce(sum(b.amount), 0) / a.amount, 1) AS pass_ratio
FROM transfers a LEFT JOIN transfers b ON {_ONWARD_TRANSFER_CONDITION}
WHERE a.risk GROUP BY a.id, a.amount"""

FRAUD_RINGS = """
WITH RECURSIVE links AS (FROM tx_history WHERE fraud_flag = 1 AND origin_account <> destination_account),
edges AS (SELECT origin_account AS a, destination_account AS b FROM links
          UNION SELECT destination_account, origin_account FROM links),
reach AS (SELECT a AS account, a AS member FROM edges
          UNION SELECT b, member FROM reach JOIN edges ON a = account AND member < b),
members AS (
    SELECT account, min(member) AS ring,
           (SELECT count(*) FROM links WHERE destination_account = account) AS frauds_received
    FROM reach GROUP BY account)
SELECT account, ring, count(*) OVER (PARTITION BY ring) AS ring_accounts,
       (sum(frauds_received) OVER (PARTITION BY ring))::BIGINT AS ring_frauds, frauds_received
FROM members"""

TRACE_STOLEN_FUNDS = f"""
WITH RECURSIVE {_TRANSFER_CTES},
trail(id, hops, source_id) USING KEY (id) AS (
    SELECT id, 0, id FROM transfers WHERE fraud_flag = 1
    UNION ALL
    SELECT b.id, min(trail.hops) + 1, min(trail.source_id)
    FROM trail JOIN transfers a USING (id) JOIN transfers b ON {_ONWARD_TRANSFER_CONDITION}
    WHERE b.amount BETWEEN 8e-1 * a.amount AND a.amount AND b.id NOT IN (SELECT id FROM recurring.trail)
    GROUP BY b.id)
FROM trail"""

_PROPAGATION_CTES = ",".join(f"""
step_{step + 1} AS MATERIALIZED (
    SELECT account, seed_risk,
           15e-2 * seed_risk + 85e-2 * (
               (SELECT coalesce(sum(payer.risk / payees), 0)
                FROM edges JOIN step_{step} payer ON payer.account = origin_account
                WHERE destination_account = this.account)
               + seed_risk * (SELECT coalesce(sum(risk), 0) FROM step_{step}
                              WHERE account NOT IN (SELECT origin_account FROM edges))) AS risk
    FROM step_{step} this)""" for step in range(10))

ACCOUNT_RISK_PROPAGATION = f"""
WITH links AS (FROM tx_history WHERE operation = 'op_03' AND origin_account <> destination_account),
edges AS (SELECT *, count(*) OVER (PARTITION BY origin_account) AS payees
          FROM (SELECT DISTINCT origin_account, destination_account FROM links)),
seeds AS (
    SELECT account,
           (SELECT count(*) FROM links WHERE destination_account = account AND fraud_flag = 1)
               / (SELECT greatest(count(*), 1) FROM links WHERE fraud_flag = 1) AS seed_risk
    FROM (SELECT origin_account AS account FROM edges UNION SELECT destination_account FROM edges)),
step_0 AS (SELECT *, seed_risk AS risk FROM seeds),
{_PROPAGATION_CTES}
FROM step_10"""
