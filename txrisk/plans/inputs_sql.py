"""DuckDB SQL for the prepared inputs.

Each `*_sql` module holds reference queries for the jobs in the corresponding module. The queries assume the default
settings and favour simplicity over scalability. Tests compare job output against them. Tables use their input names.
"""

from txrisk.sources.schemas import MONEY_COLUMNS


def prepare_transactions_sql(table: str) -> str:
    """Build a subquery that replaces NaN with null in the money columns and adds a `risk` flag for the risk segment."""
    money_exprs = ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
        for name in MONEY_COLUMNS
    )
    return f"(SELECT * REPLACE ({money_exprs}), operation IS NOT DISTINCT FROM 'op_03' AS risk FROM {table})"


HISTORY_CTE = f"history AS {prepare_transactions_sql('tx_history')}"

TRANSACTION_COLUMNS = """
    id, period, operation, amount, origin_account, origin_balance_before, origin_balance_after,
    destination_account, destination_balance_before, destination_balance_after, fraud_flag"""

CURRENT_VERSIONS = "(SELECT * FROM tx_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_id DESC) = 1)"

MERGED_HISTORY = f"""(
    SELECT {TRANSACTION_COLUMNS}, 'kept' AS action FROM tx_history WHERE id NOT IN (SELECT id FROM tx_feed)
    UNION ALL
    SELECT {TRANSACTION_COLUMNS}, CASE WHEN id IN (SELECT id FROM tx_history) THEN 'updated' ELSE 'inserted' END
    FROM {CURRENT_VERSIONS})"""

FOLD_CUTS = "(VALUES (75), (85), (95)) AS cuts(cut)"
