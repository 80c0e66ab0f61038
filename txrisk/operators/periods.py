"""Per-period aggregates and rolling windows over account activity."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import bool_or, col, expr


def aggregate_by_period(transactions_df: DataFrame, account_column: str) -> DataFrame:
    """Aggregate prepared transactions by account and period, excluding null accounts.

    `amt_sum` is the total amount across all operations, `op03_n` counts the non-null amounts in the risk segment, and
    `has_risk` indicates whether the group has any risk row.
    """
    return (
        transactions_df.filter(col(account_column).isNotNull())
        .groupBy(account_column, "period")
        .agg(
            expr("coalesce(sum(amount), 0) AS amt_sum"),
            expr("count(amount) FILTER (WHERE is_risk) AS op03_n"),
            bool_or("is_risk").alias("has_risk"),
        )
    )


def period_window(
    account_column: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a per-account range window from `start_offset` to `end_offset` periods relative to the current one.

    Apply it to rows already aggregated by period, so that even a hot account has only one row per period.
    """
    return (
        Window.partitionBy(account_column)
        .orderBy(col("period").cast("long"))
        .rangeBetween(start_offset, end_offset)
    )
