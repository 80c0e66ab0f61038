"""Data quality checks for transaction tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    lower,
    struct,
    trim,
    try_divide,
)

from txrisk.settings import Settings
from txrisk.sources.schemas import LABEL, MONEY_COLUMNS, PAIR_KEY


def count_defects(
    transactions_df: DataFrame, input_name: str, settings: Settings
) -> DataFrame:
    """Report each `defect` in prepared transactions with its row count, `share` of rows and, if labelled, `frauds`.

    The library never cleans these defects, and strings are compared exactly. A misspelt operation is therefore never
    scored, and a whitespace-padded account is treated as a different account. This report quantifies the impact.
    """
    conditions = _build_defect_conditions(settings)
    defect_metrics = [
        struct(
            lit(input_name).alias("input"),
            lit(defect).alias("defect"),
            count_if(condition).alias("n"),
            try_divide(count_if(condition), count("*")).alias("share"),
            _count_frauds_if(condition, transactions_df).alias("frauds"),
        )
        for defect, condition in conditions.items()
    ]
    return transactions_df.agg(array(*defect_metrics).alias("counts")).select(
        inline("counts")
    )


def _build_defect_conditions(settings: Settings) -> dict[str, Column]:
    operation = col("operation")
    amount = col("amount")
    origin, destination = map(col, PAIR_KEY)
    return {
        "missing_operation": _is_blank(operation),
        "misspelt_risk_operation": ~col("is_risk")
        & (lower(trim(operation)) == settings.risk_operation.lower()),
        "missing_account": _is_blank(origin) | _is_blank(destination),
        "padded_account": (trim(origin) != origin) | (trim(destination) != destination),
        "self_transfer": origin == destination,
        "missing_amount": amount.isNull(),
        "amount_not_positive": amount <= 0,
        "missing_balance": greatest(
            *[isnull(name) for name in MONEY_COLUMNS if name != "amount"]
        ),
    }


def _is_blank(column: Column) -> Column:
    return column.isNull() | (column == "")


def _count_frauds_if(condition: Column, transactions_df: DataFrame) -> Column:
    return (
        count_if(condition & (col(LABEL) == 1))
        if LABEL in transactions_df.columns
        else lit(None).cast("long")
    )
