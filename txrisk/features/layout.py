"""Column order of the 149 model inputs, and helpers for packing them into arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txrisk.features import catalog, signals
from txrisk.settings import DEFAULT_SETTINGS
from txrisk.sources.schemas import DESTINATION, LABEL, MONEY_COLUMNS, ORIGIN

# Fill value for missing inputs in the feature matrix, extreme enough for a tree to isolate it with a split.
MISSING_SENTINEL = -999.0

# Transaction-level features and account novelty flags, in model input order.
TRANSACTION_INPUTS = (
    *MONEY_COLUMNS,
    *"""
    mismatch_orig mismatch_orig_log mismatch_dest orig_neg_after dest_zero_before orig_zero_after dest_zero_after
    orig_drained dest_bal_decrease amount_log orig_bal_log dest_bal_log amt_ratio_orig amt_ratio_dest exceeds_orig
    net_flow_norm balance_ratio
    """.split(),
    *signals.NOVELTY,
)

# History-based signals follow the feature dictionary's order, except for these, which come last.
_TRAILING_SIGNALS = (
    "dest_origs_op03_log",
    "dest_avg_op03_per_orig",
    "dest_vel10_amt_log",
    "dest_vel10_op03_log",
    "dest_accel_10_20",
    "dest_accel_5_10",
)
SIGNALS = (
    *[
        name
        for name in signals.all_formulas(DEFAULT_SETTINGS)
        if name not in TRANSACTION_INPUTS + _TRAILING_SIGNALS
    ],
    *_TRAILING_SIGNALS,
)

MODEL_INPUTS = (*TRANSACTION_INPUTS, *catalog.PROFILE_COLUMNS, *SIGNALS)

# Identifier, label, time and metadata columns, excluded from the model inputs to prevent leakage and overfitting.
_NON_FEATURE_COLUMNS = {
    "id",
    "delivery_id",
    LABEL,
    "operation",
    "period",
    ORIGIN,
    DESTINATION,
    "is_risk",
    "cut",
    "role",
}


def pack_features(features_df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return a compact feature table with the profile columns and the signals packed into two arrays."""
    array_exprs = [
        f"{double_array_expr(catalog.PROFILE_COLUMNS)} AS profiles",
        f"{double_array_expr(SIGNALS)} AS signals",
    ]
    return features_df.selectExpr(*passthrough_cols, *TRANSACTION_INPUTS, *array_exprs)


def pack_profile_groups(
    enriched_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return the enriched rows with each group of related profile columns packed into one array."""
    group_exprs = [
        group if columns == [group] else f"array({', '.join(columns)}) AS {group}"
        for group, columns in catalog.PROFILE_GROUPS.items()
    ]
    return enriched_df.selectExpr(*passthrough_cols, *group_exprs)


def get_common_inputs(
    training_columns: Sequence[str], other_columns: Sequence[str]
) -> list[str]:
    """Return the model inputs present in both tables, in training order."""
    return [
        name
        for name in training_columns
        if name in other_columns and name not in _NON_FEATURE_COLUMNS
    ]


def assemble_features(
    features_df: DataFrame, feature_cols: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Assemble `feature_cols` into a single-precision `features` array, with a `missing` count for each row.

    Nulls, NaNs and absent columns are all filled with `MISSING_SENTINEL`.
    """
    available_cols = set(features_df.columns)
    cast_exprs = [
        f"CAST({name if name in available_cols else 'NULL'} AS FLOAT)"
        for name in feature_cols
    ]
    values_sql = ", ".join(
        f"IF({_is_missing_expr(expr)}, {MISSING_SENTINEL}F, {expr})"
        for expr in cast_exprs
    )
    missing_flags_sql = (
        f"array_remove(array({', '.join(map(_is_missing_expr, cast_exprs))}), false)"
    )
    return features_df.selectExpr(
        *passthrough_cols,
        f"array({values_sql}) AS features",
        f"size({missing_flags_sql}) AS missing",
    )


def double_array_expr(columns: Sequence[str]) -> str:
    """Return a SQL expression that packs `columns` into an array of doubles, converting NaN to null."""
    values_sql = ", ".join(
        f"IF(isnan({name}), NULL, CAST({name} AS DOUBLE))" for name in columns
    )
    return f"array({values_sql})"


def _is_missing_expr(value: str) -> str:
    return f"{value} IS NULL OR isnan({value})"
