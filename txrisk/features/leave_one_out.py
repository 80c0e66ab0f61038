"""Leave-one-out corrections that remove a training row's contribution from its profile statistics.

At scoring time a row is never part of its own history, so including it during training would cause train/serve skew.
Each correction subtracts the row from aggregates already joined to it, which avoids a self-join or a per-account
window. The trade-off is some floating-point cancellation: a corrected standard deviation is accurate to about 1e-7
times the largest value in its group.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, lit

from txrisk.features.catalog import get_default_expr
from txrisk.features.enrichment import join_profiles
from txrisk.features.profiles import HistoryProfiles
from txrisk.operators.joins import find_hot_keys, salted_join
from txrisk.operators.segments import in_last_periods
from txrisk.sources.schemas import LABEL, PAIR_KEY

# A sum of squared deviations below this fraction of the sum of squares is rounding error and is treated as zero.
# Otherwise it would depend on the input row order, as would the trees that split on it.
_ROUNDING_TOLERANCE = 4e-15


class _MomentSpec(NamedTuple):
    """The `<prefix>_mean`, `_std`, `_sum` and `_sumsq` columns, with their count (`size`) and source (`own`) columns."""

    prefix: str
    size: str
    own: str = "amount"


# Receiver balances have no count column of their own, so they reuse the receiver's amount count.
_MOMENT_SPECS = (
    _MomentSpec("orig_all", "orig_all_n"),
    _MomentSpec("dest_all", "dest_all_n"),
    _MomentSpec("dest_all_bal", "dest_all_n", "destination_balance_before"),
    _MomentSpec("orig_op03", "orig_op03_n"),
    _MomentSpec("dest_op03", "dest_op03_n"),
    _MomentSpec("pair_amt", "pair_n"),
)

MOMENT_COLUMNS = tuple(
    dict.fromkeys(
        name
        for prefix, count_col, _ in _MOMENT_SPECS
        for name in (count_col, f"{prefix}_mean", f"{prefix}_std")
    )
)
LABEL_COUNT_COLUMNS = ("dest_fraud_count_op03", "dest_fraud_n_op03")
VELOCITY_AND_NETWORK_COLUMNS = (
    "orig_n_unique_dests",
    "dest_n_unique_origs",
    "dest_n_unique_origs_op03",
    "orig_vel_op03_n",
    "orig_vel5_op03_n",
    "dest_vel_op03_n",
    "dest_vel5_op03_n",
)


class LeaveOneOutSpec(NamedTuple):
    """A SQL predicate matching the profiled history's own risk rows (`rows`), and the columns to correct (`values`)."""

    rows: str = "true"
    values: tuple[str, ...] = MOMENT_COLUMNS + LABEL_COUNT_COLUMNS


def build_correction_formulas() -> dict[str, str]:
    """Return SQL expressions that derive leave-one-out moments and label counts from the uncorrected aggregates.

    Unlabelled rows do not contribute to either label count, so nothing is subtracted from those counts for them.
    """
    formulas = {
        "dest_fraud_count_op03": f"greatest(dest_fraud_count_op03 - coalesce({LABEL}, 0), 0)",
        "dest_fraud_n_op03": f"greatest(dest_fraud_n_op03 - int({LABEL} IS NOT NULL), 0)",
    }
    for spec in _MOMENT_SPECS:
        formulas |= _leave_one_out_moments(spec)
    return formulas


def _leave_one_out_moments(spec: _MomentSpec) -> dict[str, str]:
    prefix, count_col, value_col = spec
    mean = f"(({prefix}_sum - {value_col}) / ({count_col} - 1))"
    sum_sq_dev = f"({prefix}_sumsq - {value_col} * {value_col} - ({count_col} - 1) * ({mean} * {mean}))"
    has_zero_variance = f"{sum_sq_dev} <= {_ROUNDING_TOLERANCE} * {prefix}_sumsq"
    if value_col == "amount":
        # If all amounts are equal, removing a row keeps the mean and zero variance, regardless of rounding in the sums.
        all_equal = f"{prefix}_std = 0 AND {prefix}_mean = amount"
        mean = f"IF({all_equal}, amount, {mean})"
        has_zero_variance = f"{all_equal} OR {has_zero_variance}"
    return {
        count_col: f"greatest({count_col} - 1, 0)",
        f"{prefix}_mean": f"IF({count_col} > 1, {mean}, {get_default_expr(f'{prefix}_mean')})",
        f"{prefix}_std": f"IF({count_col} > 2, IF({has_zero_variance}, 0, sqrt({sum_sq_dev} / ({count_col} - 2))), 0)",
    }


def compute_velocity_and_network(profiles: HistoryProfiles) -> DataFrame:
    """Return the profiled history's risk rows with leave-one-out velocity and distinct counterparty counts.

    A counterparty count is decremented only if the row is the only in-scope transaction between the two accounts.
    """
    history_df = profiles.history
    settings = profiles.settings
    pair_counts_df = (
        history_df.dropna(subset=PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("links"), count_if("is_risk").alias("risk_links"))
        .filter("risk_links = 1")
    )
    risk_df = history_df.filter("is_risk")
    enriched_df = salted_join(
        join_profiles(risk_df, profiles, VELOCITY_AND_NETWORK_COLUMNS),
        pair_counts_df,
        PAIR_KEY,
        hot=find_hot_keys(risk_df, [PAIR_KEY]),
    )

    def is_counted_in_window(window_size: int) -> Column:
        return col("amount").isNotNull() & in_last_periods(
            window_size, profiles.last_period
        )

    is_only_pair_txn = col("links").eqNullSafe(1)
    contributions = {
        "orig_n_unique_dests": is_only_pair_txn,
        "dest_n_unique_origs": is_only_pair_txn,
        "dest_n_unique_origs_op03": col("risk_links").eqNullSafe(1),
        "orig_vel_op03_n": is_counted_in_window(settings.long_window),
        "orig_vel5_op03_n": is_counted_in_window(settings.short_window),
        "dest_vel_op03_n": is_counted_in_window(settings.long_window),
        "dest_vel5_op03_n": is_counted_in_window(settings.short_window),
    }
    # `greatest` ignores nulls, so accounts without a profile also get 0.
    corrected_cols = {
        name: greatest(col(name) - contribution.cast("long"), lit(0))
        for name, contribution in contributions.items()
    }
    return enriched_df.withColumns(corrected_cols).drop("links", "risk_links")
