"""Definitions of the profile statistics for senders, receivers and sender-receiver pairs.

A statistic aggregates one column over a key's history rows, filtered by a scope (a SQL predicate). Counts exclude
null amounts. "degree" counts distinct counterparties; "distinct" counts the distinct values of a low-cardinality
column, such as the period.
"""

from typing import NamedTuple

from txrisk.sources.schemas import DESTINATION, LABEL, ORIGIN

# Scope predicates. For every account, the velocity windows end at the latest period of the full history.
ALL_SCOPE = "true"
RISK_SCOPE = "is_risk"
CLEAN_SCOPE = "NOT is_risk"
LONG = "in_long_window"
MID = "in_mid_window"
SHORT = "in_short_window"
LONG_RISK, MID_RISK, SHORT_RISK = (
    f"{window} AND {RISK_SCOPE}" for window in (LONG, MID, SHORT)
)


class Statistic(NamedTuple):
    kind: str
    scope: str
    column: str = "amount"


def _build_statistics(
    prefix: str, kinds: str, scope: str, column: str = "amount"
) -> dict[str, Statistic]:
    return {
        f"{prefix}_{kind}": Statistic(kind, scope, column) for kind in kinds.split()
    }


ORIGIN_PROFILE = {
    **_build_statistics("orig_clean", "n mean std max q75", CLEAN_SCOPE),
    **_build_statistics(
        "orig_clean_bal", "mean std", CLEAN_SCOPE, "origin_balance_before"
    ),
    **_build_statistics("orig_all", "n mean std sum sumsq", ALL_SCOPE),
    "orig_tenure": Statistic("span", ALL_SCOPE, "period"),
    "orig_n_unique_dests": Statistic("degree", ALL_SCOPE, DESTINATION),
    **_build_statistics("orig_op03", "n mean std sum sumsq max q75", RISK_SCOPE),
    "orig_op03_active_periods": Statistic("distinct", RISK_SCOPE, "period"),
    "orig_vel_n": Statistic("n", LONG),
    "orig_vel_n_ops": Statistic("distinct", LONG, "operation"),
    "orig_vel_amt_sum": Statistic("sum", LONG),
    **_build_statistics("orig_vel_op03", "n sum", LONG_RISK),
    "orig_vel5_op03_n": Statistic("n", SHORT_RISK),
}

DESTINATION_PROFILE = {
    **_build_statistics("dest_clean", "n mean std", CLEAN_SCOPE),
    "dest_clean_bal_mean": Statistic("mean", CLEAN_SCOPE, "destination_balance_before"),
    **_build_statistics("dest_all", "n mean std sum sumsq", ALL_SCOPE),
    **_build_statistics(
        "dest_all_bal", "mean std sum sumsq", ALL_SCOPE, "destination_balance_before"
    ),
    "dest_n_unique_origs": Statistic("degree", ALL_SCOPE, ORIGIN),
    **_build_statistics("dest_op03", "n mean std sum sumsq", RISK_SCOPE),
    "dest_op03_bal_mean": Statistic("mean", RISK_SCOPE, "destination_balance_before"),
    "dest_n_unique_origs_op03": Statistic("degree", RISK_SCOPE, ORIGIN),
    "dest_vel_n": Statistic("n", LONG),
    "dest_vel_amt_sum": Statistic("sum", LONG),
    "dest_vel_op03_n": Statistic("n", LONG_RISK),
    "dest_vel10_amt_sum": Statistic("sum", MID),
    "dest_vel10_op03_n": Statistic("n", MID_RISK),
    "dest_vel5_n": Statistic("n", SHORT),
    "dest_vel5_amt_sum": Statistic("sum", SHORT),
    "dest_vel5_op03_n": Statistic("n", SHORT_RISK),
    "dest_fraud_count_op03": Statistic("sum", RISK_SCOPE, LABEL),
    "dest_fraud_n_op03": Statistic("n", RISK_SCOPE, LABEL),
}

PAIR_PROFILE = {
    "pair_n": Statistic("n", RISK_SCOPE),
    **_build_statistics("pair_amt", "mean std sum sumsq max", RISK_SCOPE),
}

# A receiver's outgoing activity is looked up in its own sender profile.
DESTINATION_AS_ORIGIN = {
    "dest_as_orig_n": "orig_all_n",
    "dest_as_orig_sum": "orig_all_sum",
}

# Whether a known account has any clean rows. After a join, null means the account does not appear in the history.
ORIGIN_PRESENCE = {"orig_has_clean": Statistic("any", ALL_SCOPE, CLEAN_SCOPE)}
DESTINATION_PRESENCE = {"dest_has_clean": Statistic("any", ALL_SCOPE, CLEAN_SCOPE)}

# For accounts without history, these columns default to the global median amount; all others default to 0.
_MEDIAN_IMPUTED_COLUMNS = (
    "orig_clean_mean",
    "orig_clean_max",
    "orig_clean_q75",
    "dest_clean_mean",
    "orig_all_mean",
    "dest_all_mean",
    "orig_op03_mean",
    "dest_op03_mean",
    "pair_amt_mean",
)

# Order of the profile columns in the model input. Each entry is a column name or the prefix of a group of columns.
_PROFILE_GROUP_ORDER = """
    orig_clean dest_clean orig_all orig_tenure dest_all orig_n_unique_dests dest_n_unique_origs
    orig_op03 dest_op03 dest_n_unique_origs_op03 dest_as_orig_n dest_as_orig_sum
    orig_vel dest_vel dest_vel10 orig_vel5_op03_n dest_vel5 dest_fraud_count_op03 dest_fraud_n_op03
    pair_n pair_amt_mean pair_amt_std pair_amt_sum pair_amt_sumsq pair_amt_max
""".split()
_PROFILE_NAMES = [
    *ORIGIN_PROFILE,
    *DESTINATION_PROFILE,
    *DESTINATION_AS_ORIGIN,
    *PAIR_PROFILE,
]

PROFILE_GROUPS = {
    entry: (
        [entry]
        if entry in _PROFILE_NAMES
        else [name for name in _PROFILE_NAMES if name.startswith(f"{entry}_")]
    )
    for entry in _PROFILE_GROUP_ORDER
}
PROFILE_COLUMNS = tuple(name for group in PROFILE_GROUPS.values() for name in group)


def get_default_expr(name: str) -> str:
    """Return the SQL expression for a profile column's default value, used for accounts without history."""
    return "median_amount" if name in _MEDIAN_IMPUTED_COLUMNS else "0"
