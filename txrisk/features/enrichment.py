"""Enrich transactions with account profiles."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from txrisk.features import catalog
from txrisk.features.profiles import (
    DESTINATION_SPEC,
    ORIGIN_SPEC,
    PAIR_SPEC,
    Profiles,
    ProfileSpec,
)
from txrisk.functions.formulas import double_literal
from txrisk.operators.joins import HotKeys, find_hot_keys, salted_join, salted_join_all
from txrisk.sources.schemas import DESTINATION

# Statistics computed over the full history and shared by all accounts.
GLOBAL_STAT_COLUMNS = ("median_amount", "prior")


def join_profiles(
    df: DataFrame,
    profiles: Profiles,
    columns: Collection[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left join the profile columns listed in `columns`, with nulls for unmatched keys. No rows are dropped or duplicated.

    Runs one join per join key, narrowest profile first, to minimise the columns carried through later shuffles.
    If `hot_keys` is not provided, `df` is scanned to detect them.
    """
    lookups = _get_profiles_by_join_key(profiles, columns)
    if not lookups:
        return df
    hot_keys = hot_keys or find_hot_keys(df, lookups)
    for join_keys, lookup_df in lookups.items():
        df = salted_join(df, lookup_df, join_keys, hot=hot_keys)
    return df


def join_fold_profiles(
    df: DataFrame, profiles_by_cut: Mapping[int, Profiles], columns: Collection[str]
) -> DataFrame:
    """Join profiles for multiple folds, returning each row once per fold with that fold's `cut` and global statistics.

    All folds are joined together on each join key, and rows are exploded by fold only after the last shuffle.
    """
    fold_lookups = [
        _get_profiles_by_join_key(profiles, columns)
        for profiles in profiles_by_cut.values()
    ]
    input_cols, hot_keys, profile_cols = (
        df.columns,
        find_hot_keys(df, fold_lookups[0]),
        [],
    )
    for join_keys, first_fold_df in fold_lookups[0].items():
        value_cols = [name for name in first_fold_df.columns if name not in join_keys]
        lookup_dfs = [
            lookups[join_keys].selectExpr(
                *join_keys, *[f"{name} AS fold{i}_{name}" for name in value_cols]
            )
            for i, lookups in enumerate(fold_lookups)
        ]
        df, profile_cols = (
            salted_join_all(df, lookup_dfs, join_keys, hot=hot_keys),
            profile_cols + value_cols,
        )

    def build_struct_fields(fold_idx: int, cut: int) -> str:
        global_stat_exprs = [
            f"{double_literal(getattr(profiles_by_cut[cut], name))} AS {name}"
            for name in GLOBAL_STAT_COLUMNS
        ]
        return ", ".join(
            [
                f"{cut} AS cut",
                *global_stat_exprs,
                *[f"fold{fold_idx}_{name} AS {name}" for name in profile_cols],
            ]
        )

    structs = ", ".join(
        f"struct({build_struct_fields(i, cut)})"
        for i, cut in enumerate(profiles_by_cut)
    )
    return df.selectExpr(*input_cols, f"inline(array({structs}))")


def _get_profiles_by_join_key(
    profiles: Profiles, columns: Collection[str]
) -> dict[tuple[str, ...], DataFrame]:
    lookups = {
        PAIR_SPEC.keys: _select_profile_columns(profiles, PAIR_SPEC, columns),
        ORIGIN_SPEC.keys: _select_profile_columns(profiles, ORIGIN_SPEC, columns),
        DESTINATION_SPEC.keys: _build_destination_lookup(profiles, columns),
    }
    return {
        join_keys: lookup_df
        for join_keys, lookup_df in lookups.items()
        if lookup_df is not None
    }


def _select_profile_columns(
    profiles: Profiles, spec: ProfileSpec, columns: Collection[str]
) -> DataFrame | None:
    selected_cols = [name for name in spec.statistics if name in columns]
    return profiles.table(spec, selected_cols) if selected_cols else None


def _build_destination_lookup(
    profiles: Profiles, columns: Collection[str]
) -> DataFrame | None:
    """Combine each account's incoming and outgoing statistics in one lookup, avoiding a fourth join on the transactions."""
    incoming_df = _select_profile_columns(profiles, DESTINATION_SPEC, columns)
    source_by_alias = {
        alias: source
        for alias, source in catalog.DESTINATION_AS_ORIGIN.items()
        if alias in columns
    }
    if not source_by_alias:
        return incoming_df
    outgoing_df = profiles.table(ORIGIN_SPEC, source_by_alias.values()).toDF(
        DESTINATION, *source_by_alias
    )
    return (
        outgoing_df
        if incoming_df is None
        else incoming_df.join(outgoing_df, DESTINATION, "full")
    )
