"""Incrementally update stored pair profiles from new and corrected transactions."""

from pyspark.sql import DataFrame

from txrisk.features.profiles import PAIR_SPEC, aggregate_profile
from txrisk.operators.versions import (
    upsert_deliveries,
    as_initial_versions,
    apply_changes_by_group,
)
from txrisk.sources.schemas import PAIR_KEY
from txrisk.sources.scratch import staging
from txrisk.sources.store import TableStore

# The latest version of every transaction that contributes, or previously contributed, to the pair profiles.
VERSIONS_TABLE = "pair_profile_versions"

# The current risk amounts by pair, and the resulting profiles. This job is the only writer of all three tables.
AMOUNTS_TABLE = "pair_profile_amounts"
REFRESHED_PROFILE_TABLE = "refreshed_pair_profile"


def refresh_pairs(store: TableStore, history: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply a prepared feed to the stored pair profiles and return them. Prepared `history` seeds an empty store.

    Only pairs that gain or lose a transaction are rewritten. They are recomputed from their current transactions,
    because a value cannot be retracted from a maximum, and subtracting it from a sum leaves floating-point error.
    """
    if VERSIONS_TABLE not in store:
        risk_df = history.filter("is_risk").select("id", "is_risk", "amount", *PAIR_KEY)
        with store.commit() as commit:
            commit.replace(VERSIONS_TABLE, as_initial_versions(risk_df), ["id"])
            commit.replace(
                AMOUNTS_TABLE,
                commit.read(VERSIONS_TABLE).drop("delivery_id").dropna(subset=PAIR_KEY),
                PAIR_KEY,
            )
            commit.replace(
                REFRESHED_PROFILE_TABLE,
                aggregate_profile(
                    commit.read(AMOUNTS_TABLE), PAIR_KEY, PAIR_SPEC.statistics
                ),
            )

    with staging(store.spark) as stage, store.commit() as commit:
        changes_df = upsert_deliveries(commit, VERSIONS_TABLE, feed, stage)
        affected_pairs_df = apply_changes_by_group(
            commit, AMOUNTS_TABLE, changes_df.filter("is_risk"), PAIR_KEY, stage
        )
        recomputed_df = stage(
            aggregate_profile(
                commit.read_matching(AMOUNTS_TABLE, affected_pairs_df),
                PAIR_KEY,
                PAIR_SPEC.statistics,
            )
        )
        commit.upsert(
            REFRESHED_PROFILE_TABLE,
            recomputed_df,
            PAIR_KEY,
            removed=affected_pairs_df.join(recomputed_df, list(PAIR_KEY), "left_anti"),
        )
    return store.read(REFRESHED_PROFILE_TABLE)
