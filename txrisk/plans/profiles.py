"""Jobs that build and incrementally refresh account profiles."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from txrisk.features import catalog, sketches
from txrisk.features.profiles import (
    DESTINATION_SPEC,
    ORIGIN_SPEC,
    PAIR_SPEC,
    HistoryProfiles,
    ProfileSpec,
    get_account_roles,
)
from txrisk.features.refresh import refresh_pairs
from txrisk.operators.segments import prepare_transactions
from txrisk.plans.inputs import read_history
from txrisk.settings import DEFAULT_SETTINGS, Settings
from txrisk.sources.store import TableStore
from txrisk.sources.tables import read_table


def origin_profile_table(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each sender's clean-segment, overall and risk-segment statistics, distinct receiver count and velocity."""
    return _store_profile(
        spark, data_dir, out_dir, settings, ORIGIN_SPEC, catalog.ORIGIN_PROFILE
    )


def dest_profile_table(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each receiver's amount and balance statistics, distinct sender counts, velocity and fraud counts."""
    return _store_profile(
        spark,
        data_dir,
        out_dir,
        settings,
        DESTINATION_SPEC,
        catalog.DESTINATION_PROFILE,
    )


def pair_profile_table(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write risk-segment amount statistics for each directed sender-to-receiver pair."""
    return _store_profile(
        spark, data_dir, out_dir, settings, PAIR_SPEC, catalog.PAIR_PROFILE
    )


def refresh_pair_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update the stored pair profiles with the feed's new and corrected transactions.

    The first run bootstraps from `tx_history`; later runs with the same `out_dir` resume from the stored state.
    """
    feed = prepare_transactions(read_table(spark, data_dir, "tx_feed"), settings)
    return refresh_pairs(
        TableStore(spark, out_dir), read_history(spark, data_dir, settings), feed
    )


def known_accounts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List every account in the history with sender and receiver flags, both overall and outside the risk segment."""
    return get_account_roles(read_history(spark, data_dir, settings))


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each sender's upper quartiles and the overall median amount, with a rank error of at most 0.1%."""
    return sketches.amount_quantiles(read_history(spark, data_dir, settings))


def approx_account_degrees(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each account's distinct counterparty count in a single shuffle."""
    return sketches.account_degrees(read_history(spark, data_dir, settings))


def approx_window_senders(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each receiver's distinct sender count over short and long sliding windows."""
    return sketches.approx_distinct_senders_by_window(
        read_history(spark, data_dir, settings), settings
    )


def _store_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    settings: Settings,
    profile: ProfileSpec,
    names: Collection[str],
) -> DataFrame:
    profiles = HistoryProfiles(read_history(spark, data_dir, settings), settings)
    profile_table = TableStore(spark, out_dir).replace(
        profile.name, profiles.table(profile, profile.statistics)
    )
    return profile_table.selectExpr(*profile.keys, *names)
