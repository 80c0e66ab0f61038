"""Leave-one-out and point-in-time training features that guard against data leakage."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from txrisk.features import leave_one_out, point_in_time, signals
from txrisk.features.profiles import HistoryProfiles
from txrisk.features.table import add_features
from txrisk.operators.segments import filter_labelled_risk
from txrisk.plans.inputs import read_history
from txrisk.settings import DEFAULT_SETTINGS, Settings


def leave_one_out_moments(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute leave-one-out count, mean and stddev by sender, receiver and pair for each historical risk row."""
    return _build_leave_one_out_features(
        spark, data_dir, settings, leave_one_out.MOMENT_COLUMNS
    )


def leave_one_out_target_rate(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the receiver's leave-one-out fraud counts and smoothed fraud rate for each historical risk row."""
    names = [
        *leave_one_out.LABEL_COUNT_COLUMNS,
        *signals.receiver_fraud_rate_formulas(settings),
    ]
    return _build_leave_one_out_features(spark, data_dir, settings, names)


def leave_one_out_velocity_network(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute leave-one-out account velocity and distinct counterparty counts for each historical risk row."""
    profiles = HistoryProfiles(read_history(spark, data_dir, settings), settings)
    return leave_one_out.compute_velocity_and_network(profiles).select(
        "id", *leave_one_out.VELOCITY_AND_NETWORK_COLUMNS
    )


def point_in_time_velocity(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute account velocity for each historical risk row over trailing windows that exclude its own period."""
    return point_in_time.compute_past_velocity(
        read_history(spark, data_dir, settings), settings
    )


def point_in_time_target_rate(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each historical risk row's receiver fraud rate from earlier periods only, to avoid target leakage."""
    return point_in_time.compute_past_fraud_rate(
        read_history(spark, data_dir, settings), settings
    )


def _build_leave_one_out_features(
    spark: SparkSession, data_dir: str, settings: Settings, names: Collection[str]
) -> DataFrame:
    history = read_history(spark, data_dir, settings)
    profiles = HistoryProfiles(history, settings)
    features = add_features(
        filter_labelled_risk(history),
        profiles,
        settings,
        names,
        leave_one_out.LeaveOneOutSpec(),
    )
    return features.select("id", *names)
