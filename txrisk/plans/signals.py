"""Jobs that compute individual feature groups for analysis. Each computes only the profile statistics it needs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, desc, row_number

from txrisk.features import signals
from txrisk.features.profiles import HistoryProfiles
from txrisk.features.table import add_features
from txrisk.plans.inputs import read_history, read_scoring
from txrisk.settings import DEFAULT_SETTINGS, Settings
from txrisk.sources.schemas import DESTINATION


def ledger_consistency(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile each history row's balances with its amount, and flag drained, zero-balance and overdrawn accounts."""
    return _build_history_features(spark, data_dir, settings, signals.BALANCE_CHECKS)


def magnitudes_and_ratios(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute log transforms and ratios of the amount and balances for each history row."""
    return _build_history_features(spark, data_dir, settings, signals.MAGNITUDES)


def novelty_flags(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag risk-segment scoring rows whose sender or receiver has no history, or no clean-segment history, in that role."""
    return _build_scoring_features(spark, data_dir, settings, signals.NOVELTY)


def smoothed_target_rate(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each risk-segment scoring row's historical receiver fraud rate, smoothed toward the global prior."""
    return _build_scoring_features(
        spark, data_dir, settings, signals.receiver_fraud_rate_formulas(settings)
    )


def profile_zscores(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute amount and balance z-scores against the account profiles for each risk-segment scoring row."""
    return _build_scoring_features(spark, data_dir, settings, signals.ZSCORES)


def amount_vs_history(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each risk-segment scoring row's amount with the sender's historical maximum and upper quartile."""
    return _build_scoring_features(spark, data_dir, settings, signals.AMOUNT_VS_HISTORY)


def activity_volume(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute historical transaction volume and account tenure features for each risk-segment scoring row."""
    return _build_scoring_features(spark, data_dir, settings, signals.VOLUME)


def network_diversity(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute distinct counterparty features for each risk-segment scoring row, to detect high fan-in accounts."""
    return _build_scoring_features(spark, data_dir, settings, signals.NETWORK)


def pair_deviation(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each risk-segment scoring row with earlier transfers from the same sender to the same receiver."""
    return _build_scoring_features(spark, data_dir, settings, signals.PAIR_DEVIATION)


def velocity_long_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute account velocity over the long lookback window for each risk-segment scoring row."""
    return _build_scoring_features(spark, data_dir, settings, signals.LONG_VELOCITY)


def velocity_recent_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute account velocity over the two shorter lookback windows for each risk-segment scoring row."""
    return _build_scoring_features(spark, data_dir, settings, signals.RECENT_VELOCITY)


def burst_acceleration(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare recent with longer-term account velocity for each risk-segment scoring row."""
    return _build_scoring_features(
        spark, data_dir, settings, signals.acceleration_formulas(settings)
    )


def activity_density(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the sender's recent transfer count with its average per active period for each risk-segment scoring row."""
    return _build_scoring_features(spark, data_dir, settings, signals.DENSITY)


def mule_signals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute money mule indicators for each risk-segment scoring row from the receiver's outgoing activity."""
    return _build_scoring_features(spark, data_dir, settings, signals.MULE_INDICATORS)


def risk_interactions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute pairwise interactions of the drain, novelty, velocity and mule features for each risk-segment scoring row."""
    return _build_scoring_features(spark, data_dir, settings, signals.INTERACTIONS)


def riskiest_receiver_transfers(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 20,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top `places` risk-segment scoring rows, ranked by the receiver's historical fraud rate."""
    output_columns = [DESTINATION, "dest_fraud_rate_op03", "orig_drained"]
    sort_order = [desc("dest_fraud_rate_op03"), asc("id")]
    top_rows = (
        _build_scoring_features(spark, data_dir, settings, output_columns)
        .orderBy(*sort_order)
        .limit(places)
    )
    return top_rows.select(
        "id",
        row_number().over(Window.orderBy(*sort_order)).alias("place"),
        *output_columns
    )


def _build_history_features(
    spark: SparkSession, data_dir: str, settings: Settings, names: Collection[str]
) -> DataFrame:
    history = read_history(spark, data_dir, settings)
    return add_features(
        history, HistoryProfiles(history, settings), settings, names
    ).select("id", *names)


def _build_scoring_features(
    spark: SparkSession, data_dir: str, settings: Settings, names: Collection[str]
) -> DataFrame:
    profiles = HistoryProfiles(read_history(spark, data_dir, settings), settings)
    risk_rows = read_scoring(spark, data_dir, settings).filter("is_risk")
    return add_features(risk_rows, profiles, settings, names).select("id", *names)
