"""Jobs that build the full feature tables.

Stored tables have one named column per feature. The returned views pack the profile values and signals into arrays,
in the order defined by `txrisk.features.layout`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txrisk.features import catalog, layout
from txrisk.features.correlations import pairwise_correlations
from txrisk.features.drift import build_drift_report
from txrisk.features.leave_one_out import LeaveOneOutSpec
from txrisk.features.profiles import HistoryProfiles
from txrisk.features.table import (
    add_features,
    build_fold_features,
    build_training_and_scoring_features,
)
from txrisk.operators.segments import filter_labelled_risk
from txrisk.plans.inputs import read_history, read_scoring
from txrisk.settings import DEFAULT_SETTINGS, Settings
from txrisk.sources.schemas import LABEL
from txrisk.sources.store import TableStore

_TRAINING_COLUMNS = ("id", LABEL, *layout.MODEL_INPUTS)


def enrich_with_profiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join sender, receiver and pair profiles to each new risk transaction, with defaults for unknown accounts."""
    return layout.pack_profile_groups(
        _build_scoring_features(spark, data_dir, settings, catalog.PROFILE_COLUMNS),
        ["id"],
    )


def scoring_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store all features for the new risk transactions, computed from the full history."""
    features = _build_scoring_features(spark, data_dir, settings).selectExpr(
        "id", *layout.MODEL_INPUTS
    )
    return layout.pack_features(
        TableStore(spark, out_dir).replace("scoring_features", features), ["id"]
    )


def training_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the training set: all features for the labelled risk rows in history, using leave-one-out statistics."""
    features = _build_training_features(spark, data_dir, settings)
    stored = TableStore(spark, out_dir).replace(
        "training_features", features.selectExpr(*_TRAINING_COLUMNS)
    )
    return layout.pack_features(stored, ["id", LABEL])


def backtest_fold_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the features for every backtest fold, using only profiles computed from that fold's fit split."""
    features = build_fold_features(
        read_history(spark, data_dir, settings), settings.cuts, settings
    )
    return layout.pack_features(features, ["cut", "id", "role", LABEL])


def feature_matrix(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assemble dense float32 feature vectors for the new risk transactions, in training column order."""
    features = _build_scoring_features(spark, data_dir, settings)
    return layout.assemble_features(
        features, layout.get_common_inputs(_TRAINING_COLUMNS, features.columns), ["id"]
    )


def feature_drift_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each feature between training and scoring rows to detect drift in production."""
    history = read_history(spark, data_dir, settings)
    scoring = read_scoring(spark, data_dir, settings)
    return build_drift_report(
        build_training_and_scoring_features(history, scoring, settings),
        layout.MODEL_INPUTS,
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Correlate all features and the label over the training set to find redundant or constant features."""
    return pairwise_correlations(
        _build_training_features(spark, data_dir, settings),
        [*layout.MODEL_INPUTS, LABEL],
    )


def _build_training_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    history = read_history(spark, data_dir, settings)
    profiles = HistoryProfiles(history, settings).materialize()
    return add_features(
        filter_labelled_risk(history), profiles, settings, exclusion=LeaveOneOutSpec()
    )


def _build_scoring_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    names: Sequence[str] = layout.MODEL_INPUTS,
) -> DataFrame:
    profiles = HistoryProfiles(
        read_history(spark, data_dir, settings), settings
    ).materialize()
    return add_features(
        read_scoring(spark, data_dir, settings).filter("is_risk"),
        profiles,
        settings,
        names,
    )
