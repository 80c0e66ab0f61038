"""Build the model feature table from transactions and profiles."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from txrisk.features import catalog
from txrisk.features.enrichment import (
    GLOBAL_STAT_COLUMNS,
    join_fold_profiles,
    join_profiles,
)
from txrisk.features.layout import MODEL_INPUTS
from txrisk.features.leave_one_out import LeaveOneOutSpec, build_correction_formulas
from txrisk.features.profiles import HistoryProfiles, Profiles
from txrisk.features.signals import all_formulas
from txrisk.functions.formulas import double_literal
from txrisk.operators.segments import (
    FIT,
    SCORE,
    STOP,
    VALIDATION,
    fold_role,
    has_fold_role,
    filter_labelled_risk,
)
from txrisk.parallel import map_concurrently
from txrisk.settings import Settings

FIT_LEAVE_ONE_OUT = LeaveOneOutSpec(f"role = '{FIT}'")

_IDENTIFIER_PATTERN = re.compile(r"\w+")


def add_features(
    df: DataFrame,
    profiles: Profiles,
    settings: Settings,
    feature_names: Iterable[str] = MODEL_INPUTS,
    exclusion: LeaveOneOutSpec | None = None,
) -> DataFrame:
    """Add the requested feature columns to prepared transactions.

    Only the profile statistics those features depend on are computed and joined. A row's features are independent of
    the other rows in `df`. Pass `exclusion` to apply leave-one-out corrections if some rows are also part of the
    history used to build the profiles.
    """
    feature_exprs = _build_feature_expressions(settings, exclusion)
    input_cols = df.columns
    formulas = {
        name: feature_exprs[name] for name in feature_names if name not in input_cols
    }
    referenced_names = set(_IDENTIFIER_PATTERN.findall(" ".join(formulas.values())))
    constants = {
        name: double_literal(getattr(profiles, name))
        for name in GLOBAL_STAT_COLUMNS
        if name in referenced_names
    }
    select_exprs = [
        f"{_inline_references(formula, constants)} AS {name}"
        for name, formula in formulas.items()
    ]
    hot_keys = profiles.busiest_keys() if exclusion else None
    return join_profiles(df, profiles, referenced_names, hot_keys).selectExpr(
        *input_cols, *select_exprs
    )


def build_fold_features(
    history: DataFrame,
    cutoff: int | Sequence[int],
    settings: Settings,
    roles: Sequence[str] = (FIT, STOP, VALIDATION),
) -> DataFrame:
    """Build all features, plus `cut` and `role`, for the risk rows with one of `roles` in the fold at `cutoff`.

    Profiles are built from the fit split only, so later rows cannot leak into any other row's features. Given
    multiple cutoffs, return the rows of all their folds, computed with shared shuffles.
    """
    if isinstance(cutoff, Sequence):
        return _build_multi_fold_features(history, cutoff, settings, roles)
    fold_df = get_fold_risk_rows(history, cutoff, settings, roles)
    return add_features(
        fold_df,
        build_fold_profiles(history, cutoff, settings),
        settings,
        exclusion=FIT_LEAVE_ONE_OUT,
    )


def build_training_and_scoring_features(
    history: DataFrame, scoring_df: DataFrame, settings: Settings
) -> DataFrame:
    """Build all features for the risk rows of `history` (role 'fit') and `scoring_df` (role 'score').

    Profiles cover the full history. Both inputs go through the same joins, so the profiles are shuffled only once.
    """
    combined_df = (
        filter_labelled_risk(history)
        .withColumn("role", lit(FIT))
        .unionByName(
            scoring_df.withColumn("role", lit(SCORE)), allowMissingColumns=True
        )
    )
    profiles = HistoryProfiles(history, settings).materialize()
    return add_features(
        combined_df.filter("is_risk"), profiles, settings, exclusion=FIT_LEAVE_ONE_OUT
    )


def build_fold_profiles(
    history: DataFrame, cutoff: int, settings: Settings
) -> Profiles:
    """Build profiles from the fit split of the fold at `cutoff`, including all operation types."""
    return HistoryProfiles(
        history.filter(has_fold_role([FIT], cutoff, settings)), settings
    ).materialize()


def get_fold_risk_rows(
    history: DataFrame, cutoff: int, settings: Settings, roles: Sequence[str]
) -> DataFrame:
    """Return the labelled risk rows with one of `roles` in the fold at `cutoff`."""
    fold_df = filter_labelled_risk(history).filter(
        has_fold_role(roles, cutoff, settings)
    )
    return fold_df.withColumns(
        {"cut": lit(cutoff), "role": fold_role(cutoff, settings)}
    )


def _build_multi_fold_features(
    history: DataFrame, cutoffs: Sequence[int], settings: Settings, roles: Sequence[str]
) -> DataFrame:
    fold_profiles = dict(
        map_concurrently(
            history.sparkSession,
            lambda cutoff: (cutoff, build_fold_profiles(history, cutoff, settings)),
            cutoffs,
        )
    )
    feature_exprs = _build_feature_expressions(settings, FIT_LEAVE_ONE_OUT)
    formulas = {
        name: feature_exprs[name]
        for name in MODEL_INPUTS
        if name not in history.columns
    }
    select_exprs = [f"{formula} AS {name}" for name, formula in formulas.items()]
    joined_df = join_fold_profiles(
        filter_labelled_risk(history),
        fold_profiles,
        set(_IDENTIFIER_PATTERN.findall(" ".join(formulas.values()))),
    )
    folds_df = joined_df.withColumn("role", fold_role(col("cut"), settings))
    has_requested_role = col("period").isNotNull() & col("role").isin(*roles)
    return folds_df.filter(has_requested_role).selectExpr(
        *history.columns, "cut", "role", *select_exprs
    )


def _build_feature_expressions(
    settings: Settings, exclusion: LeaveOneOutSpec | None
) -> dict[str, str]:
    """Express each feature over the joined columns: defaults, then leave-one-out corrections, then derived features.

    Fully inlined, the expressions form a single wide projection, which Spark's codegen splits into many small methods.
    Chained projections would be fused into one method too large for the JVM to optimise.
    """
    exprs = {
        name: f"coalesce({name}, {catalog.get_default_expr(name)})"
        for name in catalog.PROFILE_COLUMNS
    }
    if exclusion:
        exprs |= {
            name: _inline_references(
                f"IF({exclusion.rows}, {leave_one_out_expr}, {name})", exprs
            )
            for name, leave_one_out_expr in build_correction_formulas().items()
            if name in exclusion.values
        }
    for name, formula in all_formulas(settings).items():
        exprs[name] = _inline_references(formula, exprs)
    return exprs


def _inline_references(formula: str, exprs: Mapping[str, str]) -> str:
    return _IDENTIFIER_PATTERN.sub(
        lambda match: f"({exprs[match[0]]})" if match[0] in exprs else match[0], formula
    )
