"""Jobs that evaluate two models from their logged scores, regardless of where the models were trained.

`learner_scores` holds both models' scores per backtest fold, and `staged_scores` holds their scores on each fold's
early-stopping split at successive tree counts. Labels come from the history table.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from txrisk.evaluation import blending, calibration, precision, score_log, stopping
from txrisk.evaluation.bootstrap import bootstrap_average_precision
from txrisk.operators.segments import FIT, STOP, VALIDATION
from txrisk.parallel import map_concurrently
from txrisk.plans.inputs import read_history
from txrisk.settings import DEFAULT_SETTINGS, Settings
from txrisk.sources.schemas import LABEL
from txrisk.sources.scratch import materialize
from txrisk.sources.store import TableStore
from txrisk.sources.tables import read_table, create_local_table

_FOLD_LEARNER_KEYS = ["cut", "learner"]


def average_precision(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each learner's exact average precision on each fold's validation rows, across all operation types."""
    scored = score_log.unpivot_learner_scores(
        _read_validation_scores(spark, data_dir, settings)
    )
    return _fill_missing_learners(
        precision.average_precision(scored, _FOLD_LEARNER_KEYS), settings
    )


def approx_average_precision(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate average precision to within 0.005, without shuffling or ranking every score."""
    scored = score_log.unpivot_learner_scores(
        _read_validation_scores(spark, data_dir, settings)
    )
    return _fill_missing_learners(
        precision.approximate_average_precision(scored, _FOLD_LEARNER_KEYS), settings
    )


def precision_recall_curve(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute precision and recall at every possible alert threshold, per fold and learner."""
    return precision.precision_recall_curve(
        score_log.unpivot_learner_scores(
            _read_validation_scores(spark, data_dir, settings)
        ),
        _FOLD_LEARNER_KEYS,
    )


def alert_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[int] = (25, 50, 75, 90),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find the threshold that maximizes recall for each minimum precision in `targets`, given in percent."""
    scored = score_log.unpivot_learner_scores(
        _read_validation_scores(spark, data_dir, settings)
    )
    return precision.find_operating_points(scored, _FOLD_LEARNER_KEYS, targets)


def precision_decay(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = 5,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute average precision in tumbling windows of `width` periods after each cut, to guide retraining frequency."""
    model_age = col("period") - col("cut")
    scored = score_log.unpivot_learner_scores(
        _read_validation_scores(spark, data_dir, settings)
    ).withColumn("periods_after", model_age - model_age % width)
    return precision.average_precision(scored, [*_FOLD_LEARNER_KEYS, "periods_after"])


def blend_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    weight: float = 0.3,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Blend the two learners' scores for every validation row, applying `weight` to the first learner."""
    blended_score = blending.as_probability(
        blending.blend(col("p_a"), col("p_b"), weight)
    )
    return _read_validation_scores(spark, data_dir, settings).select(
        "cut", "id", blended_score.alias("target")
    )


def blend_weight_search(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate every candidate blend weight on every fold and flag the best weight per fold."""
    return blending.search_weights(
        _read_validation_scores(spark, data_dir, settings), settings
    )


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Check the folds' best blends against the quality threshold, and store their mean weight only if they pass."""
    gate_df = blending.gate(
        blending.chosen_weights(
            _read_validation_scores(spark, data_dir, settings), settings
        ),
        settings,
    )
    gate_row = gate_df.first()
    result_df = create_local_table(spark, [gate_row], gate_df.schema)
    return (
        TableStore(spark, out_dir).replace("approved_blend", result_df)
        if gate_row.passed
        else result_df
    )


def gate_noise_interval(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute a 90% bootstrap interval for each fold's average precision, to distinguish real changes from noise."""
    equal_weight_blend = _read_validation_scores(spark, data_dir, settings).withColumn(
        "score", expr("(p_a + p_b) / 2")
    )
    cuts = create_local_table(spark, [(cut,) for cut in settings.cuts], "cut int")
    return cuts.join(
        bootstrap_average_precision(equal_weight_blend, ["cut"]), "cut", "left"
    ).fillna(0)


def overfit_gap(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the gap between each learner's training and holdout average precision."""
    scored = score_log.get_all_scored_rows(
        *_read_history_and_score_log(spark, data_dir, settings),
        settings,
        [FIT, VALIDATION],
    )
    metrics = precision.average_precision(
        score_log.unpivot_learner_scores(scored), [*_FOLD_LEARNER_KEYS, "role"]
    )
    ap_by_role = metrics.groupBy(*_FOLD_LEARNER_KEYS).agg(
        expr(f"max(ap) FILTER (WHERE role = '{FIT}') AS train_ap"),
        expr(f"max(ap) FILTER (WHERE role = '{VALIDATION}') AS holdout_ap"),
    )
    return _fill_missing_learners(ap_by_role, settings).withColumn(
        "gap", col("train_ap") - col("holdout_ap")
    )


def cold_start_precision(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate both learners separately on known and unseen accounts, to detect a model that memorizes accounts."""
    history, logged_scores = _read_history_and_score_log(spark, data_dir, settings)
    scored = score_log.flag_cold_starts(
        score_log.get_logged_risk_rows(history, logged_scores, settings),
        history,
        settings,
    )
    group_cols = ["cut", "orig_is_new", "dest_is_new"]
    metrics = precision.average_precision(
        score_log.unpivot_learner_scores(scored), [*group_cols, "learner"]
    )
    return metrics.groupBy(*group_cols, "n", "frauds").agg(
        *[
            expr(f"max(ap) FILTER (WHERE learner = '{learner}') AS ap_{learner}")
            for learner in "ab"
        ]
    )


def calibration_table(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare scores with observed fraud rates in ten equal-width bins, to check probability calibration."""
    scored = score_log.get_logged_risk_rows(
        *_read_history_and_score_log(spark, data_dir, settings), settings
    )
    return calibration.build_reliability_table(
        score_log.unpivot_learner_scores(scored), _FOLD_LEARNER_KEYS
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Calibrate the first learner's validation scores, fitting the calibrator on each fold's early-stopping split."""
    logged_scores = score_log.get_logged_risk_rows(
        *_read_history_and_score_log(spark, data_dir, settings),
        settings,
        [STOP, VALIDATION],
    )
    scored = materialize(
        logged_scores.select("cut", "id", "role", LABEL, "p_a"), "logged-scores"
    )

    def calibrate_fold(cut: int) -> DataFrame:
        validation_df, stop_df = (
            scored.filter(f"cut = {cut} AND role = '{role}'")
            for role in (VALIDATION, STOP)
        )
        return calibration.calibrate(validation_df, stop_df, "p_a").select(
            "cut", "id", "p_a", "calibrated"
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, calibrate_fold, settings.cuts)
    )


def early_stopping(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the best tree count on the early-stopping split and the round where training stops, per fold and learner."""
    history = read_history(spark, data_dir, settings)
    staged_scores = read_table(spark, data_dir, "staged_scores")
    curves = score_log.compute_staged_average_precision(history, staged_scores)
    return stopping.stop_by_patience(
        curves, _FOLD_LEARNER_KEYS, settings.boosting.patience
    )


def tree_budget(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive each learner's tree count for the final fit from its best counts across folds."""
    return stopping.tree_budget(
        early_stopping(spark, data_dir, settings=settings), settings.boosting
    )


def _read_history_and_score_log(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    return read_history(spark, data_dir, settings), read_table(
        spark, data_dir, "learner_scores"
    )


def _read_validation_scores(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return score_log.get_all_scored_rows(
        *_read_history_and_score_log(spark, data_dir, settings), settings
    )


def _fill_missing_learners(metrics: DataFrame, settings: Settings) -> DataFrame:
    return (
        score_log.build_fold_learner_grid(metrics.sparkSession, settings)
        .join(metrics, _FOLD_LEARNER_KEYS, "left")
        .fillna(0)
    )
