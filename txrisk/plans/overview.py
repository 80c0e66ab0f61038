"""Dataset summaries, data quality checks and data splits that precede modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, try_divide, when

from txrisk.features.profiles import HistoryProfiles
from txrisk.models.boosting import ClassBalance
from txrisk.operators.quality import count_defects
from txrisk.operators.segments import assign_folds, filter_labelled_risk, recent_window
from txrisk.plans.inputs import read_history, read_scoring
from txrisk.settings import DEFAULT_SETTINGS, Settings
from txrisk.sources.schemas import LABEL


def dataset_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the risk segment's row counts and fraud rate, and the period boundaries of the history and scoring data."""
    is_history = col("is_history")
    is_risk = col("is_risk")
    period = col("period")
    history = read_history(spark, data_dir, settings).withColumn(
        "is_history", lit(True)
    )
    scoring = read_scoring(spark, data_dir, settings).withColumn(
        "is_history", lit(False)
    )
    return history.unionByName(scoring, allowMissingColumns=True).agg(
        count_if(is_history & is_risk).alias("history_risk_rows"),
        count_if(~is_history & is_risk).alias("scoring_risk_rows"),
        avg(when(is_history & is_risk, col(LABEL))).alias("base_rate"),
        F.max(when(is_history, period)).alias("last_history_period"),
        F.min(when(~is_history, period)).alias("first_scoring_period"),
        F.max(when(~is_history, period)).alias("last_scoring_period"),
    )


def history_globals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the global fallback values for features: exact median amount, latest period and fraud prior."""
    return HistoryProfiles(read_history(spark, data_dir, settings), settings).globals()


def label_rate_by_operation(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each operation's fraud rate and share of all fraud, to check whether modelling one segment is enough."""
    history = read_history(spark, data_dir, settings)
    return (
        history.groupBy("operation")
        .agg(
            count("*").alias("n"),
            F.sum(LABEL).alias("positives"),
            avg(LABEL).alias("rate"),
        )
        .withColumn(
            "share", try_divide("positives", history.agg(F.sum(LABEL)).scalar())
        )
    )


def input_quality_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count data quality defects in the history and scoring data that degrade features or hide fraud from the model."""
    history_defects = count_defects(
        read_history(spark, data_dir, settings), "tx_history", settings
    )
    return history_defects.unionByName(
        count_defects(read_scoring(spark, data_dir, settings), "tx_scoring", settings)
    )


def segment_split(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each history row to the 'risk' or 'clean' segment and to the narrowest velocity window containing it."""
    history = read_history(spark, data_dir, settings)
    return history.select(
        "id",
        "period",
        when(col("is_risk"), "risk").otherwise("clean").alias("segment"),
        recent_window(HistoryProfiles(history, settings).last_period, settings).alias(
            "recent_window"
        ),
    )


def temporal_folds(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each history row to a split in every backtest fold, and flag whether it is in the modelled segment."""
    fold_assignments = assign_folds(read_history(spark, data_dir, settings), settings)
    return fold_assignments.selectExpr(
        "cut", "id", "period", "role", "is_risk AS modelled"
    )


def class_weights(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute class weights for risk rows so that the fraud and non-fraud classes have equal total weight."""
    risk_rows = filter_labelled_risk(read_history(spark, data_dir, settings))
    return risk_rows.select(
        "id", LABEL, ClassBalance.of(risk_rows).weight().alias("weight")
    )
