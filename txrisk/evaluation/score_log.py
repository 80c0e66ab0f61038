"""Join logged model scores to the labelled transaction history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from txrisk.evaluation.precision import average_precision
from txrisk.operators.joins import find_hot_keys, salted_join
from txrisk.operators.segments import VALIDATION, assign_folds
from txrisk.settings import Settings
from txrisk.sources.schemas import DESTINATION, LABEL, ORIGIN
from txrisk.sources.tables import create_local_table

# Number of trees between consecutive scores in a staged log.
TREES_PER_STAGE = 10


def get_logged_risk_rows(
    history_df: DataFrame,
    log_df: DataFrame,
    settings: Settings,
    roles: Sequence[str] = (VALIDATION,),
    how: str = "inner",
) -> DataFrame:
    """Join each fold's risk rows in the given roles to the deduplicated score log, adding `p_a` and `p_b`."""
    scores_df = log_df.filter(col("cut").isin(*settings.cuts)).dropDuplicates(
        ["id", "cut"]
    )
    return assign_folds(history_df.filter("is_risk"), settings, roles).join(
        scores_df, ["id", "cut"], how
    )


def get_all_scored_rows(
    history_df: DataFrame,
    log_df: DataFrame,
    settings: Settings,
    roles: Sequence[str] = (VALIDATION,),
) -> DataFrame:
    """Return each fold's rows in the given roles, across all operations. Clean and unlogged rows get a score of 0."""
    risk_df = get_logged_risk_rows(history_df, log_df, settings, roles, "left").fillna(
        0, ["p_a", "p_b"]
    )
    return union_clean_rows(risk_df, history_df, settings, roles)


def union_clean_rows(
    scored_risk_df: DataFrame,
    history_df: DataFrame,
    settings: Settings,
    roles: Sequence[str] = (VALIDATION,),
) -> DataFrame:
    """Union scored risk rows with each fold's clean rows, scored as 0. Clean rows are the majority and need no join."""
    clean_df = assign_folds(history_df.filter("NOT is_risk"), settings, roles)
    zero_scored_df = clean_df.withColumns({"p_a": lit(0.0), "p_b": lit(0.0)})
    return scored_risk_df.unionByName(zero_scored_df.select(scored_risk_df.columns))


def unpivot_learner_scores(scored_df: DataFrame) -> DataFrame:
    """Unpivot `p_a` and `p_b` into `score`, with one row per `learner` ('a' and 'b')."""
    return scored_df.selectExpr("*", "stack(2, 'a', p_a, 'b', p_b) AS (learner, score)")


def build_fold_learner_grid(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return every (`cut`, `learner`) combination, so that empty folds are still reported."""
    return create_local_table(
        spark,
        [(cut, learner) for cut in settings.cuts for learner in "ab"],
        "cut int, learner string",
    )


def flag_cold_starts(
    df: DataFrame, history_df: DataFrame, settings: Settings
) -> DataFrame:
    """Add `orig_is_new` and `dest_is_new`: 1 if the account never appears in that role in the fold's fit slice.

    Each account's first period is computed once and reused for all folds.
    """
    fit_history_df = history_df.filter(
        col("period") < max(settings.cuts) - settings.stop_periods
    )
    is_known = col("first_period") < col("cut") - settings.stop_periods
    hot_keys = find_hot_keys(
        history_df.filter(f"is_risk AND period >= {min(settings.cuts)}"),
        [[ORIGIN], [DESTINATION]],
    )
    for account_col, flag_col in (
        (ORIGIN, "orig_is_new"),
        (DESTINATION, "dest_is_new"),
    ):
        first_seen_df = fit_history_df.groupBy(account_col).agg(
            F.min("period").alias("first_period")
        )
        joined_df = salted_join(df, first_seen_df, [account_col], hot=hot_keys)
        df = joined_df.withColumn(flag_col, when(is_known, 0).otherwise(1)).drop(
            "first_period"
        )
    return df


def compute_staged_average_precision(
    history_df: DataFrame, staged_log_df: DataFrame
) -> DataFrame:
    """Compute `ap` per fold, learner and logged tree count (`trees`), using only rows scored at that stage."""
    # Partitioning by id serves both the deduplication and the join, so the score arrays are shuffled only once.
    deduplicated_df = staged_log_df.repartition("id").dropDuplicates(
        ["id", "cut", "learner"]
    )
    labelled_df = deduplicated_df.join(history_df.select("id", LABEL), "id")
    stages_df = labelled_df.selectExpr(
        "cut", "learner", LABEL, "posexplode(scores) AS (stage, score)"
    ).dropna()
    scored_df = stages_df.withColumn("trees", (col("stage") + 1) * TREES_PER_STAGE)
    return average_precision(scored_df, ["cut", "learner", "trees"])
