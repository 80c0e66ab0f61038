"""Feature drift between training and scoring data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from txrisk.features.layout import double_array_expr
from txrisk.operators.segments import FIT, SCORE
from txrisk.sources.tables import create_local_table

_DRIFT_METRICS = {
    "missing": "count(*) - count(value)",
    "min": "min(value)",
    "mean": "avg(value)",
    "max": "max(value)",
}


def build_drift_report(
    features_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Return each feature's missing count, min, mean and max for the 'fit' (`train_`) and 'score' (`score_`) roles.

    The data is scanned once, and each task shuffles one summary row per feature and role.
    """
    summary_df = (
        features_df.selectExpr("role", f"{double_array_expr(feature_cols)} AS inputs")
        .selectExpr("role", "posexplode_outer(inputs) AS (position, value)")
        .groupBy("position", "role")
        .agg(
            *[
                expr(f"{agg_expr} AS {metric}")
                for metric, agg_expr in _DRIFT_METRICS.items()
            ]
        )
        .groupBy("position")
        .agg(
            *[
                expr(
                    f"max({metric}) FILTER (WHERE role = '{role}') AS {prefix}_{metric}"
                )
                for prefix, role in (("train", FIT), ("score", SCORE))
                for metric in _DRIFT_METRICS
            ]
        )
    )
    feature_names_df = create_local_table(
        features_df.sparkSession,
        enumerate(feature_cols),
        "position int, feature string",
    )
    return (
        feature_names_df.join(summary_df, "position", "left")
        .drop("position")
        .fillna(0, ["train_missing", "score_missing"])
    )
