"""Distributed running totals in value order that avoid sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit

from txrisk.session import get_shuffle_partitions
from txrisk.sources.scratch import Stage, materialize

RANGES_PER_PARTITION = 4

_RANGE_COLUMN = "_range"


def add_running_totals(
    histogram_df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    measures: Sequence[str],
    descending: bool = False,
    stage: Stage | None = None,
) -> DataFrame:
    """Add `<measure>_running`, the inclusive cumulative sum in value order, and the group's `<measure>_total`.

    `histogram_df` must have one row per group and value; neither may be null or NaN. Values are bucketed into ranges
    of roughly equal size. Each range is summed independently and then offset by the totals of the preceding ranges, so
    the only group-wide window sees one row per range. Callers that run indefinitely should pass their own `stage`.
    """
    histogram_df = (
        stage(histogram_df) if stage else materialize(histogram_df, "histogram")
    )
    bucketed_df = _assign_ranges(histogram_df, value_column)
    sort_order = desc if descending else asc

    group_window = Window.partitionBy(*group_columns)
    preceding_window = group_window.orderBy(sort_order(_RANGE_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        bucketed_df.groupBy(*group_columns, _RANGE_COLUMN)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            *group_columns,
            _RANGE_COLUMN,
            *[
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"{name}_running"
                )
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )
    running_window = (
        Window.partitionBy(*group_columns, _RANGE_COLUMN)
        .orderBy(sort_order(value_column))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_running": col(f"{name}_running") + F.sum(name).over(running_window)
        for name in measures
    }
    return (
        bucketed_df.join(offsets_df, [*group_columns, _RANGE_COLUMN])
        .withColumns(running_totals)
        .drop(_RANGE_COLUMN)
    )


def _assign_ranges(histogram_df: DataFrame, value_column: str) -> DataFrame:
    """Add each value's range index. Boundaries are approximate, which affects load balance but not results."""
    num_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(
        histogram_df.sparkSession
    )
    infinity = float("inf")
    quantiles = histogram_df.approxQuantile(
        value_column, [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    edges = sorted({edge for edge in quantiles if -infinity < edge < infinity}) or [0.0]
    return Bucketizer(
        splits=[-infinity, *edges, infinity],
        inputCol=value_column,
        outputCol=_RANGE_COLUMN,
    ).transform(histogram_df)
