"""Exact, linearly interpolated quantiles that never load a large group into a single task.

Spark's built-in `percentile` and `median` buffer every distinct value of a group in one executor's memory.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from txrisk.operators.joins import salted_join
from txrisk.operators.ordered import add_running_totals
from txrisk.sources.scratch import materialize

# Maximum number of values in a single sort.
SORT_LIMIT = 50_000

# Maximum rank error of the sketch, as a fraction of the row count.
_SKETCH_ERROR = 0.0001
_BRACKET_MARGINS = [3 * _SKETCH_ERROR * 2**step for step in range(13)]


def quantile_sketch(value_column: str, probability: float) -> Column:
    """Build the sketch aggregate used by `exact_quantile`, so that callers can compute it in an existing scan.

    It holds the non-null count (`size`) and progressively wider brackets around the quantile. Columns with fewer
    values need a wider bracket.
    """
    probabilities = [
        min(max(probability + sign * margin, 0.0), 1.0)
        for margin in _BRACKET_MARGINS
        for sign in (-1, 1)
    ]
    bounds = percentile_approx(value_column, probabilities, round(1 / _SKETCH_ERROR))
    return struct(F.count(value_column).alias("size"), bounds.alias("bounds"))


def exact_quantile(
    df: DataFrame,
    value_column: str,
    probability: float,
    sort_limit: int = SORT_LIMIT,
    sketch: Row | None = None,
) -> float | None:
    """Return the exact quantile of a column's non-null values, or None if there are none.

    A sketch gives a narrow bracket around the quantile. Values outside it are collapsed to -inf or +inf, which
    preserves ranks and leaves only about 0.1% of a large column to shuffle. A finite result confirms that the bracket
    contained the quantile.
    """
    size, bounds = (
        sketch or df.agg(quantile_sketch(value_column, probability)).first()[0]
    )
    if size == 0:
        return None
    bracket_index = bisect_right(_BRACKET_MARGINS, min(2 * _SKETCH_ERROR + 2 / size, 1))
    margin, (low, high) = (
        _BRACKET_MARGINS[bracket_index],
        bounds[2 * bracket_index : 2 * bracket_index + 2],
    )
    values_df = df.select(col(value_column).alias("value")).dropna()
    value = col("value")
    bracketed_df = values_df.select(
        when(value < low, -math.inf).when(value > high, math.inf).otherwise(value)
    ).toDF("value")
    if 2 * (margin + _SKETCH_ERROR) * size <= sort_limit:
        quantile = _interpolate_counts(
            sorted(bracketed_df.groupBy("value").count().collect()), probability
        )
    else:
        quantile = _quantile_by_ranges(bracketed_df, probability)
    return (
        quantile
        if math.isfinite(quantile)
        else _quantile_by_ranges(values_df, probability)
    )


def exact_quantile_by(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    probability: float,
    output_column: str,
    sort_limit: int = SORT_LIMIT,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the exact quantile of each group's non-null values. Groups with a null key or no values are omitted.

    Groups within `sort_limit` are ranked with a window. Larger groups are counted by value and ranked per range.
    If each group's `count` of values is already available, pass it as `sizes` to save a scan.
    """
    values_df = df.select(*group_columns, col(value_column).alias("value")).dropna()
    sizes = values_df.groupBy(*group_columns).count() if sizes is None else sizes
    large_groups_df = materialize(
        sizes.filter(col("count") > sort_limit).select(*group_columns), "large-groups"
    )
    if large_groups_df.isEmpty():
        ranked_df = _rank_by_window(values_df, group_columns)
    else:
        small_ranked_df = _rank_by_window(
            salted_join(values_df, large_groups_df, group_columns, "left_anti"),
            group_columns,
        )
        ranked_df = small_ranked_df.unionByName(
            _rank_by_ranges(
                salted_join(values_df, large_groups_df, group_columns, "left_semi"),
                group_columns,
            )
        )
    return _interpolate(ranked_df, group_columns, probability, output_column)


def _quantile_by_ranges(values_df: DataFrame, probability: float) -> float:
    return (
        _interpolate(_rank_by_ranges(values_df, []), [], probability, "quantile")
        .first()
        .quantile
    )


def _rank_by_window(values_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    ordered_window = Window.partitionBy(*group_columns).orderBy("value")
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return values_df.withColumns(
        {
            "n": lit(1),
            "n_running": row_number().over(ordered_window),
            "n_total": F.count("*").over(group_window),
        }
    )


def _rank_by_ranges(values_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    return add_running_totals(
        values_df.groupBy(*group_columns, "value").agg(F.count("*").alias("n")),
        group_columns,
        "value",
        ["n"],
    )


def _interpolate(
    ranked_df: DataFrame,
    group_columns: Sequence[str],
    probability: float,
    output_column: str,
) -> DataFrame:
    """Select the one or two values adjacent to the quantile's position and linearly interpolate between them."""
    position = lit(probability) * (col("n_total") - 1)
    is_adjacent = (col("n_running") > floor(position)) & (
        col("n_running") - col("n") <= ceil(position)
    )
    low = F.min("value")
    high = F.max("value")
    fraction = F.max(position % 1)
    quantile = when(low == high, low).otherwise((1 - fraction) * low + fraction * high)
    return (
        ranked_df.filter(is_adjacent)
        .groupBy(*group_columns)
        .agg(quantile.alias(output_column))
    )


def _interpolate_counts(value_counts: list[Row], probability: float) -> float:
    cumulative_counts = list(accumulate(count for _, count in value_counts))
    position = probability * (cumulative_counts[-1] - 1)
    low, high = (
        value_counts[bisect_right(cumulative_counts, rank)].value
        for rank in (math.floor(position), math.ceil(position))
    )
    return low if low == high else (1 - position % 1) * low + position % 1 * high
