"""Helpers for packing rows into structs across shuffles and computing row offsets without a single-task sort."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct, xxhash64

from txrisk.session import get_shuffle_partitions
from txrisk.sources.scratch import materialize

RANGES_PER_PARTITION = 4


def document_key(id_column: str, text: str) -> Column:
    """Return a composite key that distinguishes documents with null or duplicate ids. Sorts by id, nulls last."""
    doc_id = col(id_column)
    return struct(
        doc_id.isNull().alias("nameless"),
        doc_id.alias("id"),
        xxhash64(text).alias("text_hash"),
    )


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the `row` struct and append `extra_columns`, which replace struct fields of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in field_names], *extra_columns
    )


class RowOffsets(NamedTuple):
    rows: DataFrame
    totals: DataFrame


def compute_row_offsets(
    df: DataFrame, group_column: str, length: Column, ties: Sequence[str] = ()
) -> RowOffsets:
    """Compute an exclusive prefix sum of `length` per group, ordered by `draw`, a uniform 64-bit hash column.

    Returns the rows with their `start` offset, and the `total` length of each group. The leading bits of `draw` split
    each group into ranges that are summed independently and then offset, so even a group containing every row is
    distributed across all tasks. The result does not depend on the partition count. `df` is scanned twice.
    """
    range_bits = (
        RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    df = df.withColumn("stretch", shiftright("draw", 64 - range_bits))
    range_totals = materialize(
        df.groupBy(group_column, "stretch").agg(F.sum(length).alias("total")),
        "stretches",
    )

    range_window = Window.partitionBy(group_column).orderBy("stretch")
    range_offsets = range_totals.select(
        group_column,
        "stretch",
        (F.sum("total").over(range_window) - col("total")).alias("shift"),
    )
    row_window = (
        Window.partitionBy(group_column, "stretch")
        .orderBy("draw", *ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = col("shift") + F.sum(length).over(row_window) - length
    return RowOffsets(
        df.join(range_offsets, [group_column, "stretch"])
        .withColumn("start", start)
        .drop("stretch", "shift"),
        range_totals.groupBy(group_column).agg(F.sum("total").alias("total")),
    )
