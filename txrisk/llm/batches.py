"""Helpers for applying NumPy and Arrow functions to a text column in batches of bounded byte size."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input text. This slice size keeps them in the CPU cache.
SLICE_BYTES = 1 << 19

# Takes an array of non-null texts and returns a sequence of values for each output column.
BatchFunction = Callable[[pa.Array], Mapping[str, Any]]


def text_or_empty(column: str) -> Column:
    """Cast a column to string, mapping null to the empty string and invalid UTF-8 to the replacement character."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def add_batch_columns(
    df: DataFrame, column: str, batch_fn: BatchFunction, schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `batch_fn` to the texts in `column`, without a shuffle.

    Null texts are passed as empty strings. Output columns overwrite input columns of the same name.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def to_struct_array(columns: Mapping[str, Any]) -> pa.StructArray:
        arrays = [pa.array(columns[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    @arrow_udf(output_schema)
    def batch_udf(texts: pa.Array) -> pa.Array:
        chunks = [
            to_struct_array(batch_fn(texts[batch_slice]))
            for batch_slice in iter_batch_slices(texts)
        ]
        return pa.concat_arrays(chunks) if chunks else pa.array([], arrow_type)

    result = batch_udf(text_or_empty(column))
    return df.withColumns({name: result[name] for name in output_schema.names})


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about `target_bytes` each.

    Texts are never split, so a slice may exceed the target by up to the length of its last text.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(sizes) - sizes) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def build_list_array(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, num_rows: int
) -> pa.ListArray:
    """Group `values` into `num_rows` lists by `row_indices`, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def concatenate_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges [start, end) into a single array."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
