"""Pack token ids into fixed-length sequences using best-fit decreasing (Ding et al., "Fewer Truncations", 2024).

Only documents longer than a sequence are split, and no tokens are dropped. Each task packs its own input partition in
pools of bounded size, so neither texts nor tokens are shuffled.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.llm.batches import (
    concatenate_ranges,
    build_list_array,
    iter_batch_slices,
    text_or_empty,
)
from txrisk.sources import files

# Pre-tokenization pattern that byte-level BPE vocabularies expect to be applied before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Longer runs without a word break are encoded in chunks. Each split may prevent a BPE merge, but never drops bytes.
MAX_CHUNK_BYTES = 1 << 16

_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens int, id_bytes int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<{id_type}>, doc_numbers array<long>, doc_offsets array<long>"
)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE rank file with one Base64 token and id per line. End-of-text and padding use the next ids."""

    rank_lines: str
    end_of_text: int

    @property
    def padding(self) -> int:
        return self.end_of_text + 1

    def encoding(self) -> tiktoken.Encoding:
        fields = self.rank_lines.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a rank file from any file system Spark supports. Its contents are sent to executors in the task closure."""
    rank_lines = files.read_text(spark, path)
    return Vocabulary(rank_lines, max(map(int, rank_lines.split()[1::2])) + 1)


def pack_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = 2048,
    id_column: str = "doc_id",
    text: str = "text",
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence of `length` ids: `n_tokens` tokens, then padding.

    `input_ids` and `position_ids` hold little-endian unsigned integers of `id_bytes` bytes each, so concatenating a
    column's values gives a matrix; see `decode_id_matrix`. `cu_seqlens` holds the sequence's segment boundaries,
    starting at 0. Positions restart at 0 in each segment and are 0 for padding. For each segment, `doc_ids` holds the
    document id, `doc_numbers` a unique id for the input row, and `doc_offsets` its token offset within the document.

    Every document ends with `end_of_text`; a null or empty text produces only that token. Null ids and duplicate rows
    are packed normally. Segments of equal length keep their input order. Which documents share a sequence depends on
    the input partitioning. Empty input returns an empty result, and other columns are ignored.
    """
    if min(length, pool_bytes) < 1:
        raise ValueError("length and pool_bytes must be at least 1")
    input_df = docs.select(
        col(id_column).alias("id"), text_or_empty(text).alias("text")
    )
    schema = StructType.fromDDL(
        _SEQUENCE_SCHEMA.format(id_type=input_df.schema["id"].dataType.simpleString())
    )
    arrow_schema = to_arrow_schema(schema)
    token_dtype = np.dtype(
        "<u2" if max(vocabulary.padding, length - 1) < 1 << 16 else "<u4"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary.encoding()
        next_sequence_id = next_doc_number = TaskContext.get().partitionId() << 33
        for pool in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"], pool_bytes)
        ):
            tokens, doc_bounds = _tokenize_texts(
                pool["text"], encoding, vocabulary.end_of_text, token_dtype
            )
            columns, doc_indices = _pack_pool(
                tokens, doc_bounds, length, vocabulary.padding
            )
            columns |= {
                "sequence_id": next_sequence_id + np.arange(len(doc_indices)),
                "doc_ids": pa.ListArray.from_arrays(
                    doc_indices.offsets, pool["id"].take(doc_indices.values)
                ),
                "doc_numbers": pa.ListArray.from_arrays(
                    doc_indices.offsets, pc.add(doc_indices.values, next_doc_number)
                ),
            }
            yield pa.record_batch(columns, schema=arrow_schema)
            next_sequence_id = next_sequence_id + len(doc_indices)
            next_doc_number = next_doc_number + len(pool)

    return input_df.mapInArrow(pack_partition, schema)


def write_packed_tokens(
    docs: DataFrame, vocabulary: Vocabulary, path: str, **options: int | str
) -> DataFrame:
    """Write the output of `pack_tokens` to `path` as Parquet and read it back. Fails if `path` already exists."""
    packed_df = pack_tokens(docs, vocabulary, **options)
    packed_df.write.parquet(path)
    return docs.sparkSession.read.schema(packed_df.schema).parquet(path)


def decode_id_matrix(rows: Sequence[bytes], id_bytes: int) -> np.ndarray:
    """Decode `input_ids` or `position_ids` values into a matrix with one row per sequence."""
    return np.frombuffer(b"".join(rows), f"<u{id_bytes}").reshape(len(rows), -1)


class FreeSpaceTree:
    """A segment tree that indexes open bins by free space. Each node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.most = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, free_space: int) -> None:
        self.bins[free_space].append(bin_id)
        self._update(free_space)

    def take_best_fit(self, size: int) -> tuple[int, int] | None:
        """Pop the bin with the least free space that fits `size`. Return its id and free space, or None if none fit."""
        if self.most[1] < size:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most[2 * node] < size)
        free_space = node - self.leaves
        bin_id = self.bins[free_space].pop()
        self._update(free_space)
        return bin_id, free_space

    def _update(self, free_space: int) -> None:
        node = self.leaves + free_space
        max_free = free_space if self.bins[free_space] else 0
        while node and self.most[node] != max_free:
            self.most[node] = max_free
            node, max_free = node // 2, max(max_free, self.most[node ^ 1])


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and its start offset within that bin. Sizes must be between 1 and `capacity`."""
    bins = np.empty(len(sizes), np.int64)
    starts = np.empty(len(sizes), np.int64)
    tree, num_bins = FreeSpaceTree(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = tree.take_best_fit(size) or (num_bins, capacity)
        num_bins += bin_id == num_bins
        bins[item], starts[item] = bin_id, capacity - free_space
        tree.add(bin_id, free_space - size)
    return bins, starts


def _tokenize_texts(
    texts: pa.Array, encoding: tiktoken.Encoding, eot_id: int, token_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the document boundaries. Each distinct word is encoded once."""
    texts = texts.cast(pa.large_string())
    text_bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    text_bytes = texts.buffers()[2][text_bounds[0] : text_bounds[-1]]
    text_bounds = text_bounds - text_bounds[0]

    chunk_bounds = _find_chunk_boundaries(
        np.frombuffer(text_bytes, np.uint8), text_bounds
    )
    chunks = pc.dictionary_encode(
        pa.LargeStringArray.from_buffers(
            len(chunk_bounds) - 1, pa.py_buffer(chunk_bounds), text_bytes
        )
    )
    distinct_chunk_tokens = map(
        encoding.encode_ordinary, chunks.dictionary.to_numpy(zero_copy_only=False)
    )
    chunk_tokens = pa.array(
        map(tuple, distinct_chunk_tokens),
        pa.large_list(pa.from_numpy_dtype(token_dtype)),
    ).take(chunks.indices)
    doc_bounds = chunk_tokens.offsets.to_numpy()[
        np.searchsorted(chunk_bounds, text_bounds)
    ]
    return np.insert(
        chunk_tokens.values.to_numpy(), doc_bounds[1:], eot_id
    ), doc_bounds + np.arange(len(doc_bounds))


def _find_chunk_boundaries(
    text_bytes: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """Return chunk offsets, splitting at each space after a visible ASCII character, which preserves tokenization."""
    space_offsets = (
        np.flatnonzero(
            (text_bytes[1:] == 0x20) & (text_bytes[:-1].view(np.int8) > 0x20)
        )
        + 1
    )
    chunk_bounds = np.insert(
        space_offsets, np.searchsorted(space_offsets, text_bounds), text_bounds
    )
    for chunk_index in np.flatnonzero(np.diff(chunk_bounds) > MAX_CHUNK_BYTES)[::-1]:
        extra_bounds = np.arange(
            chunk_bounds[chunk_index] + MAX_CHUNK_BYTES,
            chunk_bounds[chunk_index + 1],
            MAX_CHUNK_BYTES,
        )
        while (is_continuation_byte := text_bytes[extra_bounds] & 0xC0 == 0x80).any():
            extra_bounds -= is_continuation_byte
        chunk_bounds = np.insert(chunk_bounds, chunk_index + 1, extra_bounds)
    return chunk_bounds


def _pack_pool(
    tokens: np.ndarray, doc_bounds: np.ndarray, length: int, pad_id: int
) -> tuple[dict, pa.ListArray]:
    """Pack a pool into sequences. Return the output columns and, per sequence, the document index of each segment."""
    segment_counts = -(-np.diff(doc_bounds) // length)
    doc_indices = np.repeat(np.arange(len(segment_counts)), segment_counts)
    doc_offsets = length * concatenate_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    sizes = np.minimum(length, np.diff(doc_bounds)[doc_indices] - doc_offsets)
    rows, starts = best_fit_decreasing(sizes, length)
    order = np.lexsort((starts, rows))
    doc_indices, doc_offsets, sizes, rows, starts = (
        values[order] for values in (doc_indices, doc_offsets, sizes, rows, starts)
    )

    num_sequences = rows[-1] + 1
    input_ids = np.full((num_sequences, length), pad_id, tokens.dtype)
    position_ids = np.zeros((num_sequences, length), tokens.dtype)
    for row, start, size, source_start in np.column_stack(
        [rows, starts, sizes, doc_bounds[doc_indices] + doc_offsets]
    ).tolist():
        input_ids[row, start : start + size] = tokens[
            source_start : source_start + size
        ]
        position_ids[row, start : start + size] = np.arange(size)
    first_segment_indices = np.flatnonzero(starts == 0)
    cu_seqlens = np.insert(starts + sizes, first_segment_indices, 0).astype(np.int32)
    columns = {
        "n_tokens": np.bincount(rows, sizes).astype(np.int32),
        "id_bytes": np.full(num_sequences, tokens.itemsize, np.int32),
        "input_ids": [row.tobytes() for row in input_ids],
        "position_ids": [row.tobytes() for row in position_ids],
        "cu_seqlens": build_list_array(
            np.insert(rows, first_segment_indices, np.arange(num_sequences)),
            cu_seqlens,
            num_sequences,
        ),
        "doc_offsets": build_list_array(rows, doc_offsets, num_sequences),
    }
    return columns, build_list_array(rows, doc_indices, num_sequences)
