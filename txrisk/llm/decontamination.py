"""Detect benchmark contamination in a training corpus using spaced seeds, which tolerate word substitutions.

A document overlaps a benchmark item if, in some alignment, 12 of 16 consecutive words match, ignoring case and
punctuation. A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma, Tromp and Li,
"PatternHunter", 2002). Documents and items are joined on their seeds, and each hit is verified by comparing the
surrounding words.

Texts are split into fixed-size blocks, so row size is independent of text length. Before the join, a size-capped Bloom
filter discards the corpus seeds that cannot match, which is nearly all of them. Identical blocks are deduplicated
across documents and verified once, and the joins are salted to handle skew from very common passages.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    shiftrightunsigned,
    struct,
)
from pyspark.sql.types import StructType

from txrisk.llm.batches import build_list_array, iter_batch_slices, text_or_empty
from txrisk.llm.rows import document_key, pack_row, unpack_row
from txrisk.llm.words import tokenize_normalized
from txrisk.operators.joins import find_hot_keys, salted_join
from txrisk.sources.scratch import materialize

WINDOW_WORDS = 16
MIN_MATCHES = 12

# For any four substitutions in a window, at least one mask fits in the window with all its 1 bits on matching words.
SEED_MASKS = ("1110111", "111010011", "11010001011", "1101000010011", "1000100001111")

# Items shorter than MIN_MATCHES must match in full. Items shorter than this are too generic to indicate contamination.
MIN_ITEM_WORDS = 8

# A block holds the seeds that start within this many words, plus one window of context on each side.
BLOCK_WORDS = 64
_PADDED_BLOCK_WORDS = BLOCK_WORDS + 2 * WINDOW_WORDS

# The Bloom filter is capped at 32 MB. A larger benchmark sends more false positives to the join but gives the same results.
_BLOOM_BITS_PER_SEED = 64
_MAX_BLOOM_BITS = 1 << 28
_BLOOM_NUM_HASHES = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SCHEMA = "first_word long, text_words long, words binary, seeds array<struct<seed: long, place: int>>"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item.

    `first_word` and `last_word` are the zero-based positions of the document's first and last matching words, and
    `matched_words` is the maximum number of matches in any window. Duplicate documents are reported once, and items
    with identical text are reported under their smallest ID.
    """
    return _find_verified_overlaps(
        *_prepare_blocks_and_seeds(docs, benchmark, id_column, item_column, text_column)
    ).select(
        col("doc.id").alias(id_column),
        col("item.id").alias("item_id"),
        "first_word",
        "last_word",
        "matched_words",
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's ID, `contaminated` flag, number of overlapping items (`n_items`) and overlap span.

    Null and empty texts on either side never match. Rows with null or duplicate IDs are each evaluated on their own
    text. An empty benchmark flags nothing, an empty corpus gives an empty result, and other columns are ignored.
    """
    overlaps = _find_verified_overlaps(
        *_prepare_blocks_and_seeds(docs, benchmark, id_column, item_column, text_column)
    )
    overlap_stats = overlaps.groupBy("doc").agg(
        count("*").alias("n_items"), *_overlap_aggregates()
    )
    docs_with_stats = docs.select(
        document_key(id_column, text_column).alias("doc")
    ).join(overlap_stats, "doc", "left")
    return docs_with_stats.select(
        col("doc.id").alias(id_column),
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("matched_words", lit(0)).alias("matched_words"),
        "first_word",
        "last_word",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `flag_contaminated` does not flag, with all columns unchanged.

    A single overlap is enough to drop a document, so the first pass checks only one item per seed, and the second pass
    checks all items against the remaining documents. An instruction prefix shared by thousands of items therefore
    costs no more than a single item.
    """
    candidate_blocks, item_blocks, item_seeds = _prepare_blocks_and_seeds(
        docs, benchmark, id_column, item_column, text_column
    )

    def find_contaminated_docs(blocks: DataFrame, seeds: DataFrame) -> DataFrame:
        return materialize(
            _find_verified_overlaps(blocks, item_blocks, seeds)
            .select("doc")
            .distinct(),
            "contaminated",
        )

    first_pass = find_contaminated_docs(
        candidate_blocks, item_seeds.dropDuplicates(["seed"])
    )
    flagged = first_pass.union(
        find_contaminated_docs(
            candidate_blocks.join(first_pass, "doc", "left_anti"), item_seeds
        )
    )
    return unpack_row(
        docs.select(pack_row(), document_key(id_column, text_column).alias("doc")).join(
            flagged, "doc", "left_anti"
        )
    )


def _prepare_blocks_and_seeds(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str,
    item_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the Bloom-filtered document blocks (keyed by content hash), the benchmark blocks and the benchmark seeds."""
    distinct_items = benchmark.groupBy(text_column).agg(
        F.min(item_column).alias(item_column)
    )
    item_blocks = _split_into_blocks(
        distinct_items, item_column, text_column, None
    ).filter(col("text_words") >= MIN_ITEM_WORDS)
    item_blocks = materialize(item_blocks, "benchmark-blocks").withColumn(
        "item_block", struct("owner", "first_word")
    )
    item_seeds = item_blocks.select("item_block", inline("seeds")).withColumnRenamed(
        "place", "item_place"
    )
    candidate_blocks = _split_into_blocks(
        docs, id_column, text_column, _build_bloom_filter(item_seeds)
    ).selectExpr(
        "owner AS doc",
        "first_word AS offset",
        "unhex(md5(words)) AS doc_block",
        "words",
        "seeds",
    )
    item_words = item_blocks.select(
        "item_block", col("words").alias("item_words"), "text_words"
    )
    return materialize(candidate_blocks, "suspect-blocks"), item_words, item_seeds


def _find_verified_overlaps(
    candidate_blocks: DataFrame, item_blocks: DataFrame, item_seeds: DataFrame
) -> DataFrame:
    """Join on seeds, verify the candidate alignments, and return the overlap span for each (`doc`, `item`) pair."""
    blocks = materialize(
        candidate_blocks.select("doc_block", "words", "seeds").dropDuplicates(
            ["doc_block"]
        ),
        "blocks",
    )
    hits = _salted_join(
        blocks.select("doc_block", inline("seeds")),
        item_seeds,
        "seed",
        spread_by="doc_block",
    )
    shifts = hits.select(
        "doc_block", "item_block", (col("item_place") - col("place")).alias("shift")
    ).distinct()
    alignments = _salted_join(
        materialize(shifts, "alignments"),
        item_blocks,
        "item_block",
        spread_by="doc_block",
    )

    verify_udf = arrow_udf(_verify_alignment, "matched int, first int, last int")
    match_stats = verify_udf(
        "words", "item_words", "shift", least("text_words", lit(MIN_MATCHES))
    )
    verified = alignments.join(blocks, "doc_block").select(
        "doc_block",
        col("item_block.owner").alias("item"),
        match_stats["first"].alias("first_word"),
        match_stats["last"].alias("last_word"),
        match_stats["matched"].alias("matched_words"),
    )
    block_spans = (
        verified.groupBy("doc_block", "item")
        .agg(*_overlap_aggregates())
        .filter(col("matched_words").isNotNull())
    )
    doc_spans = _salted_join(
        candidate_blocks.select("doc", "offset", "doc_block"),
        block_spans,
        "doc_block",
        spread_by="doc",
    )
    absolute_spans = doc_spans.withColumns(
        {name: col("offset") + col(name) for name in ("first_word", "last_word")}
    )
    return absolute_spans.groupBy("doc", "item").agg(*_overlap_aggregates())


def _salted_join(
    left: DataFrame, right: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    return salted_join(
        left, right, [join_key], "inner", find_hot_keys(left, [[join_key]], spread_by)
    )


def _overlap_aggregates() -> list[Column]:
    return [
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        F.max("matched_words").alias("matched_words"),
    ]


def _split_into_blocks(
    df: DataFrame, id_column: str, text_column: str, bloom: np.ndarray | None
) -> DataFrame:
    """Split each text into blocks tagged with its document key (`owner`).

    Only blocks that contain a seed are returned. If `bloom` is given, the seed must also pass the Bloom filter.
    """
    keyed_texts = df.select(
        document_key(id_column, text_column).alias("owner"),
        text_or_empty(text_column).alias("text"),
    )
    schema = StructType(
        [keyed_texts.schema["owner"], *StructType.fromDDL(_BLOCK_SCHEMA)]
    )

    def generate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                text_indices, *columns = _compute_seeded_blocks(
                    batch["text"][batch_slice], bloom
                )
                yield pa.record_batch(
                    [batch["owner"][batch_slice].take(text_indices), *columns],
                    schema.names,
                )

    return keyed_texts.mapInArrow(generate_blocks, schema)


def _compute_seeded_blocks(texts: pa.Array, bloom: np.ndarray | None) -> list:
    """Return the index of each block's source text, followed by the `_BLOCK_SCHEMA` columns.

    Words are encoded as 32-bit hashes, with 0 reserved for padding outside the text.
    """
    words = tokenize_normalized(texts)
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.ids]

    seeds_per_mask = [
        _extract_seeds(hashes, words.bounds, mask, bloom) for mask in SEED_MASKS
    ]
    starts, seeds = (np.concatenate(column) for column in zip(*seeds_per_mask))
    order = np.argsort(starts, kind="stable")
    starts, seeds = starts[order], seeds[order]

    seed_offsets = (
        starts - words.bounds[np.searchsorted(words.bounds, starts, "right") - 1]
    ) % BLOCK_WORDS
    block_starts, block_indices = np.unique(starts - seed_offsets, return_inverse=True)
    text_indices = np.searchsorted(words.bounds, block_starts, "right") - 1
    positions = block_starts[:, None] + np.arange(
        -WINDOW_WORDS, BLOCK_WORDS + WINDOW_WORDS
    )
    in_bounds = (positions >= words.bounds[text_indices, None]) & (
        positions < words.bounds[text_indices + 1, None]
    )
    padded_blocks = (hashes.take(positions, mode="clip").astype("<u4") | 1) * in_bounds
    seed_structs = pa.StructArray.from_arrays(
        [seeds.view(np.int64), seed_offsets.astype(np.int32)], ["seed", "place"]
    )
    return [
        text_indices,
        block_starts - words.bounds[text_indices] - WINDOW_WORDS,
        words.counts[text_indices],
        pa.array([row.tobytes() for row in padded_blocks], pa.binary()),
        build_list_array(block_indices, seed_structs, len(text_indices)),
    ]


def _extract_seeds(
    hashes: np.ndarray, bounds: np.ndarray, mask: str, bloom: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return the start positions and hashes of the seeds for `mask` that fit in one text and pass the Bloom filter, if any."""
    seeds = np.full(max(0, len(hashes) - len(mask) + 1), int(mask, 2), np.uint64)
    for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
        seeds *= _HASH_MULTIPLIER
        seeds += hashes[offset : offset + len(seeds)]
    starts = np.arange(len(seeds))
    for probe in range(0 if bloom is None else _BLOOM_NUM_HASHES):
        low, high = seeds.view("<u4").reshape(-1, 2).T
        bit_indices = (low + probe * high) & (8 * len(bloom) - 1)
        passed = np.flatnonzero((bloom.take(bit_indices >> 3) >> (bit_indices & 7)) & 1)
        starts, seeds = starts[passed], seeds[passed]
    in_bounds = starts + len(mask) <= bounds[np.searchsorted(bounds, starts, "right")]
    return starts[in_bounds], seeds[in_bounds]


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter over `seed` as a byte array, using double hashing on each seed's low and high 32 bits."""
    num_bits = min(_MAX_BLOOM_BITS, _BLOOM_BITS_PER_SEED << seeds.count().bit_length())
    low = col("seed").bitwiseAND(0xFFFFFFFF)
    high = shiftrightunsigned("seed", 32)
    probes = seeds.select(
        explode(
            array(*[(low + i * high) % num_bits for i in range(_BLOOM_NUM_HASHES)])
        ).alias("bit")
    )
    bitmasks = probes.groupBy(expr("bit div 64 AS cell")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS ones")
    )
    bitmask_table = bitmasks.toArrow()
    bloom = np.zeros(num_bits // 64, "<i8")
    bloom[bitmask_table["cell"].to_numpy()] = bitmask_table["ones"].to_numpy()
    return bloom.view(np.uint8)


def _verify_alignment(
    doc_words: pa.Array, item_words: pa.Array, shift: pa.Array, needed: pa.Array
) -> pa.Array:
    """Compare each document block with its item block, aligned by `shift`.

    A window is valid if it has at least `needed` matching words. Return the best window's match count and the first
    and last matching positions across all valid windows, or null if no window is valid.
    """
    doc, item = (
        np.frombuffer(b"".join(w.to_pylist()), "<u4").reshape(-1, _PADDED_BLOCK_WORDS)
        for w in (doc_words, item_words)
    )
    item_positions = np.arange(_PADDED_BLOCK_WORDS) + shift.to_numpy()[:, None]
    clipped_positions = item_positions.clip(0, _PADDED_BLOCK_WORDS - 1)
    is_match = (
        (doc == np.take_along_axis(item, clipped_positions, axis=1))
        & (item_positions == clipped_positions)
        & (doc != 0)
    )

    match_counts = sliding_window_view(is_match, WINDOW_WORDS, axis=1).sum(
        axis=2, dtype=np.int32
    )
    valid = match_counts >= needed.to_numpy()[:, None]
    covered = sliding_window_view(
        np.pad(valid, [(0, 0), (WINDOW_WORDS - 1, WINDOW_WORDS - 1)]),
        WINDOW_WORDS,
        axis=1,
    ).any(axis=2)
    verified = is_match & covered
    columns = [
        match_counts.max(axis=1),
        verified.argmax(axis=1),
        _PADDED_BLOCK_WORDS - 1 - verified[:, ::-1].argmax(axis=1),
    ]
    return pa.StructArray.from_arrays(
        [column.astype(np.int32) for column in columns],
        ["matched", "first", "last"],
        mask=pa.array(~valid.any(axis=1)),
    )
