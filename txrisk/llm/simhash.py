"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Distinct fingerprints are grouped into blocks (`tile`) by popcount. Pairs of blocks are compared by exact Hamming
distance, and skipped if their popcounts differ by more than the radius, which rules out any match.

Comparing all block pairs would be quadratic in the corpus size, so blocks are built within hash buckets (`lane`). No
matches are lost: fingerprints within the radius share at least one of `radius + 1` bit bands, and each band is hashed
to a bucket.
"""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from txrisk.graph.rings import connected_components
from txrisk.llm.batches import add_batch_columns
from txrisk.llm.rows import document_key, pack_row, unpack_row
from txrisk.operators.joins import find_hot_keys, salted_join
from txrisk.sources.scratch import materialize

SEED = 42

# Two blocks of this size produce a 2 MB XOR matrix. A bucket has enough rows to fill the blocks for common popcounts.
BLOCK_ROWS = 512
BUCKET_ROWS = 8192

_SHINGLE_BATCH_SIZE = 65_535


def add_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a `fingerprint` column containing the text's SimHash as a signed long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. A bit is 1 if it is set in more than half of
    the shingles' XXH64 hashes, counting duplicates. A text with fewer than `shingle_words` words forms a single
    shingle. Null and blank texts have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> dict[str, list[int]]:
        return {
            "fingerprint": [
                _compute_simhash(raw, shingle_words)
                for raw in texts.cast(pa.large_binary()).to_pylist()
            ]
        }

    return add_batch_columns(docs, text, compute_fingerprints, "fingerprint long")


def cluster_near_duplicates(
    docs: DataFrame,
    radius: int = 2,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `radius`, so all null and empty texts share a
    cluster. Duplicate rows are preserved. `component_id` is null only if every id in the cluster is null. Empty input
    returns an empty result, and other columns are ignored.
    """
    fingerprints = _materialize_fingerprints(docs, id_column, text, shingle_words)
    hot_keys = find_hot_keys(fingerprints, [["fingerprint"]], spread_by="member")
    return salted_join(
        fingerprints,
        _select_representatives(fingerprints, radius),
        ["fingerprint"],
        hot=hot_keys,
    ).select(
        col("member.id").alias(id_column),
        "fingerprint",
        col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    radius: int = 2,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_near_duplicates` cluster, with all columns unchanged.

    Ties on id are broken by a hash of the text. If rows tie on both, only one is kept.
    """
    representatives = _select_representatives(
        _materialize_fingerprints(docs, id_column, text, shingle_words), radius
    ).filter("first = keeper")
    # Cast to the stored key's exact type so that deduplication and the join share one shuffle of the texts.
    join_key = document_key(id_column, text).cast(
        representatives.schema["keeper"].dataType
    )
    keyed_df = docs.select(pack_row(), join_key.alias("keeper")).dropDuplicates(
        ["keeper"]
    )
    return unpack_row(keyed_df.join(representatives, "keeper", "left_semi"))


def build_spanning_edges(
    fingerprints: DataFrame,
    radius: int,
    tile_rows: int = BLOCK_ROWS,
    lane_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Build bidirectional edges (`node`, `neighbour`) with the same connected components as the full match graph.

    `fingerprints` must be distinct. Each block pair emits one star graph per component rather than every matching pair.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must lie between 0 and 63")
    blocks = _build_blocks(fingerprints, radius, tile_rows, lane_rows)
    candidate_popcounts = explode(sequence("ones", col("ones") + radius)).alias("ones")
    left_blocks = blocks.select(
        "lane",
        candidate_popcounts,
        struct("ones", "part").alias("place"),
        col("tile").alias("lower"),
    )
    block_pairs = left_blocks.join(blocks, ["lane", "ones"]).filter(
        col("place") <= struct("ones", "part")
    )

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            star_edges = [
                _compute_star_edges(a.values.to_numpy(), b.values.to_numpy(), radius)
                for a, b in zip(*batch.columns)
            ]
            directed_edges = np.hstack(star_edges)
            yield pa.record_batch(
                list(np.hstack([directed_edges, directed_edges[::-1]])),
                ["node", "neighbour"],
            )

    # Repartition by block pair to spread a skewed bucket across tasks.
    repartitioned_pairs = block_pairs.repartition(
        "lane", "place", "ones", "part"
    ).select("lower", "tile")
    return repartitioned_pairs.mapInArrow(compare_blocks, "node long, neighbour long")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(digests) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _materialize_fingerprints(
    docs: DataFrame, id_column: str, text: str, shingle_words: int
) -> DataFrame:
    keyed_df = docs.select(
        document_key(id_column, text).alias("member"), col(text).alias("text")
    )
    return materialize(
        add_fingerprints(keyed_df, "text", shingle_words).drop("text"), "fingerprints"
    )


def _select_representatives(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each distinct `fingerprint` with its smallest document key (`first`) and its cluster's (`keeper`)."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("first")),
        "distinct-fingerprints",
    )
    components = connected_components(
        materialize(build_spanning_edges(distinct_df, radius), "fingerprint-links")
    )
    clustered_df = materialize(
        distinct_df.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        ),
        "linked",
    )
    representatives = clustered_df.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    assignments = salted_join(clustered_df, representatives, ["component"]).select(
        "fingerprint", "keeper"
    )
    return distinct_df.join(assignments, "fingerprint", "left").withColumn(
        "keeper", coalesce("keeper", "first")
    )


def _build_blocks(
    fingerprints: DataFrame, radius: int, tile_rows: int, lane_rows: int
) -> DataFrame:
    """Group fingerprints into blocks of up to roughly `tile_rows`, by bucket (`lane`), popcount (`ones`) and `part`."""
    num_bands = radius + 1
    num_buckets = max(1, math.ceil(fingerprints.count() / lane_rows))

    def hash_band(band: int) -> Column:
        low = 64 * band // num_bands
        high = 64 * (band + 1) // num_bands
        band_bits = shiftrightunsigned(
            shiftleft("fingerprint", 64 - high), 64 - high + low
        )
        return pmod(xxhash64(band_bits), lit(num_buckets)) * num_bands + band

    bucketed_df = fingerprints.select(
        "fingerprint",
        bit_count("fingerprint").alias("ones"),
        explode(array(*map(hash_band, range(num_bands)))).alias("lane"),
    )
    block_counts = bucketed_df.groupBy("lane", "ones").agg(
        ceil(count("*") / tile_rows).alias("parts")
    )
    block_index = pmod(xxhash64("fingerprint", "lane"), col("parts")).alias("part")
    joined_df = salted_join(bucketed_df, block_counts, ["lane", "ones"], "inner")
    return joined_df.groupBy("lane", "ones", block_index).agg(
        collect_list("fingerprint").alias("tile")
    )


def _compute_star_edges(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Compare two blocks and return a 2 x N array of edges from matched fingerprints to their component's minimum."""
    matches = np.flatnonzero(
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
    )
    edges = np.stack([left[matches // len(right)], right[matches % len(right)]])
    edges = edges[:, edges[0] != edges[1]]
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints.reshape(edges.shape)])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return np.stack([nodes, nodes[parent]])[:, parent != np.arange(len(nodes))]
