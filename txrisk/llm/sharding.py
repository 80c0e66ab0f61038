"""Sharding by vector bin packing, which balances bytes, tokens and rows across shards simultaneously.

Identical texts form a group, represented as a vector of those three loads. Each group is assigned to the shard whose
residual capacity has the highest dot product with it (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

The few heavy groups are assigned first. The rest are hashed into buckets (`lane`) of bounded size. Each bucket packs
its groups into its own share of the remaining capacity, so buckets run in parallel and their results can be combined.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from txrisk.llm.batches import text_or_empty
from txrisk.llm.rows import compute_row_offsets, pack_row, unpack_row
from txrisk.llm.words import word_count
from txrisk.operators.joins import find_hot_keys, salted_join
from txrisk.sources.scratch import materialize

LOAD_COLUMNS = ("size", "tokens", "rows")

# A group is heavy if any of its loads exceeds this fraction of a bucket's capacity in one shard.
HEAVY_GROUP_FRACTION = 1 / 4

# Heavy groups are packed on the driver, so the threshold is raised as needed to cap their number at this limit.
MAX_HEAVY_GROUPS = 500_000

# Each bucket is packed in rounds that run from large to small groups, with this many groups per shard in each round.
GROUPS_PER_ROUND = 32

_ASSIGNMENT_SCHEMA = "digest binary, shard int"


def assign_shards(
    docs: DataFrame,
    shards: int = 8,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    lane_depth: int = 512,
) -> DataFrame:
    """Assign each input row to a shard, returning its `keep` columns, `size`, `tokens`, `shard` and `slot`.

    `size` is the text's UTF-8 byte length plus one for a separator, and `tokens` is its word count. `slot` is a
    contiguous 0-based index within the shard, in deterministic pseudo-random order. Bytes are a hard constraint, so
    they are balanced best: shards differ by little more than the largest group, which is never split. `lane_depth` is
    the number of groups per shard in each bucket.

    Null texts are treated as empty. Rows with null ids and duplicate rows each get a slot. Ties go to the lowest shard.
    Empty input returns an empty result. Output columns replace `keep` columns of the same name; other input columns
    are ignored.
    """
    if min(shards, lane_depth) < 1:
        raise ValueError("shards and lane_depth must be at least 1")
    doc_stats = docs.select(
        struct(*keep).alias("row"),
        unhex(md5(text_or_empty(text))).alias("digest"),
        (octet_length(text_or_empty(text)).cast("long") + 1).alias("size"),
        word_count(text).alias("tokens"),
    )
    items = materialize(
        doc_stats.withColumn("draw", xxhash64("row", "digest")), "shard-items"
    )
    groups = items.groupBy("digest").agg(
        F.sum("size").alias("size"),
        F.sum("tokens").alias("tokens"),
        count("*").alias("rows"),
    )
    assignments = _assign_groups_to_shards(
        materialize(groups, "shard-groups"), shards, lane_depth * shards
    )
    hot_keys = find_hot_keys(items, [["digest"]], spread_by="draw")
    assigned_df = materialize(
        salted_join(items, assignments, ["digest"], hot=hot_keys).drop("digest"),
        "shard-places",
    )
    indexed_df = compute_row_offsets(
        assigned_df, "shard", lit(1), ties=["row"]
    ).rows.withColumnRenamed("start", "slot")
    return unpack_row(indexed_df, "size", "tokens", "shard", "slot")


def shard_documents(docs: DataFrame, shards: int = 8, text: str = "text") -> DataFrame:
    """Return the full input rows with the `assign_shards` columns added, ready for `write.partitionBy("shard")`.

    Packing uses only digests; the texts are shuffled once, in the join with their shard assignments.
    """
    # A non-nullable join key avoids the join's null check, which would hash every row a second time.
    join_key = coalesce(unhex(md5(to_json(struct("*")))), lit(b""))
    keyed_df = docs.select(pack_row(), join_key.alias("key"), col(text).alias("text"))
    assignments = assign_shards(keyed_df, shards, keep=["key"])
    return unpack_row(
        assignments.join(keyed_df.drop("text").dropDuplicates(["key"]), "key"),
        "size",
        "tokens",
        "shard",
        "slot",
    )


def pack_vectors(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each load to the bin with the highest dot product among those that fit its first dimension.

    A load that fits in no bin is assigned to the one with the smallest overflow.
    """
    residual = capacity.astype(np.float64)
    bins = np.empty(len(loads), np.int32)
    for index, load in enumerate(loads):
        free_space = residual[:, 0]
        best_bin = np.where(free_space >= load[0], residual @ load, -np.inf).argmax()
        bins[index] = (
            best_bin if free_space[best_bin] >= load[0] else free_space.argmax()
        )
        residual[bins[index]] -= load
    return bins


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, groups_per_bucket: int
) -> DataFrame:
    """Return the `shard` for each `digest`. Loads are normalized by the mean shard load, so capacities start at 1."""
    num_groups, *totals = groups.agg(
        count("*"), *[F.sum(name) for name in LOAD_COLUMNS]
    ).first()
    mean_shard_load = np.array([(total or 1) / shards for total in totals])
    num_buckets = max(1, math.ceil(num_groups / groups_per_bucket))
    heavy_threshold = max(
        HEAVY_GROUP_FRACTION / num_buckets,
        len(LOAD_COLUMNS) * shards / MAX_HEAVY_GROUPS,
    )
    is_heavy = (
        greatest(
            *[
                col(name) / float(scale)
                for name, scale in zip(LOAD_COLUMNS, mean_shard_load)
            ]
        )
        > heavy_threshold
    )

    heavy_digests, heavy_loads = _get_sorted_loads(
        groups.filter(is_heavy).toArrow(), mean_shard_load
    )
    residual = np.ones((shards, len(LOAD_COLUMNS)))
    heavy_shards = pack_vectors(heavy_loads, residual)
    np.subtract.at(residual, heavy_shards, heavy_loads)
    free_capacity = np.maximum(residual, 1e-12)
    capacity_shares = free_capacity / free_capacity.sum(axis=0)

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        # Interleave large and small groups so the dot product heuristic can trade off bytes against rows.
        digests, loads = _get_sorted_loads(bucket, mean_shard_load)
        num_rounds = max(1, len(loads) // (GROUPS_PER_ROUND * shards))
        order = np.argsort(np.arange(len(loads)) % num_rounds, kind="stable")
        # Rotate the shard order per bucket so that overflow does not accumulate in shard 0.
        shard_order = np.roll(
            np.arange(shards, dtype=np.int32), bucket["lane"][0].as_py()
        )
        bins = pack_vectors(
            loads[order], capacity_shares[shard_order] * loads.sum(axis=0)
        )
        return pa.table({"digest": digests.take(order), "shard": shard_order[bins]})

    light_groups = groups.filter(~is_heavy).withColumn(
        "lane", pmod(xxhash64("digest"), lit(num_buckets))
    )
    heavy_assignments = groups.sparkSession.createDataFrame(
        pa.table({"digest": heavy_digests, "shard": heavy_shards}), _ASSIGNMENT_SCHEMA
    )
    return (
        light_groups.groupBy("lane")
        .applyInArrow(pack_bucket, _ASSIGNMENT_SCHEMA)
        .unionByName(heavy_assignments)
    )


def _get_sorted_loads(
    groups: pa.Table, mean_shard_load: np.ndarray
) -> tuple[pa.ChunkedArray, np.ndarray]:
    groups = groups.sort_by([("size", "descending"), ("digest", "ascending")])
    return (
        groups["digest"],
        np.column_stack([groups[name].to_numpy() for name in LOAD_COLUMNS])
        / mean_shard_load,
    )
