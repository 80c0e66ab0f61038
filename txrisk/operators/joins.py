"""Hot key detection and salted joins for skewed many-to-one lookups."""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from txrisk.session import get_shuffle_partitions

# Keys with fewer rows than this do not cause significant skew.
MIN_HOT_ROWS = 20_000

# Limits on the number of salted keys and salts per key. Adaptive query execution (AQE) handles any remaining skew.
MAX_HOT_KEYS = 100
MAX_SALTS = 4_096

# Each input task tracks this many keys in its sketch. Sketches are merged in buckets to avoid a single-task merge.
_SKETCH_SIZE = 1_000
_SKETCH_BUCKETS = 128

_KEY_HASH_COLUMN = "_key_digest"


class HotKeys(NamedTuple):
    """Hashes of the join keys to salt, and the column to derive the salt from, which must vary within a key."""

    digests: tuple[int, ...] = ()
    spread_by: str = "id"


NO_HOT_KEYS = HotKeys()


def find_hot_keys(
    df: DataFrame, key_sets: Iterable[Sequence[str]], spread_by: str = "id"
) -> HotKeys:
    """Find the keys, across all key sets, whose rows would fill more than half a shuffle partition.

    Uses a single scan with a fixed-size sketch and does not shuffle the input rows.
    """
    sketches_sql = ", ".join(
        f"approx_top_k({_key_hash_sql(keys)}, {MAX_HOT_KEYS}, {_SKETCH_SIZE})"
        for keys in key_sets
    )
    buckets = df.groupBy((spark_partition_id() % _SKETCH_BUCKETS).alias("lane"))
    summaries = buckets.agg(
        F.count("*").alias("size"), expr(f"concat({sketches_sql}) AS frequent")
    ).collect()
    counts: Counter[int] = Counter()
    for summary in summaries:
        for key_hash, count in summary.frequent:
            counts[key_hash] += count
    return _select_hot_keys(
        counts, sum(summary.size for summary in summaries), df.sparkSession, spread_by
    )


def hot_keys_from_counts(
    count_tables: Iterable[tuple[DataFrame, Sequence[str], str]], total: int
) -> HotKeys:
    """Find hot keys from precomputed (table, keys, count column) tuples, without scanning the `total` input rows."""
    count_dfs = [
        table.selectExpr(_key_hash_sql(keys), f"{count_column} AS n")
        for table, keys, count_column in count_tables
    ]
    candidates_df = reduce(DataFrame.union, count_dfs).filter(col("n") > MIN_HOT_ROWS)
    return _select_hot_keys(
        Counter(dict(candidates_df.orderBy(desc("n")).take(MAX_HOT_KEYS))),
        total,
        candidates_df.sparkSession,
        "id",
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, spreading the rows of each hot key across tasks.

    The rows of each `hot` key are salted, and its lookup row is replicated once per salt. AQE handles any other skew,
    but only if both sides come directly from a shuffle, which is not true of a table just aggregated by the join key.
    Adding the key hash to the join condition forces a separate shuffle for it. The table is broadcast only when Spark
    has measured it to be small.
    """
    return salted_join_all(df, [table], keys, how, hot)


def salted_join_all(
    df: DataFrame,
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Apply `salted_join` to several tables that share only their key columns, shuffling `df` only once."""
    left_hash_sql = right_hash_sql = hash_sql = _key_hash_sql(keys)
    if hot.digests:
        num_salts = min(4 * get_shuffle_partitions(df.sparkSession), MAX_SALTS)
        salt_count_sql = (
            f"IF({hash_sql} IN ({', '.join(map(str, hot.digests))}), {num_salts}, 1)"
        )
        left_hash_sql = (
            f"{hash_sql} ^ pmod(xxhash64({hot.spread_by}), {salt_count_sql})"
        )
        tables = [
            table.withColumn(
                _KEY_HASH_COLUMN, expr(f"explode(sequence(0, {salt_count_sql} - 1))")
            )
            for table in tables
        ]
        right_hash_sql = f"{hash_sql} ^ {_KEY_HASH_COLUMN}"
    joined_df = df.withColumn(_KEY_HASH_COLUMN, expr(left_hash_sql))
    for table in tables:
        joined_df = joined_df.join(
            table.withColumn(_KEY_HASH_COLUMN, expr(right_hash_sql)),
            [_KEY_HASH_COLUMN, *keys],
            how,
        )
    return joined_df.drop(_KEY_HASH_COLUMN)


def _select_hot_keys(
    counts: Counter[int], total: int, spark: SparkSession, spread_by: str
) -> HotKeys:
    half_partition_rows = total / get_shuffle_partitions(spark) / 2
    hot_hashes = [
        key_hash
        for key_hash, count in counts.most_common(MAX_HOT_KEYS)
        if count > max(MIN_HOT_ROWS, half_partition_rows)
    ]
    return HotKeys(tuple(sorted(hot_hashes)), spread_by)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
