"""Trace funds from an account's incoming transfers to the outgoing transfers that forward them."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    sequence,
    when,
)

from txrisk.operators.joins import find_hot_keys, salted_join
from txrisk.session import get_shuffle_partitions
from txrisk.sources.schemas import DESTINATION, LABEL, ORIGIN
from txrisk.sources.scratch import new_scratch_path, staging

# Funds count as forwarded if they leave in the period they arrive or at most this many periods later.
MAX_DELAY_PERIODS = 2

# An outgoing transfer forwards an incoming one if its amount is between this share and 100% of the incoming amount.
MIN_FORWARDED_SHARE = 0.8

# Amounts are bucketed on a log scale. A bucket spans a factor of 1.13, less than a match range's 1 / MIN_FORWARDED_SHARE.
_BUCKETS_PER_LOG_UNIT = 8
_BUCKET_KEYS = (ORIGIN, "period", "band")

# To limit skew, hot buckets are split into shards of about this size, and a bucket's amounts are sorted in this many slices.
TRANSFERS_PER_SHARD = 10_000
_SLICES_PER_BUCKET = 4_096


def filter_valid_transfers(history: DataFrame) -> DataFrame:
    """Keep prepared transactions with a positive amount between two distinct, non-null accounts."""
    is_valid = (F.col(ORIGIN) != F.col(DESTINATION)) & (F.col("amount") > 0)
    return history.filter(is_valid).withColumn("period", F.col("period").cast("long"))


def compute_pass_through(history: DataFrame) -> DataFrame:
    """For each risk transfer, compute how much its receiver sent within `MAX_DELAY_PERIODS`, and how soon.

    Outgoing transfers are pre-aggregated by account and period to avoid a many-to-many join with incoming ones.
    """
    transfers_df = filter_valid_transfers(history)
    outgoing_df = (
        transfers_df.groupBy(ORIGIN, "period")
        .agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
        .withColumn("delay", _explode_delays())
        .groupBy(
            F.col(ORIGIN).alias(DESTINATION),
            (F.col("period") - F.col("delay")).alias("period"),
        )
        .agg(
            F.sum("n").alias("onward_n"),
            F.sum("amount").alias("onward_amount"),
            F.min("delay").alias("first_delay"),
        )
    )
    incoming_df = transfers_df.filter("is_risk")
    join_keys = [DESTINATION, "period"]
    return (
        salted_join(
            incoming_df,
            outgoing_df,
            join_keys,
            hot=find_hot_keys(incoming_df, [join_keys]),
        )
        .fillna(0, ["onward_n", "onward_amount"])
        .selectExpr(
            "id",
            "onward_n",
            "onward_amount",
            "first_delay",
            "least(onward_amount / amount, 1D) AS pass_ratio",
        )
    )


def trace_funds(
    history: DataFrame, transfers_per_shard: int = TRANSFERS_PER_SHARD
) -> DataFrame:
    """Return every fraudulent transfer and every transfer that forwards its funds, over any number of hops.

    `hops` is the shortest distance from a fraud, and `source_id` is the lowest fraud ID at that distance. The search
    is breadth-first and stops when a hop finds no new transfers. History is scanned once, then partitioned and cached
    by bucket (sender, period and amount band), so each hop shuffles only the buckets adjacent to its frontier.
    All joins within a hop are shuffle joins: broadcasting would collect the traced rows to the driver on every hop.
    """
    spark = history.sparkSession
    output_path = new_scratch_path(history.sparkSession, "traced")
    hop_cols = ["id", DESTINATION, "period", "amount", "source_id"]
    shard_keys = [*_BUCKET_KEYS, "shard"]

    def write_hop(reached_df: DataFrame, hops: int) -> tuple[DataFrame, DataFrame]:
        """Write one hop as an output partition, and return the new frontier and all transfers traced so far."""
        hop_df = reached_df.select(hop_cols)
        hop_df.write.parquet(f"{output_path}/hops={hops}")
        traced_df = spark.read.schema(
            hop_df.withColumn("hops", lit(hops)).schema
        ).parquet(output_path)
        return traced_df.filter(F.col("hops") == hops), traced_df.select(
            "id", "hops", "source_id"
        )

    with staging(spark) as stage:
        is_fraud = F.col(LABEL).eqNullSafe(1).alias("is_fraud")
        amount_bucket = _amount_bucket(F.col("amount")).alias("band")
        transfers_df = stage(
            filter_valid_transfers(history).select(
                "id", ORIGIN, DESTINATION, "period", "amount", amount_bucket, is_fraud
            )
        )
        non_fraud_df = transfers_df.filter("NOT is_fraud").drop("is_fraud")
        num_shards = ceil(F.count("*") / transfers_per_shard).alias("shards")
        hot_buckets_df = stage(
            non_fraud_df.groupBy(*_BUCKET_KEYS).agg(num_shards).filter("shards > 1")
        )
        sharded_df = (
            salted_join(non_fraud_df, hot_buckets_df, _BUCKET_KEYS)
            .withColumn("shard", expr("pmod(xxhash64(id), coalesce(shards, 1))"))
            .repartition(get_shuffle_partitions(spark), *shard_keys)
            .sortWithinPartitions(*shard_keys)
            .persist()
        )
        try:
            frontier_df, traced_df = write_hop(
                transfers_df.filter("is_fraud").withColumn("source_id", F.col("id")), 0
            )
            for hops in count(1):
                if frontier_df.isEmpty():
                    return traced_df
                with staging(spark) as stage_hop:
                    bounds_df = _compute_next_hop_bounds(frontier_df)
                    buckets_df = (
                        bounds_df.select(*_BUCKET_KEYS)
                        .distinct()
                        .join(hot_buckets_df.hint("merge"), list(_BUCKET_KEYS), "left")
                    )
                    target_shards_df = buckets_df.selectExpr(
                        *_BUCKET_KEYS,
                        "explode(sequence(0L, coalesce(shards, 1) - 1)) AS shard",
                    )
                    adjacent_df = sharded_df.join(
                        target_shards_df.hint("merge"), shard_keys, "left_semi"
                    )
                    candidates_df = stage_hop(
                        adjacent_df.join(traced_df.hint("merge"), "id", "left_anti")
                    )
                    source_ids_df = _find_min_source_ids(candidates_df, bounds_df).hint(
                        "merge"
                    )
                    reached_df = salted_join(
                        candidates_df, source_ids_df, [*_BUCKET_KEYS, "amount"], "inner"
                    )
                    frontier_df, traced_df = write_hop(reached_df, hops)
        finally:
            sharded_df.unpersist()


def _explode_delays() -> Column:
    return explode(sequence(lit(0), lit(MAX_DELAY_PERIODS)))


def _amount_bucket(amount: Column) -> Column:
    return floor(log(amount) * _BUCKETS_PER_LOG_UNIT)


def _compute_next_hop_bounds(frontier_df: DataFrame) -> DataFrame:
    """Compute the amount bounds for the frontier's next hop, by account, period and amount bucket.

    A transfer's match range is wider than a bucket, so a single bound describes it within any one bucket.
    `amount` is either an inclusive lower bound (`from_below`) or an inclusive upper bound (`from_above`).
    """
    upper_bound = F.col("amount")
    lower_bound = MIN_FORWARDED_SHARE * F.col("amount")
    is_top_bucket = F.col("band") == _amount_bucket(upper_bound)
    return (
        frontier_df.groupBy(DESTINATION, "period", "amount")
        .agg(F.min("source_id").alias("source_id"))
        .withColumn("delay", _explode_delays())
        .withColumn(
            "band",
            explode(sequence(_amount_bucket(lower_bound), _amount_bucket(upper_bound))),
        )
        .select(
            F.col(DESTINATION).alias(ORIGIN),
            (F.col("period") + F.col("delay")).alias("period"),
            "band",
            when(is_top_bucket, upper_bound).otherwise(lower_bound).alias("amount"),
            when(~is_top_bucket, F.col("source_id")).alias("from_below"),
            when(is_top_bucket, F.col("source_id")).alias("from_above"),
        )
    )


def _find_min_source_ids(candidates_df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    """Find the lowest `source_id` whose range contains each distinct candidate amount, using two running minima.

    A range join would pair every incoming transfer of a hot account with every outgoing one. The running minima are
    computed within narrow slices of a bucket's amounts, then combined with the minima carried over from preceding
    slices. Only the window over the per-slice minima spans the whole bucket.
    """
    amounts_df = (
        candidates_df.select(*_BUCKET_KEYS, "amount")
        .distinct()
        .withColumn("is_candidate", lit(True))
    )
    amount_slice = floor(log("amount") * (_BUCKETS_PER_LOG_UNIT * _SLICES_PER_BUCKET))
    points_df = amounts_df.unionByName(bounds_df, allowMissingColumns=True).withColumn(
        "slice", amount_slice
    )

    def running_min_source_id(
        window: WindowSpec, order_col: str, frame_end: int
    ) -> Column:
        running_window = window.rangeBetween(Window.unboundedPreceding, frame_end)
        asc_window = running_window.orderBy(order_col)
        desc_window = running_window.orderBy(desc(order_col))
        return least(
            F.min("from_below").over(asc_window), F.min("from_above").over(desc_window)
        )

    slice_mins_df = points_df.groupBy(*_BUCKET_KEYS, "slice").agg(
        *[F.min(col).alias(col) for col in ("from_below", "from_above")]
    )
    carryover_df = slice_mins_df.select(
        *_BUCKET_KEYS,
        "slice",
        running_min_source_id(Window.partitionBy(*_BUCKET_KEYS), "slice", -1).alias(
            "carried"
        ),
    )
    return (
        points_df.join(carryover_df.hint("merge"), [*_BUCKET_KEYS, "slice"])
        .withColumn(
            "source_id",
            least(
                "carried",
                running_min_source_id(
                    Window.partitionBy(*_BUCKET_KEYS, "slice"), "amount", 0
                ),
            ),
        )
        .filter("is_candidate AND source_id IS NOT NULL")
        .select(*_BUCKET_KEYS, "amount", "source_id")
    )
