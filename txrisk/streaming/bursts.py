"""Detect bursts of risk transfers from the same origin account in consecutive periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    row_number,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter

from txrisk.operators.joins import NO_HOT_KEYS, HotKeys, find_hot_keys, salted_join
from txrisk.sources.schemas import ORIGIN
from txrisk.sources.scratch import Stage
from txrisk.sources.store import Commit, TableStore
from txrisk.streaming.feed import build_store_writer

TRANSFERS_TABLE = "risk_transfers"
RUNS_TABLE = "origin_runs"

# Minimum number of distinct transactions for a run of consecutive periods to count as a burst.
MIN_TRANSFERS = 3

_ORIGIN_PERIOD_KEY = [ORIGIN, "period"]
_RUN_KEY = [ORIGIN, "first_period"]


def track_runs(feed_df: DataFrame, store: TableStore) -> DataStreamWriter:
    """Build a stream writer that maintains each origin account's runs from a preprocessed feed.

    Each micro-batch recomputes only the runs that contain or are adjacent to its periods. A late-arriving transfer can
    merge two runs, so runs are deleted as well as upserted.
    """
    transfers_df = feed_df.filter(col("is_risk") & col(ORIGIN).isNotNull()).select(
        "id", *_ORIGIN_PERIOD_KEY
    )
    with store.commit() as commit:
        commit.declare(TRANSFERS_TABLE, transfers_df.schema, ["period"])
        commit.declare(
            RUNS_TABLE, find_runs(commit.read(TRANSFERS_TABLE)).schema, [ORIGIN]
        )
    return build_store_writer(transfers_df, store, RUNS_TABLE, _update)


def read_bursts(store: TableStore) -> DataFrame:
    return store.read(RUNS_TABLE).filter(col("transfers") >= MIN_TRANSFERS)


def find_runs(transfers_df: DataFrame, hot_keys: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """Group (`id`, `origin_account`, `period`) rows into runs of consecutive periods, ignoring duplicate rows.

    Uses the gaps-and-islands technique: the period minus its rank among the account's active periods is constant within
    a run, so it identifies the run. The window has one row per period, so high-volume accounts do not skew it.
    """
    period_rank = row_number().over(Window.partitionBy(ORIGIN).orderBy("period"))
    run_ids_df = (
        transfers_df.select(_ORIGIN_PERIOD_KEY)
        .distinct()
        .withColumn("run", col("period").cast("long") - period_rank)
    )
    return (
        salted_join(transfers_df, run_ids_df, _ORIGIN_PERIOD_KEY, hot=hot_keys)
        .groupBy(ORIGIN, "run")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            count_distinct("id").alias("transfers"),
        )
        .drop("run")
    )


def _update(commit: Commit, batch: DataFrame, stage: Stage) -> None:
    commit.append(TRANSFERS_TABLE, batch.distinct())
    batch_periods_df = stage(
        batch.groupBy(ORIGIN).agg(collect_set("period").alias("periods"))
    )
    existing_runs_df = commit.read_matching(
        RUNS_TABLE, batch_periods_df.select(ORIGIN)
    ).join(batch_periods_df, ORIGIN)
    affected_runs_df = stage(
        existing_runs_df.filter(
            "exists(periods, period -> period BETWEEN first_period - 1L AND last_period + 1L)"
        )
    )
    run_periods_df = affected_runs_df.select(
        ORIGIN, explode(sequence("first_period", "last_period")).alias("period")
    )
    transfers_df = commit.read_matching(
        TRANSFERS_TABLE,
        run_periods_df.union(batch_periods_df.select(ORIGIN, explode("periods"))),
    )
    updated_runs_df = stage(
        find_runs(transfers_df, find_hot_keys(batch, [_ORIGIN_PERIOD_KEY]))
    )
    commit.upsert(
        RUNS_TABLE,
        updated_runs_df,
        _RUN_KEY,
        removed=affected_runs_df.join(updated_runs_df, _RUN_KEY, "left_anti"),
    )
