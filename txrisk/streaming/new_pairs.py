"""Detect origin-destination pairs in the feed that do not appear in the historical data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from txrisk.operators.joins import find_hot_keys, salted_join
from txrisk.sources.schemas import DESTINATION, ORIGIN, PAIR_KEY
from txrisk.sources.scratch import Stage
from txrisk.sources.store import Commit, TableStore
from txrisk.streaming.feed import build_store_writer

KNOWN_PAIRS_TABLE = "known_pairs"
KNOWN_RECEIVERS_TABLE = "known_receivers"
NEW_PAIRS_TABLE = "new_pairs"


def track_new_pairs(
    feed_df: DataFrame, history_df: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Build a stream writer that upserts risk pairs absent from history, with first-seen times and `dest_is_new`.

    Both inputs must be preprocessed. Known pairs and destinations are stored once, so micro-batches never scan history.
    """
    first_seen_df = (
        _filter_risk_pairs(feed_df)
        .groupBy(*PAIR_KEY)
        .agg(
            F.min("period").alias("first_period"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    if NEW_PAIRS_TABLE not in store:
        with store.commit() as commit:
            commit.replace(
                KNOWN_PAIRS_TABLE,
                _filter_risk_pairs(history_df).select(*PAIR_KEY).distinct(),
                PAIR_KEY,
            )
            commit.replace(
                KNOWN_RECEIVERS_TABLE,
                history_df.select(DESTINATION).distinct(),
                [DESTINATION],
            )
            commit.declare(
                NEW_PAIRS_TABLE, first_seen_df.withColumn("dest_is_new", lit(0)).schema
            )
    return build_store_writer(first_seen_df, store, NEW_PAIRS_TABLE, _update)


def _filter_risk_pairs(transactions_df: DataFrame) -> DataFrame:
    return transactions_df.filter("is_risk").dropna(subset=PAIR_KEY)


def _update(commit: Commit, sightings: DataFrame, _: Stage) -> None:
    known_pairs_df = commit.read_matching(
        KNOWN_PAIRS_TABLE, sightings.select(*PAIR_KEY)
    )
    known_receivers_df = commit.read_matching(
        KNOWN_RECEIVERS_TABLE, sightings.select(DESTINATION)
    )
    new_pairs_df = sightings.join(known_pairs_df, list(PAIR_KEY), "left_anti")
    hot_keys = find_hot_keys(sightings, [[DESTINATION]], spread_by=ORIGIN)
    flagged_df = salted_join(
        new_pairs_df,
        known_receivers_df.withColumn("dest_is_new", lit(0)),
        [DESTINATION],
        hot=hot_keys,
    )
    commit.upsert(NEW_PAIRS_TABLE, flagged_df.fillna(1, ["dest_is_new"]), PAIR_KEY)
