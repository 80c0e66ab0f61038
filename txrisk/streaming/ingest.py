"""Maintain a table with the latest version of every transaction in the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from txrisk.sources.schemas import LABELLED_TRANSACTION_SCHEMA
from txrisk.sources.store import TableStore
from txrisk.streaming.feed import deduplicate_deliveries, build_store_writer

CURRENT_VERSIONS_TABLE = "current_versions"


def track_versions(feed_df: DataFrame, store: TableStore) -> DataStreamWriter:
    """Build a stream writer that upserts the latest delivery per id, with its version count and first arrival time.

    The stateful aggregation emits only the ids updated by each micro-batch, so no lookup in the stored table is needed.
    """
    payload = struct(
        *[name for name in LABELLED_TRANSACTION_SCHEMA.names if name != "id"],
        "delivery_id"
    )
    latest_df = (
        deduplicate_deliveries(feed_df)
        .groupBy("id")
        .agg(
            max_by(payload, "delivery_id").alias("latest"),
            count("*").alias("versions"),
            F.min("received_at").alias("first_received_at"),
        )
        .select("id", "latest.*", "versions", "first_received_at")
    )
    with store.commit() as commit:
        commit.declare(CURRENT_VERSIONS_TABLE, latest_df.schema)
    return build_store_writer(
        latest_df,
        store,
        CURRENT_VERSIONS_TABLE,
        lambda commit, batch, _: commit.upsert(CURRENT_VERSIONS_TABLE, batch, ["id"]),
    )
