"""Read the transaction feed as a stream and run streaming queries over it.

Labels and corrections can arrive arbitrarily late, so queries use no watermark and never drop late rows. State
therefore grows with the feed and is stored in RocksDB rather than on the executor heap.
"""

import threading
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txrisk.settings import Settings
from txrisk.sources import files
from txrisk.sources.schemas import DELIVERY_SCHEMA
from txrisk.sources.scratch import Stage, staging
from txrisk.sources.store import Commit, TableStore

_DEFAULT_QUERY_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def read_feed(spark: SparkSession, path: str, settings: Settings) -> DataFrame:
    """Stream deliveries from a Parquet directory or a single Parquet file in size-limited micro-batches."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no feed at {path}")
    if not files.is_directory(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    # The default maxFileAge would skip late-arriving files whose modification time is over a week old.
    options = {
        "maxBytesPerTrigger": settings.stream_batch_bytes,
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(DELIVERY_SCHEMA).options(**options).parquet(path)


def deduplicate_deliveries(feed_df: DataFrame) -> DataFrame:
    """Deduplicate the feed by `delivery_id`, regardless of how far apart the duplicates arrive.

    Streaming `dropDuplicates` has no map-side combine, so a retry storm for one delivery would overload a single task.
    Each Arrow batch is therefore deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["delivery_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return feed_df.mapInArrow(deduplicate_batches, feed_df.schema).dropDuplicates(
        ["delivery_id"]
    )


def build_store_writer(
    stream_df: DataFrame,
    store: TableStore,
    table_name: str,
    update_fn: Callable[[Commit, DataFrame, Stage], None],
) -> DataStreamWriter:
    """Build a stream writer that maintains `table_name` by calling `update_fn` on each micro-batch and committing.

    Writes are idempotent: each commit records its batch id, so a batch replayed after a restart is skipped. The batch
    is materialized first so that it is computed only once and its joins can use adaptive query execution, which is
    disabled in a stateful query's own session.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staging(store.spark) as stage, store.commit() as commit:
            staged_df = stage(batch)
            if commit.claim_batch(table_name, batch_id):
                update_fn(commit, staged_df, stage)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option(
        "checkpointLocation", f"{store.folder}/checkpoints/{table_name}"
    )


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with defaults for any unset state store options, then restore the session configuration."""
    with _query_start_lock:
        unset_keys = [
            key for key in _DEFAULT_QUERY_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _DEFAULT_QUERY_CONF[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Resume a query from its checkpoint and block until all available data has been processed."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()
