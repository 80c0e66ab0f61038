"""Incremental upserts that keep the latest version of each transaction as deliveries arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from txrisk.sources.schemas import LABELLED_TRANSACTION_SCHEMA
from txrisk.sources.scratch import Stage, staging
from txrisk.sources.store import Commit, Snapshot, TableStore

MERGED_HISTORY = "merged_history"


def as_initial_versions(history: DataFrame) -> DataFrame:
    """Add a null `delivery_id` to history rows so that any delivery supersedes them."""
    return history.withColumn("delivery_id", lit(None).cast("long"))


def find_newer_versions(
    snapshot: Snapshot, table: str, deliveries: DataFrame, stage: Stage
) -> DataFrame:
    """Return the latest delivery per id if it is newer than the stored version, which is attached as struct `previous`.

    Duplicate and stale deliveries are dropped, which makes applying revisions idempotent. The stored table is
    bucketed by id, and only the buckets containing the delivered ids are read.
    """
    payload = struct(*[name for name in deliveries.columns if name != "id"])
    latest = stage(
        deliveries.groupBy("id")
        .agg(max_by(payload, "delivery_id").alias("new"))
        .select("id", "new.*")
    )
    previous = snapshot.read_matching(table, latest.select("id")).select(
        "id", struct("*").alias("previous")
    )
    return latest.join(previous, "id", "left").filter(
        "(previous.delivery_id >= delivery_id) IS NOT TRUE"
    )


def upsert_deliveries(
    commit: Commit, table: str, deliveries: DataFrame, stage: Stage
) -> DataFrame:
    """Upsert deliveries into a table of current versions and return the changelog.

    New versions have `sign` 1, and the versions they replace have `sign` -1.
    """
    updates = stage(
        find_newer_versions(
            commit, table, deliveries.select(commit.schema(table).names), stage
        )
    )
    commit.upsert(table, updates.drop("previous"), ["id"])
    retractions = updates.filter("previous IS NOT NULL").selectExpr(
        "previous.*", "-1 AS sign"
    )
    return updates.drop("previous").withColumn("sign", lit(1)).unionByName(retractions)


def apply_changes_by_group(
    commit: Commit,
    table: str,
    changes: DataFrame,
    group_cols: Sequence[str],
    stage: Stage,
) -> DataFrame:
    """Apply the changelog from `upsert_deliveries` to a secondary version table and return the affected group keys.

    That table is bucketed by columns from `group_cols`, so an affected group can be re-aggregated without a full scan.
    Versions with a null in any group column are ignored.
    """
    changes = changes.dropna(subset=list(group_cols))
    keys = [*group_cols, "id"]
    upserts = changes.filter("sign = 1").select(commit.schema(table).names)
    commit.upsert(
        table,
        upserts,
        keys,
        removed=changes.filter("sign = -1").join(upserts, keys, "left_anti"),
    )
    return stage(changes.select(*group_cols).distinct())


def merge_feed(store: TableStore, history: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert a feed into the stored history and return the merged table. `history` seeds an empty store.

    `action` is each row's status relative to the seed: 'kept', 'updated' or 'inserted'. Only changed rows are written.
    """
    if MERGED_HISTORY not in store:
        with store.commit() as commit:
            commit.replace(
                MERGED_HISTORY,
                as_initial_versions(history).withColumn("action", lit("kept")),
                ["id"],
            )
    deliveries = feed.select(*LABELLED_TRANSACTION_SCHEMA.names, "delivery_id")
    with staging(store.spark) as stage, store.commit() as commit:
        updates = find_newer_versions(commit, MERGED_HISTORY, deliveries, stage)
        action = when(
            col("previous.action").isin("kept", "updated"), "updated"
        ).otherwise("inserted")
        commit.upsert(
            MERGED_HISTORY,
            updates.withColumn("action", action).drop("previous"),
            ["id"],
        )
    return store.read(MERGED_HISTORY)
