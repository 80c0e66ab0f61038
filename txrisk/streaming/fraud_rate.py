"""Maintain each destination account's smoothed fraud rate as labels arrive late or are corrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide
from pyspark.sql.streaming import DataStreamWriter

from txrisk.functions.formulas import smoothed_rate
from txrisk.operators.versions import upsert_deliveries, as_initial_versions
from txrisk.settings import Settings
from txrisk.sources.schemas import DESTINATION, LABEL
from txrisk.sources.scratch import Stage
from txrisk.sources.store import Commit, TableStore
from txrisk.streaming.feed import build_store_writer

COUNTS_TABLE = "dest_fraud_counts"
TOTALS_TABLE = "fraud_totals"
VERSIONS_TABLE = "dest_fraud_versions"

_LABELLED = "dest_fraud_n_op03"
_FRAUDS = "dest_fraud_count_op03"
_TRACKED_COLUMNS = ["id", "is_risk", DESTINATION, LABEL]


def track_fraud_counts(
    feed_df: DataFrame, history_df: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Build a stream writer that counts labelled and fraudulent risk transactions, per destination and overall.

    An empty store is seeded from `history_df`. Each micro-batch adds its new versions and retracts those they supersede.
    """
    if COUNTS_TABLE not in store:
        with store.commit() as commit:
            commit.replace(
                VERSIONS_TABLE,
                as_initial_versions(
                    history_df.filter("is_risk").select(_TRACKED_COLUMNS)
                ),
                ["id"],
            )
            deltas_df = _compute_count_deltas(
                commit.read(VERSIONS_TABLE).withColumn("sign", lit(1))
            )
            commit.replace(
                COUNTS_TABLE,
                _sum_counts(deltas_df.dropna(), [DESTINATION]),
                [DESTINATION],
            )
            commit.replace(TOTALS_TABLE, _sum_counts(deltas_df, []))
    return build_store_writer(
        feed_df.select(*_TRACKED_COLUMNS, "delivery_id"), store, COUNTS_TABLE, _update
    )


def read_fraud_rates(store: TableStore, settings: Settings) -> DataFrame:
    """Return the stored counts with smoothed fraud rates, computed on read because every label changes the prior."""
    snapshot = store.snapshot()
    prior = snapshot.read(TOTALS_TABLE).select(try_divide(_FRAUDS, _LABELLED)).scalar()
    rate = expr(smoothed_rate(_FRAUDS, _LABELLED, "prior", settings.smoothing))
    return (
        snapshot.read(COUNTS_TABLE)
        .withColumn("prior", prior)
        .withColumn("dest_fraud_rate_op03", rate)
        .drop("prior")
    )


def _update(commit: Commit, batch: DataFrame, stage: Stage) -> None:
    deltas_df = stage(
        _sum_counts(
            _compute_count_deltas(
                upsert_deliveries(commit, VERSIONS_TABLE, batch, stage)
            ),
            [DESTINATION],
        )
    )
    commit.replace(
        TOTALS_TABLE,
        _sum_counts(
            commit.read(TOTALS_TABLE).unionByName(deltas_df.drop(DESTINATION)), []
        ),
    )
    existing_df = commit.read_matching(COUNTS_TABLE, deltas_df.select(DESTINATION))
    updated_df = stage(
        _sum_counts(existing_df.unionByName(deltas_df.dropna()), [DESTINATION])
    )
    commit.upsert(
        COUNTS_TABLE,
        updated_df.filter(col(_LABELLED) > 0),
        [DESTINATION],
        removed=updated_df.filter(col(_LABELLED) == 0),
    )


def _compute_count_deltas(changelog_df: DataFrame) -> DataFrame:
    labelled_df = changelog_df.filter(f"is_risk AND {LABEL} IS NOT NULL")
    return labelled_df.selectExpr(
        DESTINATION, f"sign AS {_LABELLED}", f"sign * {LABEL} AS {_FRAUDS}"
    )


def _sum_counts(counts_df: DataFrame, group_by: list[str]) -> DataFrame:
    return counts_df.groupBy(*group_by).agg(
        F.sum(_LABELLED).alias(_LABELLED), F.sum(_FRAUDS).alias(_FRAUDS)
    )
