"""Maintain rolling totals per destination as transactions and corrections arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from txrisk.operators.periods import aggregate_by_period, period_window
from txrisk.operators.versions import upsert_deliveries, apply_changes_by_group
from txrisk.settings import Settings
from txrisk.sources.schemas import DESTINATION
from txrisk.sources.scratch import Stage
from txrisk.sources.store import Commit, TableStore
from txrisk.streaming.feed import build_store_writer

VELOCITY_TABLE = "dest_velocity"
VERSIONS_TABLE = "dest_velocity_versions"
AMOUNTS_TABLE = "dest_velocity_amounts"

_DESTINATION_PERIOD_KEY = [DESTINATION, "period"]
_PERIOD_TOTAL_COLUMNS = ["amt_sum", "op03_n"]


def track_velocity(
    feed_df: DataFrame, store: TableStore, settings: Settings
) -> DataStreamWriter:
    """Build a stream writer that maintains rolling totals from a prepared feed.

    The velocity table has one row per destination and active period, with totals for the windows ending at that
    period. Each micro-batch re-aggregates only the (destination, period) groups it adds rows to or removes rows
    from, and rewrites only the windows that overlap each destination's range of affected periods.
    """
    deliveries_df = feed_df.select(
        "id", "delivery_id", *_DESTINATION_PERIOD_KEY, "is_risk", "amount"
    )
    with store.commit() as commit:
        commit.declare(VERSIONS_TABLE, deliveries_df.schema, ["id"])
        commit.declare(
            AMOUNTS_TABLE, deliveries_df.drop("delivery_id").schema, ["period"]
        )
        commit.declare(
            VELOCITY_TABLE,
            _add_rolling_totals(
                _aggregate_period_totals(commit.read(AMOUNTS_TABLE)), settings
            ).schema,
            [DESTINATION],
        )

    def process_batch(commit: Commit, batch_df: DataFrame, stage: Stage) -> None:
        affected_keys_df = apply_changes_by_group(
            commit,
            AMOUNTS_TABLE,
            upsert_deliveries(commit, VERSIONS_TABLE, batch_df, stage),
            _DESTINATION_PERIOD_KEY,
            stage,
        )
        recomputed_totals_df = stage(
            _aggregate_period_totals(
                commit.read_matching(AMOUNTS_TABLE, affected_keys_df)
            )
        )
        period = col("period").cast("long")
        lookback_periods = settings.long_window - 1
        affected_ranges_df = affected_keys_df.groupBy(DESTINATION).agg(
            F.min(period).alias("first"),
            (F.max(period) + lookback_periods).alias("last"),
        )
        # Collect the period bounds as literals so the filter is pushed down to the scan and skips older data.
        min_period, max_period = affected_ranges_df.agg(
            F.min("first") - lookback_periods, F.max("last")
        ).first()
        existing_df = commit.read_matching(
            VELOCITY_TABLE, affected_keys_df.select(DESTINATION)
        ).filter(period.between(min_period, max_period))
        window_input_df = (
            existing_df.select(recomputed_totals_df.columns)
            .join(affected_keys_df, _DESTINATION_PERIOD_KEY, "left_anti")
            .unionByName(recomputed_totals_df)
            .join(affected_ranges_df, DESTINATION)
            .filter(period.between(col("first") - lookback_periods, col("last")))
        )
        updates_df = (
            _add_rolling_totals(window_input_df, settings)
            .filter(period >= col("first"))
            .drop("first", "last")
        )
        commit.upsert(
            VELOCITY_TABLE,
            updates_df,
            _DESTINATION_PERIOD_KEY,
            removed=affected_keys_df.join(
                recomputed_totals_df, _DESTINATION_PERIOD_KEY, "left_anti"
            ),
        )

    return build_store_writer(deliveries_df, store, VELOCITY_TABLE, process_batch)


def read_velocity(store: TableStore) -> DataFrame:
    return store.read(VELOCITY_TABLE).drop(*_PERIOD_TOTAL_COLUMNS)


def _aggregate_period_totals(transactions_df: DataFrame) -> DataFrame:
    return aggregate_by_period(transactions_df, DESTINATION).select(
        *_DESTINATION_PERIOD_KEY, *_PERIOD_TOTAL_COLUMNS
    )


def _add_rolling_totals(period_totals_df: DataFrame, settings: Settings) -> DataFrame:
    window_sizes = {
        "dest_vel5": settings.short_window,
        "dest_vel10": settings.mid_window,
        "dest_vel": settings.long_window,
    }
    return period_totals_df.withColumns(
        {
            f"{prefix}_{total_column}": F.sum(total_column).over(
                period_window(DESTINATION, 1 - window_size, 0)
            )
            for total_column in _PERIOD_TOTAL_COLUMNS
            for prefix, window_size in window_sizes.items()
        }
    )
