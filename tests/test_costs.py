"""Test the read and shuffle volume of jobs, with automatic broadcast joins disabled to simulate large tables."""

import pytest

from tests.metering import metered
from tests.support import configured, make_delivery, make_transaction, write_tables
from txrisk.jobs import JOBS
from txrisk.settings import Boosting, Settings
from txrisk.sources.store import TableStore

NUM_ROWS = 4_000
SMALL_MODEL_SETTINGS = Settings(boosting=Boosting(trees=3))


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def make_transfers(prefix, num_rows=NUM_ROWS):
    return [
        make_transaction(
            f"{prefix}{n}",
            n % 97,
            f"a{n % 3001}",
            f"a{n * 7 % 2999}",
            fraud_flag=int(n % 9 == 0),
        )
        for n in range(num_rows)
    ]


def count_stored_rows(spark, store_dir):
    snapshot = TableStore(spark, store_dir).snapshot()
    tables_by_paths = {
        tuple(snapshot.paths(name)): name
        for name, entry in snapshot.entries.items()
        if entry.get("layout")
    }
    return sum(snapshot.read(name).count() for name in tables_by_paths.values())


@pytest.mark.parametrize("name", ["refresh_pair_profiles"])
def test_single_row_update_reads_small_fraction_of_merged_table(spark, tmp_path, name):
    history = make_transfers("h")
    out_dir = str(tmp_path / "out")
    JOBS[name](
        spark,
        write_tables(tmp_path / "first", tx_history=history, tx_feed=[]),
        out_dir=out_dir,
    )
    data_dir = write_tables(
        tmp_path / "later",
        tx_history=history,
        tx_feed=[make_delivery(1, history[5], amount=3.0)],
    )
    with metered(spark) as metrics:
        JOBS[name](spark, data_dir, out_dir=out_dir)
    assert 0 < metrics.rows_read < count_stored_rows(spark, out_dir) / 5
    assert metrics.rows_shuffled < NUM_ROWS / 5


def test_training_table_scans_history_at_most_seven_times(spark, tiny_dir):
    with metered(spark) as metrics:
        JOBS["training_feature_table"](spark, tiny_dir)
    assert 0 < metrics.scans_of("tx_history") <= 7


def test_tracing_scans_history_once_and_does_not_reshuffle_it_per_hop(spark, tmp_path):
    def measure_tracing(num_hops):
        transfer_chain = [
            make_transaction(
                f"hop{hop}", 1, f"m{hop}", f"m{hop + 1}", fraud_flag=int(hop == 0)
            )
            for hop in range(num_hops)
        ]
        unrelated_transfers = [{**row, "fraud_flag": 0} for row in make_transfers("h")]
        data_dir = write_tables(
            tmp_path / str(num_hops), tx_history=transfer_chain + unrelated_transfers
        )
        with metered(spark) as metrics:
            traced_df = JOBS["trace_stolen_funds"](spark, data_dir)
        assert traced_df.count() == num_hops
        return metrics

    one_hop_metrics = measure_tracing(1)
    four_hop_metrics = measure_tracing(4)
    assert (
        one_hop_metrics.scans_of("tx_history")
        == four_hop_metrics.scans_of("tx_history")
        == 1
    )
    assert four_hop_metrics.rows_shuffled - one_hop_metrics.rows_shuffled < NUM_ROWS / 4


def test_tracing_does_not_broadcast_per_hop(spark, tmp_path):
    def count_broadcast_stages(num_hops):
        transfer_chain = [
            make_transaction(
                f"hop{hop}", 1, f"m{hop}", f"m{hop + 1}", fraud_flag=int(hop == 0)
            )
            for hop in range(num_hops)
        ]
        data_dir = write_tables(tmp_path / str(num_hops), tx_history=transfer_chain)
        with configured(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}
        ), metered(spark) as metrics:
            traced_df = JOBS["trace_stolen_funds"](spark, data_dir)
        assert traced_df.count() == num_hops
        return metrics.broadcast_stages

    assert count_broadcast_stages(3) == count_broadcast_stages(1) <= 1


def test_backtest_does_not_reshuffle_transactions_per_fold(spark, tmp_path):
    validation_rows = [{**row, "period": 99} for row in make_transfers("late")]
    data_dir = write_tables(
        tmp_path, tx_history=make_transfers("h", 50) + validation_rows
    )

    def count_shuffled_rows(*cuts):
        with metered(spark) as metrics:
            features = JOBS["backtest_fold_features"](
                spark, data_dir, settings=Settings(cuts=cuts)
            ).toArrow()
        assert features.num_rows == len(cuts) * (NUM_ROWS + 50)
        return metrics.rows_shuffled

    assert count_shuffled_rows(75, 85, 95) - count_shuffled_rows(95) < NUM_ROWS
