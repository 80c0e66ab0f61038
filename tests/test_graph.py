import math
import random

import pytest

from tests.support import (
    assert_same_rows,
    index_by_key,
    run_duckdb_sql,
    make_transaction,
    write_tables,
)
from txrisk.graph.flows import trace_funds
from txrisk.graph.propagation import propagate_risk
from txrisk.operators import joins
from txrisk.plans import investigations, investigations_sql
from txrisk.plans.inputs import read_history
from txrisk.settings import DEFAULT_SETTINGS


def test_fraud_rings_finds_chain_hub_and_pair_components(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 100)
    chain = random.Random(5).sample([f"c{i:04d}" for i in range(2_000)], 2_000)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((f"victim{i}", "hub") for i in range(500)),
    ]
    edges += [
        ("\U0001f600", "～"),
        ("～", "\U0001f600"),
        ("self", "self"),
        (None, "hub"),
    ]
    history = [
        make_transaction(f"t{i}", 1, *edge, fraud_flag=1)
        for i, edge in enumerate(edges)
    ]
    data_dir = write_tables(
        tmp_path, tx_history=[*history, make_transaction("honest", 1, "hub", chain[0])]
    )
    rings_df = (
        investigations.fraud_rings(spark, data_dir)
        .groupBy("ring", "ring_accounts", "ring_frauds")
        .count()
    )
    expected = [("c0000", 2_000, 1_999, 2_000), ("hub", 501, 500, 501), ("～", 2, 2, 2)]
    assert sorted(map(tuple, rings_df.collect())) == expected


def test_fund_tracing_follows_all_hops_within_amount_and_period_bounds(spark, tmp_path):
    relay_transfers = [
        make_transaction(
            f"hop{hop}", 10 + 2 * hop, f"m{hop - 1}", f"m{hop}", amount=100.0
        )
        for hop in range(1, 11)
    ]
    edge_cases = {
        "lowest share": (10, 0.8 * 100.0),
        "too little": (10, math.nextafter(0.8 * 100.0, 0)),
        "too much": (10, math.nextafter(100.0, math.inf)),
        "too early": (9, 90.0),
        "too late": (13, 90.0),
    }
    history = [
        make_transaction("source b", 10, "victim", "m0", amount=100.0, fraud_flag=1),
        make_transaction("source a", 10, "victim", "m0", amount=100.0, fraud_flag=1),
        *relay_transfers,
        make_transaction("back", 30, "m10", "m9", amount=100.0),
        *(
            make_transaction(tx_id, period, "m0", "out", amount=amount)
            for tx_id, (period, amount) in edge_cases.items()
        ),
    ]
    actual = index_by_key(
        investigations.trace_stolen_funds(
            spark, write_tables(tmp_path, tx_history=history)
        ),
        "id",
    )
    expected_hops = {"source a": 0, "source b": 0, "lowest share": 1, "back": 11} | {
        f"hop{hop}": hop for hop in range(1, 11)
    }
    assert {tx_id: row["hops"] for tx_id, row in actual.items()} == expected_hops
    assert {row["source_id"] for row in actual.values() if row["hops"]} == {"source a"}


def test_fund_tracing_through_hot_account_matches_pairwise_join(spark, tmp_path):
    rng = random.Random(11)

    def make_transfer(index, origin, destination, label):
        amount = rng.choice(
            [
                10 ** rng.uniform(-3, 9),
                float(rng.randint(1, 12)),
                5e-324 * rng.randint(1, 12),
            ]
        )
        return make_transaction(
            f"t{index}",
            rng.randrange(8),
            origin,
            destination,
            amount=amount,
            fraud_flag=label,
        )

    history = [make_transfer(i, f"v{i}", "relay", 1) for i in range(300)]
    history += [make_transfer(i, "relay", f"o{i}", 0) for i in range(300, 6_000)]
    data_dir = write_tables(tmp_path, tx_history=history)
    expected = run_duckdb_sql(investigations_sql.TRACE_STOLEN_FUNDS, data_dir)
    assert 1_000 < expected.num_rows < 5_500
    assert_same_rows(investigations.trace_stolen_funds(spark, data_dir), expected)
    assert_same_rows(
        trace_funds(
            read_history(spark, data_dir, DEFAULT_SETTINGS), transfers_per_shard=3
        ),
        expected,
    )


def test_sharding_hot_senders_does_not_change_propagated_risk(spark, odd_dir):
    risk_df = propagate_risk(
        read_history(spark, odd_dir, DEFAULT_SETTINGS), edges_per_shard=3
    )
    assert_same_rows(
        risk_df, run_duckdb_sql(investigations_sql.ACCOUNT_RISK_PROPAGATION, odd_dir)
    )
    assert sum(row.risk for row in risk_df.collect()) == pytest.approx(1)
