import statistics
from dataclasses import replace

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_same_rows, index_by_key, make_transaction, write_tables
from txrisk.features import layout
from txrisk.plans import feature_tables, leakage, signals
from txrisk.settings import DEFAULT_SETTINGS
from txrisk.sources.schemas import LABELLED_TRANSACTION_SCHEMA
from txrisk.sources.store import TableStore
from txrisk.sources.tables import create_local_table

# A dataset small enough to verify by hand. h3, h4 and h6 fall on the first period of the long, mid and short windows
# respectively; h2 and h5 each fall just outside a window. The median amount is 30 and the prior is 0.5.
SAMPLE_TRANSACTIONS = [
    ("h1", 1, "op_01", 10, "A", 100, 90, "B", 0, 10, 0),
    ("h2", 10, "op_02", 30, "A", 90, 60, "B", 10, 40, 0),
    ("h3", 11, "op_03", 20, "A", 60, 40, "M", 0, 20, 1),
    ("h4", 21, "op_03", 40, "A", 40, 0, "M", 20, 60, 1),
    ("h5", 25, "op_03", 5, "B", 40, 35, "C", 0, 5, 0),
    ("h6", 26, "op_03", 60, "A", 50, -10, "M", 60, 0, 0),
    ("h7", 30, "op_04", 100, "M", 120, 20, "C", 5, 105, 0),
    ("s1", 31, "op_03", 80, "A", 80, 0, "M", 0, 80, None),
    ("s2", 31, "op_03", 50, "X", 50, 0, "Y", 0, 0, None),
    ("s3", 32, "op_01", 7, "B", 35, 28, "A", 0, 7, None),
    ("s4", 32, "op_03", 7, "C", None, 28, "A", 0, 7, None),
]
EXAMPLE_IDS = ("s1", "s2", "h3", "h5", "h6")
EXPECTED_FEATURES = {
    "orig_clean_mean": (20, 30, 20, 30, 20),
    "orig_clean_q75": (25, 30, 25, 30, 25),
    "orig_op03_q75": (50, 0, 50, 5, 50),
    "orig_all_n": (5, 0, 4, 0, 4),
    "orig_all_mean": (32, 30, 35, 30, 25),
    "orig_tenure": (25, 0, 25, 0, 25),
    "orig_vel_n": (3, 0, 3, 1, 3),
    "dest_vel10_op03_n": (2, 0, 2, 1, 2),
    "dest_vel5_op03_n": (1, 0, 1, 0, 1),
    "dest_burst_accel": (1.333332, 0, 1.333332, 0, 1.333332),
    "dest_mule_ratio": (0.25, 0, 0.333333, 0, 0.333333),
    "dest_is_new": (0, 1, 0, 0, 0),
    "pair_n": (3, 0, 2, 0, 2),
    "pair_amt_mean": (40, 30, 50, 30, 30),
    "pair_amt_std": (20, 0, 14.142136, 0, 14.142136),
    "pair_amt_sum": (120, 0, 120, 5, 120),
    "pair_amt_z": (2, 5, -2.12132, -5, 2.12132),
    "pair_is_new": (0, 1, 0, 1, 0),
    "pair_exceeds_max": (1, 1, 0, 0, 0),
    "dest_fraud_rate_op03": (0.538462, 0.5, 0.5, 0.5, 0.583333),
}


@pytest.fixture(scope="module")
def ledger_dir(tmp_path_factory):
    rows = [
        dict(zip(LABELLED_TRANSACTION_SCHEMA.names, values, strict=True))
        for values in SAMPLE_TRANSACTIONS
    ]
    return write_tables(
        tmp_path_factory.mktemp("ledger"), tx_history=rows[:7], tx_scoring=rows[7:]
    )


def test_stored_features_match_hand_computed_values(spark, ledger_dir, tmp_path):
    feature_tables.scoring_feature_table(spark, ledger_dir, out_dir=str(tmp_path))
    feature_tables.training_feature_table(spark, ledger_dir, out_dir=str(tmp_path))
    scoring_df, training_df = map(
        TableStore(spark, str(tmp_path)).read, ("scoring_features", "training_features")
    )
    assert scoring_df.columns == ["id", *layout.MODEL_INPUTS]
    assert layout.get_common_inputs(
        training_df.columns, scoring_df.columns[::-1]
    ) == list(layout.MODEL_INPUTS)

    actual = index_by_key(scoring_df, "id") | index_by_key(training_df, "id")
    assert sorted(actual) == ["h3", "h4", "h5", "h6", "s1", "s2", "s4"]
    for name, expected in EXPECTED_FEATURES.items():
        assert [actual[tx_id][name] for tx_id in EXAMPLE_IDS] == pytest.approx(
            expected, abs=1e-6
        ), name
    first_time_sender_row = actual["s4"]
    assert [
        first_time_sender_row[name]
        for name in ("orig_is_new", "exceeds_orig", "amt_ratio_orig")
    ] == [1, 0, None]


def test_settings_control_segment_windows_and_smoothing(spark, ledger_dir):
    wide_windows = replace(
        DEFAULT_SETTINGS, short_window=10, mid_window=20, long_window=30
    )
    assert index_by_key(
        signals.burst_acceleration(spark, ledger_dir, settings=wide_windows), "id"
    )["s1"]["dest_burst_accel"] == (pytest.approx(2 / (3 / 3), abs=1e-5))
    low_smoothing = replace(DEFAULT_SETTINGS, smoothing=1)
    rates = index_by_key(
        signals.smoothed_target_rate(spark, ledger_dir, settings=low_smoothing), "id"
    )
    assert rates["s1"]["dest_fraud_rate_op03"] == (2 + 0.5) / (3 + 1)
    other_segment = replace(DEFAULT_SETTINGS, risk_operation="op_01")
    assert list(
        index_by_key(
            signals.novelty_flags(spark, ledger_dir, settings=other_segment), "id"
        )
    ) == ["s3"]


def test_model_has_149_distinct_inputs():
    assert len(set(layout.MODEL_INPUTS)) == len(layout.MODEL_INPUTS) == 149


def test_assemble_features_fills_null_nan_and_missing_columns(spark):
    features_df = create_local_table(
        spark, [("t", None, float("nan"), 3)], "id string, a double, b double, c long"
    )
    row = layout.assemble_features(
        features_df, ["c", "absent", "b", "a"], ["id"]
    ).first()
    assert (row.features, row.missing) == ([3.0, -999.0, -999.0, -999.0], 3)


def test_leave_one_out_matches_recomputing_without_the_row(spark, odd_dir):
    valid_rows = [
        row
        for row in generate_edge_case_tables()["tx_history"]
        if row["amount"] is not None and row["amount"] == row["amount"]
    ]
    actual = index_by_key(leakage.leave_one_out_moments(spark, odd_dir), "id")
    num_checked = 0
    for row in valid_rows:
        sender = row["origin_account"]
        other_amounts = [
            other["amount"]
            for other in valid_rows
            if other is not row and other["origin_account"] == sender
        ]
        if row["id"] in actual and sender is not None and len(other_amounts) > 1:
            moments = [
                actual[row["id"]][f"orig_all_{name}"] for name in ("n", "mean", "std")
            ]
            assert moments == pytest.approx(
                [
                    len(other_amounts),
                    statistics.mean(other_amounts),
                    statistics.stdev(other_amounts),
                ]
            )
            num_checked += 1
    assert num_checked > 300


def test_constant_amount_has_z_score_of_exactly_zero(spark, tmp_path):
    recurring_payments = [
        make_transaction(f"t{i}", i % 100, "A", "B", amount=123456789.1)
        for i in range(5_000)
    ]
    data_dir = write_tables(
        tmp_path, tx_history=recurring_payments, tx_scoring=recurring_payments[:1]
    )
    assert set(
        signals.profile_zscores(spark, data_dir)
        .drop("id", "amt_z_clean_orig", "bal_z_clean_orig")
        .first()
    ) == {0}
    moments_df = (
        leakage.leave_one_out_moments(spark, data_dir)
        .select("pair_amt_mean", "pair_amt_std")
        .distinct()
    )
    assert [tuple(row) for row in moments_df.collect()] == [(123456789.1, 0.0)]


def test_leave_one_out_stddev_is_exactly_zero_when_other_amounts_are_equal(
    spark, tmp_path
):
    history = []
    for sender in range(200):
        base_amount = round(1234.57 * (sender + 1), 2)
        amounts = {
            "odd one out": 2.1 * base_amount,
            "first": base_amount,
            "second": base_amount,
            "third": base_amount,
        }
        history += [
            make_transaction(
                f"{name} {sender}", 1, f"A{sender}", "B", amount=amounts[name]
            )
            for name in amounts
        ]
    moments_df = leakage.leave_one_out_moments(
        spark, write_tables(tmp_path, tx_history=history)
    )
    assert {
        row.pair_amt_std
        for row in moments_df.filter("id LIKE 'odd one out%'").collect()
    } == {0.0}


def test_future_rows_do_not_leak_into_fold_features(spark, odd_dir, tmp_path):
    def perturb_row(row):
        if row["period"] >= 100:
            return {
                **row,
                "amount": 1e9,
                "period": 500,
                "destination_account": "elsewhere",
            }
        return (
            {**row, "fraud_flag": 1 - row["fraud_flag"]} if row["period"] >= 80 else row
        )

    history = generate_edge_case_tables()["tx_history"]
    shifted_ids = [row["id"] for row in history if row["period"] >= 100]
    before_df, after_df = (
        feature_tables.backtest_fold_features(
            spark, data_dir, settings=replace(DEFAULT_SETTINGS, cuts=(95,))
        ).drop("fraud_flag")
        for data_dir in (
            odd_dir,
            write_tables(tmp_path, tx_history=map(perturb_row, history)),
        )
    )
    assert_same_rows(
        after_df.filter(~after_df.id.isin(shifted_ids)),
        before_df.filter(~before_df.id.isin(shifted_ids)),
    )
