"""Compare jobs against row-by-row Python reference implementations on the edge-case tables."""

import math
from collections import defaultdict
from itertools import product
from statistics import fmean

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    average_precision,
    index_by_key,
    to_records,
    make_transaction,
    write_tables,
)
from txrisk.features.layout import MODEL_INPUTS
from txrisk.jobs import JOBS
from txrisk.settings import DEFAULT_SETTINGS
from txrisk.sources.schemas import DESTINATION, LABEL, ORIGIN
from txrisk.sources.store import TableStore

TABLES = generate_edge_case_tables()
HISTORY = [
    {
        **row,
        "amount": None if row["amount"] != row["amount"] else row["amount"],
        "risk": row["operation"] == "op_03",
    }
    for row in TABLES["tx_history"]
]
RISK_ROWS = [row for row in HISTORY if row["risk"]]
SCORE_LOG = {(row["id"], row["cut"]): row for row in TABLES["learner_scores"]}
FOLD_LEARNER_PAIRS = list(product(DEFAULT_SETTINGS.cuts, "ab"))


@pytest.fixture
def assert_job_gives(spark, odd_dir):
    """Return a function that checks a job's output against a mapping of leading key columns to remaining values."""

    def assert_job_output(job_name, expected):
        num_key_columns = len(next(iter(expected)))
        rows = JOBS[job_name](spark, odd_dir).collect()
        assert sorted(row[:num_key_columns] for row in rows) == sorted(expected)
        for row in rows:
            assert row[num_key_columns:] == pytest.approx(
                tuple(expected[row[:num_key_columns]])
            ), row

    return assert_job_output


def filter_same_account(row, account_column, rows=HISTORY):
    return [
        other
        for other in rows
        if row[account_column] is not None
        and other[account_column] == row[account_column]
    ]


def risk_amounts(rows):
    return sum(row["risk"] and row["amount"] is not None for row in rows)


def total(rows):
    return sum(row["amount"] or 0 for row in rows)


def frauds(rows):
    return sum(row[LABEL] for row in rows)


def score(row, cut, learner):
    return (
        SCORE_LOG[row["id"], cut][f"p_{learner}"]
        if row["risk"] and (row["id"], cut) in SCORE_LOG
        else 0.0
    )


def reference_average_precision(rows, cut, learner):
    return average_precision(
        [row[LABEL] for row in rows], [score(row, cut, learner) for row in rows]
    )


def get_validation_rows(cut):
    return [row for row in HISTORY if row["period"] >= cut]


def get_logged_rows(cut):
    return [
        row
        for row in get_validation_rows(cut)
        if row["risk"] and (row["id"], cut) in SCORE_LOG
    ]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, row in pairs:
        groups[key].append(row)
    return groups.items()


def test_point_in_time_velocity(assert_job_gives):
    def compute_expected(row):
        def get_lookback_rows(account_column, window):
            return [
                other
                for other in filter_same_account(row, account_column)
                if 1 <= row["period"] - other["period"] <= window
            ]

        origin_features = [
            risk_amounts(get_lookback_rows(ORIGIN, 5)),
            risk_amounts(get_lookback_rows(ORIGIN, 20)),
            total(get_lookback_rows(ORIGIN, 20)),
        ]
        return origin_features + [
            agg(get_lookback_rows(DESTINATION, window))
            for agg in (risk_amounts, total)
            for window in (5, 10, 20)
        ]

    assert_job_gives(
        "point_in_time_velocity",
        {(row["id"],): compute_expected(row) for row in RISK_ROWS},
    )


def test_point_in_time_target_rate(assert_job_gives):
    def compute_expected(row):
        past_rows = [other for other in RISK_ROWS if other["period"] < row["period"]]
        account_rows = filter_same_account(row, DESTINATION, past_rows)
        prior = frauds(past_rows) / len(past_rows) if past_rows else None
        return (
            len(account_rows),
            frauds(account_rows),
            prior,
            (
                (frauds(account_rows) + 10 * prior) / (len(account_rows) + 10)
                if past_rows
                else None
            ),
        )

    assert_job_gives(
        "point_in_time_target_rate",
        {(row["id"],): compute_expected(row) for row in RISK_ROWS},
    )


@pytest.mark.parametrize(
    "name", ["point_in_time_velocity", "point_in_time_target_rate"]
)
def test_no_leakage_from_current_or_future_periods(spark, odd_dir, tmp_path, name):
    modified_history = [
        {**row, LABEL: 1 - row[LABEL], "amount": 7.0} if row["period"] >= 80 else row
        for row in HISTORY
    ]
    modified_history += [
        {**row, "id": f"added {row['id']}", "period": 80 + row["period"] % 40}
        for row in HISTORY
    ]
    earlier_ids = [row["id"] for row in RISK_ROWS if row["period"] <= 80]
    before_df, after_df = (
        JOBS[name](spark, data_dir)
        for data_dir in (odd_dir, write_tables(tmp_path, tx_history=modified_history))
    )
    assert_same_rows(
        after_df.filter(after_df.id.isin(earlier_ids)),
        before_df.filter(before_df.id.isin(earlier_ids)),
    )


def test_leave_one_out_velocity_network(assert_job_gives):
    max_period = max(row["period"] for row in HISTORY)

    def compute_expected(row):
        sent, received = (
            [other for other in filter_same_account(row, side) if other is not row]
            for side in (ORIGIN, DESTINATION)
        )
        degree_inputs = [
            (sent, DESTINATION),
            (received, ORIGIN),
            ([other for other in received if other["risk"]], ORIGIN),
        ]
        degrees = [
            len({other[side] for other in rows} - {None})
            for rows, side in degree_inputs
        ]
        velocity_inputs = product((sent, received), (20, 5))
        return degrees + [
            risk_amounts([o for o in rows if o["period"] > max_period - window])
            for rows, window in velocity_inputs
        ]

    assert_job_gives(
        "leave_one_out_velocity_network",
        {(row["id"],): compute_expected(row) for row in RISK_ROWS},
    )


def test_mule_pass_through(assert_job_gives):
    valid_rows = [
        row
        for row in HISTORY
        if len({row[ORIGIN], row[DESTINATION], None}) == 3 and (row["amount"] or 0) > 0
    ]

    def compute_expected(row):
        outgoing = [
            o
            for o in valid_rows
            if o[ORIGIN] == row[DESTINATION] and 0 <= o["period"] - row["period"] <= 2
        ]
        min_delay = min(
            (other["period"] - row["period"] for other in outgoing), default=None
        )
        return (
            len(outgoing),
            total(outgoing),
            min_delay,
            min(total(outgoing) / row["amount"], 1),
        )

    assert_job_gives(
        "mule_pass_through",
        {(row["id"],): compute_expected(row) for row in valid_rows if row["risk"]},
    )


def test_cold_start_precision(assert_job_gives):
    def get_cold_start_flags(row, cut):
        return [
            int(
                all(
                    other["period"] >= cut - 15
                    for other in filter_same_account(row, side)
                )
            )
            for side in (ORIGIN, DESTINATION)
        ]

    keyed_rows = [
        ((cut, *get_cold_start_flags(row, cut)), row)
        for cut in DEFAULT_SETTINGS.cuts
        for row in get_logged_rows(cut)
    ]
    expected = {
        key: (
            len(rows),
            frauds(rows),
            reference_average_precision(rows, key[0], "a"),
            reference_average_precision(rows, key[0], "b"),
        )
        for key, rows in group_by_key(keyed_rows)
    }
    assert_job_gives("cold_start_precision", expected)


def test_overfit_gap(assert_job_gives):
    def compute_expected(cut, learner):
        train_ap = reference_average_precision(
            [row for row in HISTORY if row["period"] < cut - 15], cut, learner
        )
        holdout_ap = reference_average_precision(get_validation_rows(cut), cut, learner)
        return train_ap, holdout_ap, train_ap - holdout_ap

    assert_job_gives(
        "overfit_gap", {key: compute_expected(*key) for key in FOLD_LEARNER_PAIRS}
    )


def test_calibration_table(assert_job_gives):
    def compute_expected(cut, learner, rows):
        scores = [score(row, cut, learner) for row in rows]
        brier = fmean(
            (p - row[LABEL]) ** 2 for p, row in zip(scores, rows, strict=True)
        )
        return len(rows), frauds(rows), fmean(scores), frauds(rows) / len(rows), brier

    keyed_rows = [
        ((*key, min(int(10 * score(row, *key)), 9)), row)
        for key in FOLD_LEARNER_PAIRS
        for row in get_logged_rows(key[0])
    ]
    assert_job_gives(
        "calibration_table",
        {
            key: compute_expected(*key[:2], rows)
            for key, rows in group_by_key(keyed_rows)
        },
    )


def test_precision_decay(assert_job_gives):
    keyed_rows = [
        ((*key, (row["period"] - key[0]) // 5 * 5), row)
        for key in FOLD_LEARNER_PAIRS
        for row in get_validation_rows(key[0])
    ]
    expected = {
        key: (len(rows), frauds(rows), reference_average_precision(rows, *key[:2]))
        for key, rows in group_by_key(keyed_rows)
    }
    assert_job_gives("precision_decay", expected)


def test_alert_thresholds(assert_job_gives):
    expected = {}
    for (cut, learner), target_precision in product(
        FOLD_LEARNER_PAIRS, (25, 50, 75, 90)
    ):
        scored = [
            (score(row, cut, learner), row[LABEL]) for row in get_validation_rows(cut)
        ]
        alerts = {
            threshold: [label for p, label in scored if p >= threshold]
            for threshold, _ in scored
        }
        operating_points = [
            (sum(labels), threshold, len(labels))
            for threshold, labels in alerts.items()
        ]
        if candidates := [
            point
            for point in operating_points
            if 100 * point[0] >= target_precision * point[2]
        ]:
            true_positives, threshold, num_alerts = max(candidates)
            recall = true_positives / frauds(get_validation_rows(cut))
            expected[cut, learner, target_precision] = (
                threshold,
                num_alerts,
                true_positives,
                true_positives / num_alerts,
                recall,
            )
    assert_job_gives("alert_thresholds", expected)


def test_review_queue(assert_job_gives):
    scoring_by_id = {row["id"]: row for row in TABLES["tx_scoring"]}
    valid_rows = [
        row
        for row in TABLES["score_files"]
        if row["id"] in scoring_by_id and 0 < (row["target"] or 0) <= 1
    ]
    max_scores = [
        (key, max(targets))
        for key, targets in group_by_key(
            ((r["file_name"], r["id"]), r["target"]) for r in valid_rows
        )
    ]
    queues = group_by_key(
        ((file_name, scoring_by_id[id]["period"]), (-target, id))
        for (file_name, id), target in max_scores
    )
    expected = {
        (*key, rank): (
            id,
            -negated_score,
            scoring_by_id[id][ORIGIN],
            scoring_by_id[id][DESTINATION],
        )
        for key, queue in queues
        for rank, (negated_score, id) in enumerate(sorted(queue)[:20], start=1)
    }
    assert_job_gives("review_queue", expected)


def test_drift_report_summarizes_training_and_scoring_features(
    spark, odd_dir, tmp_path, assert_job_gives
):
    def summarize_column(rows, column):
        values = [
            row[column]
            for row in rows
            if row[column] is not None and not math.isnan(row[column])
        ]
        return [len(rows) - len(values), min(values), fmean(values), max(values)]

    for job_name in ("training_feature_table", "scoring_feature_table"):
        JOBS[job_name](spark, odd_dir, out_dir=str(tmp_path))
    training_rows, scoring_rows = (
        to_records(TableStore(spark, str(tmp_path)).read(f"{kind}_features"))
        for kind in ("training", "scoring")
    )
    expected = {
        (name,): summarize_column(training_rows, name)
        + summarize_column(scoring_rows, name)
        for name in MODEL_INPUTS
    }
    assert_job_gives("feature_drift_report", expected)


def test_input_quality_report_matches_hand_computed_values(spark, tmp_path):
    history = [
        make_transaction("sound", 1, "A", "B", fraud_flag=1),
        make_transaction(
            "misspelt and padded", 1, "A ", "B", operation=" OP_03", fraud_flag=1
        ),
        make_transaction("blank", 1, "", None, operation="", amount=math.nan),
        make_transaction(
            "to itself",
            1,
            "A",
            "A",
            operation=None,
            amount=0.0,
            origin_balance_after=math.nan,
        ),
    ]
    data_dir = write_tables(tmp_path, tx_history=history, tx_scoring=history[1:2])
    actual = index_by_key(
        JOBS["input_quality_report"](spark, data_dir), "input", "defect"
    )
    assert {
        key: (row["n"], row["share"], row["frauds"])
        for key, row in actual.items()
        if row["n"]
    } == {
        ("tx_history", "missing_operation"): (2, 0.5, 0),
        ("tx_history", "misspelt_risk_operation"): (1, 0.25, 1),
        ("tx_history", "missing_account"): (1, 0.25, 0),
        ("tx_history", "padded_account"): (1, 0.25, 1),
        ("tx_history", "self_transfer"): (1, 0.25, 0),
        ("tx_history", "missing_amount"): (1, 0.25, 0),
        ("tx_history", "amount_not_positive"): (1, 0.25, 0),
        ("tx_history", "missing_balance"): (1, 0.25, 0),
        ("tx_scoring", "misspelt_risk_operation"): (1, 1.0, None),
        ("tx_scoring", "padded_account"): (1, 1.0, None),
    }
