"""Tests for the physical plan properties that jobs need in order to scale to large inputs."""

import re

import pytest

from tests.support import configured, get_executed_plan
from txrisk.jobs import JOBS


def find_file_scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


def parse_scan_columns(scan: str) -> set[str]:
    return set(re.findall(r"(\w+):", scan.split("ReadSchema: ")[1]))


@pytest.fixture
def plan_of(spark, tiny_dir):
    """Yield a function that returns a job's executed plan with automatic broadcast joins disabled."""
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 2_000,
        },
    ):
        yield lambda name: get_executed_plan(JOBS[name](spark, tiny_dir))


@pytest.mark.parametrize(
    "name",
    [
        "feature_matrix",
        "mule_pass_through",
        "point_in_time_velocity",
        "id_set_difference",
        "blend_weight_search",
    ],
)
def test_no_forced_broadcast_cross_join_or_python_udf(plan_of, name):
    assert not re.search("Broadcast|Cartesian|NestedLoop|Python|Pandas", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["ledger_consistency", "magnitudes_and_ratios", "segment_split", "temporal_folds"],
)
def test_row_level_jobs_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_feature_job_prunes_columns_and_pushes_down_segment_filter(plan_of):
    plan = plan_of("smoothed_target_rate")
    (history_scan,), (scoring_scan,) = find_file_scans(
        plan, "tx_history"
    ), find_file_scans(plan, "tx_scoring")
    assert parse_scan_columns(history_scan) == {
        "operation",
        "destination_account",
        "fraud_flag",
    }
    assert parse_scan_columns(scoring_scan) == {
        "id",
        "operation",
        "destination_account",
    }
    assert all(
        "EqualNullSafe(operation,op_03)" in scan
        for scan in (history_scan, scoring_scan)
    )


def test_velocity_window_filter_is_pushed_down(plan_of):
    history_scans = find_file_scans(plan_of("velocity_recent_features"), "tx_history")
    assert history_scans and all(
        "GreaterThan(period," in scan for scan in history_scans
    )


@pytest.mark.parametrize("name", ["score_preview", "review_queue"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["precision_recall_curve", "amount_vs_history", "point_in_time_velocity"]
)
def test_ordered_computations_avoid_single_partition(plan_of, name):
    assert "SinglePartition" not in plan_of(name)
