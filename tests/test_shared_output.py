"""Tests that jobs sharing an output directory do not affect each other's results."""

import inspect
from dataclasses import replace

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_same_rows, run_duckdb_sql, write_tables
from txrisk.jobs import JOBS
from txrisk.plans import profiles_sql
from txrisk.settings import Boosting, Settings

SMALL_BOOSTING_CONFIG = Boosting(
    trees=3, patience=1, max_trees=3, min_budget=3, seeds_a=(1,), seeds_b=(1,)
)
SMALL_MODEL_SETTINGS = Settings(cuts=(95,), boosting=SMALL_BOOSTING_CONFIG)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, data_dir: JOBS[name](
        spark, data_dir, out_dir=str(tmp_path / "out"), settings=SMALL_MODEL_SETTINGS
    )


@pytest.fixture
def other_history(tmp_path):
    return write_tables(
        tmp_path / "other", tx_history=generate_edge_case_tables(seed=8)["tx_history"]
    )


def test_refresh_retains_feed_updates_after_pair_profile_rebuild(run, odd_dir):
    for job_name in ("refresh_pair_profiles", "pair_profile_table"):
        run(job_name, odd_dir)
    assert_same_rows(
        run("refresh_pair_profiles", odd_dir),
        run_duckdb_sql(profiles_sql.REFRESH_PAIR_PROFILES, odd_dir),
    )
