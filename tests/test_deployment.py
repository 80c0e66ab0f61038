"""Tests for the model lifecycle after backtesting: tuning, retraining, serving, explainability and monitoring."""

import math
import statistics
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    average_precision,
    make_transaction,
    write_tables,
)
from txrisk.features.layout import MODEL_INPUTS
from txrisk.plans.inputs import read_history
from txrisk.settings import Boosting, Settings, SourceConfig

SMALL_BOOSTING_CONFIG = Boosting(
    trees=3, patience=1, max_trees=3, min_budget=3, seeds_a=(1,), seeds_b=(1,)
)
SMALL_MODEL_SETTINGS = Settings(
    cuts=(95,), gate_threshold=0, boosting=SMALL_BOOSTING_CONFIG
)
TABLES = generate_edge_case_tables()


def group_versions_by_id(deliveries):
    versions = defaultdict(list)
    for row in sorted(deliveries, key=lambda row: row["delivery_id"]):
        versions[row["id"]].append(row)
    return versions


@pytest.mark.parametrize(
    ("name", "write"),
    [("ledger", pq.write_table), ("ledger.csv", pyarrow.csv.write_csv)],
)
def test_history_supports_custom_location_and_column_mapping(
    spark, tmp_path, name, write
):
    standard_dir = write_tables(
        tmp_path, tx_history=[make_transaction("t1", 3, "a", "b", fraud_flag=1)]
    )
    swapped_columns = {
        "origin_account": "destination_account",
        "destination_account": "origin_account",
    }
    column_mapping = {"id": "tx.ref", "fraud_flag": "is fraud", **swapped_columns}
    write(
        pq.read_table(tmp_path / "tx_history.parquet").rename_columns(column_mapping),
        tmp_path / name,
    )
    settings = Settings.from_mapping(
        {"history": {"location": str(tmp_path / name), "columns": column_mapping}}
    )
    assert_same_rows(
        read_history(spark, "nowhere", settings),
        read_history(spark, standard_dir, SMALL_MODEL_SETTINGS),
    )
    with pytest.raises(ValueError, match=r"lacks the columns \['id', 'fraud_flag'\]"):
        read_history(
            spark, "nowhere", Settings(history=SourceConfig(str(tmp_path / name)))
        )
    with pytest.raises(ValueError, match="no column roles"):
        SourceConfig(columns={"label": "is fraud"})
