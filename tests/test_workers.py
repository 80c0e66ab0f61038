"""Tests that Python task code runs on executors that do not have txrisk installed."""

import os
import subprocess
import sys
from pathlib import Path

import txrisk

SCRIPT = """
import sys

sys.path.insert(0, sys.argv[1])
from txrisk.features.correlations import pairwise_correlations
from txrisk.models.boosting import Learner, TrainingSet
from txrisk.models.explanations import explain
from txrisk.models.trees import with_vectors
from txrisk.session import build_session
from txrisk.settings import Boosting

spark = build_session("workers", {"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"})
rows = spark.range(20).selectExpr("id", "int(id > 9) AS fraud_flag", "array(float(id)) AS features")
assert pairwise_correlations(rows, ["id", "fraud_flag"]).first().correlation > 0.8
matrix = with_vectors(rows, 1)
model = TrainingSet(matrix, ["x"], "the test matrix").fit(Learner(1), Boosting(), trees=1, seed=1)
assert explain(model, matrix.where("id = 19"), []).first().reasons == ["x"]
"""


def test_correlations_and_explanations_run_without_txrisk_on_executors(tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", SCRIPT, str(Path(txrisk.__file__).parents[1])]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)
