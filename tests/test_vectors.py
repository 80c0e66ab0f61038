"""Tests for converting feature matrix rows into the vectors used by the learners."""

import math

import numpy as np

from txrisk.models.trees import with_vectors
from txrisk.sources.tables import create_local_table

FLOAT32_LIMIT = float(np.float32(3.4e38))


def test_only_out_of_range_values_are_clipped(spark):
    inputs = [
        [1.5, -999.0],
        [math.inf, 2.0],
        [3.0, -math.inf],
        [3.402e38, -3.402e38],
        [FLOAT32_LIMIT, -FLOAT32_LIMIT],
        [math.nan, 0.0],
    ]
    expected = [
        [1.5, -999.0],
        [FLOAT32_LIMIT, 2.0],
        [3.0, -FLOAT32_LIMIT],
        [FLOAT32_LIMIT, -FLOAT32_LIMIT],
        [FLOAT32_LIMIT, -FLOAT32_LIMIT],
        [FLOAT32_LIMIT, 0.0],
    ]
    matrix_df = create_local_table(
        spark, enumerate(inputs), "id int, features array<float>"
    )
    assert [
        list(row.features) for row in with_vectors(matrix_df, 2).orderBy("id").collect()
    ] == expected


def test_feature_expressions_are_not_inlined_into_non_codegen_transform(spark, capsys):
    with_vectors(
        spark.range(3).selectExpr(
            "array(float(log1p(id)), float(sqrt(id))) AS features"
        ),
        2,
    ).explain()
    plan_lines = capsys.readouterr().out.lower().splitlines()
    (feature_projection,) = [line for line in plan_lines if "log1p" in line]
    assert "transform(" not in feature_projection
