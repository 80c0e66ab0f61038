"""Test pairwise correlations against an exact-arithmetic reference implementation."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.support import configured, index_by_key
from txrisk.features.correlations import pairwise_correlations
from txrisk.plans import feature_tables
from txrisk.sources.store import TableStore


def exact_correlation(xs, ys):
    pairs = [
        (Fraction(x), Fraction(y))
        for x, y in zip(xs, ys, strict=True)
        if math.isfinite(x) and math.isfinite(y)
    ]

    def comoment(i, j):
        sum_of_products = sum(pair[i] * pair[j] for pair in pairs)
        return len(pairs) * sum_of_products - sum(pair[i] for pair in pairs) * sum(
            pair[j] for pair in pairs
        )

    scaled_cov = comoment(0, 1)
    scaled_var_product = comoment(0, 0) * comoment(1, 1)
    return len(pairs), (
        math.sqrt(scaled_cov**2 / scaled_var_product) * (1 if scaled_cov > 0 else -1)
        if scaled_var_product
        else None
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_handles_extreme_constant_and_missing_values(spark, partitions):
    rng = np.random.default_rng(3)
    base = rng.normal(size=200)
    missing_mask = np.arange(200) % 5 == 0
    columns = {
        "base": base,
        "opposite": -3 * base,
        "far_from_zero": 1e9 + base + rng.normal(size=200),
        "huge": np.tanh(base) * 1.7e308,
        "tiny": (base + rng.normal(size=200)) * 1e-300,
        "gappy": np.where(
            missing_mask, rng.choice([np.nan, np.inf, -np.inf], 200), base**2
        ),
        "huge_in_the_gaps": np.where(missing_mask, 1e200, base),
        "constant_outside_the_gaps": np.where(missing_mask, base, 0.1),
        "constant": np.full(200, 0.1),
        "once": np.where(np.arange(200) == 1, 1.0, np.nan),
        "never": np.full(200, np.nan),
    }
    df = spark.createDataFrame(
        pa.table({**columns, "once": pa.array(columns["once"], from_pandas=True)})
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 16}):
        actual = index_by_key(
            pairwise_correlations(df.repartition(partitions), list(columns)),
            "feature_a",
            "feature_b",
        )
    assert set(actual) == set(combinations(sorted(columns), 2))
    for (a, b), row in actual.items():
        assert (row["n"], row["correlation"]) == pytest.approx(
            exact_correlation(columns[a], columns[b]), abs=1e-7
        )
        assert abs(row["correlation"] or 0) <= 1


def test_empty_input_returns_all_pairs(spark):
    empty_df = spark.createDataFrame([], "b double, a int")
    assert list(map(tuple, pairwise_correlations(empty_df, ["b", "a"]).collect())) == [
        ("a", "b", 0, None)
    ]


def test_feature_correlations_match_pandas_on_training_table(spark, odd_dir, tmp_path):
    feature_tables.training_feature_table(spark, odd_dir, out_dir=str(tmp_path))
    features_pdf = (
        TableStore(spark, str(tmp_path))
        .read("training_features")
        .drop("id")
        .toArrow()
        .to_pandas()
        .astype(float)
    )
    actual = index_by_key(
        feature_tables.feature_correlations(spark, odd_dir), "feature_a", "feature_b"
    )
    finite_mask = np.isfinite(features_pdf).astype(int)
    expected = features_pdf.corr().to_dict()
    expected_counts = (finite_mask.T @ finite_mask).to_dict()
    assert len(actual) == 11_175
    for (a, b), row in actual.items():
        assert row["n"] == expected_counts[a][b]
        assert row["correlation"] == (
            None
            if math.isnan(expected[a][b])
            else pytest.approx(expected[a][b], abs=1e-9)
        )
