import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from tests.metering import metered
from tests.support import (
    assert_same_rows,
    average_precision,
    configured,
    index_by_key,
    to_records,
    run_duckdb_sql,
)
from txrisk.evaluation import precision
from txrisk.evaluation.bootstrap import bootstrap_average_precision
from txrisk.evaluation.calibration import calibrate
from txrisk.functions.draws import sample_poisson
from txrisk.plans import evaluation, evaluation_sql
from txrisk.settings import DEFAULT_SETTINGS
from txrisk.sources.store import TableStore
from txrisk.sources.tables import create_local_table

TIED_SCORES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 1), (0.0, 0), (-0.0, 0)]

LOGGED_ROWS_SQL = """
SELECT cuts.cut, h.id, period, fraud_flag, p_a, p_b
FROM tx_history h CROSS JOIN (VALUES (75), (85), (95)) cuts(cut)
LEFT JOIN (SELECT DISTINCT * FROM learner_scores) s ON s.id = h.id AND s.cut = cuts.cut AND operation = 'op_03'"""


def test_average_precision_groups_ties_and_depends_only_on_ranking(spark):
    rescalings = {
        "plain": lambda score: score,
        "squeezed": lambda score: 0.5 + score * 1e-9,
        "wide": math.exp,
    }
    rows = [
        (name, rescale(score), label)
        for name, rescale in rescalings.items()
        for score, label in TIED_SCORES
    ]
    scored_df = create_local_table(
        spark, [*rows, ("honest", 0.3, 0)], "scale string, score double, fraud_flag int"
    )
    actual = {
        name: row["ap"]
        for name, row in index_by_key(
            precision.average_precision(scored_df, ["scale"]), "scale"
        ).items()
    }
    assert (
        actual["plain"]
        == actual["squeezed"]
        == actual["wide"]
        == pytest.approx((1 + 2 / 3 + 3 / 4) / 3)
    )
    assert actual["honest"] == 0


def test_failed_quality_gate_keeps_previous_blend_weight(
    spark, tiny_dir, odd_dir, tmp_path
):
    out_dir = str(tmp_path)
    approved_df = evaluation.quality_gate(
        spark,
        tiny_dir,
        out_dir=out_dir,
        settings=replace(DEFAULT_SETTINGS, gate_threshold=0),
    )
    rejected_df = evaluation.quality_gate(
        spark,
        odd_dir,
        out_dir=out_dir,
        settings=replace(DEFAULT_SETTINGS, gate_threshold=1),
    )
    assert (approved_df.first().passed, rejected_df.first().passed) == (True, False)
    assert_same_rows(TableStore(spark, out_dir).read("approved_blend"), approved_df)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "empty_dir"])
def test_approximate_precision_is_within_tolerance_without_exact_fallback(
    spark, request, monkeypatch, tables
):
    monkeypatch.delattr(precision, "average_precision")
    data_dir = request.getfixturevalue(tables)
    exact = run_duckdb_sql(evaluation_sql.AVERAGE_PRECISION, data_dir)
    assert_same_rows(
        evaluation.approx_average_precision(spark, data_dir), exact, tolerance=0.005
    )


@pytest.mark.parametrize(
    "score", ["raw", "pow(raw, 8)", "IF(id % 3 = 0, 0.8123, raw)", "0.5 + raw * 1e-7"]
)
def test_approximate_precision_handles_skewed_scores_and_shuffles_only_bins(
    spark, score
):
    scored_df = spark.range(200_000, numPartitions=2).selectExpr(
        "1 AS cut",
        "CAST(id % 5 = 0 AS INT) AS fraud_flag",
        "0.8 * rand(1) + fraud_flag / 5 AS raw",
        f"{score} AS score",
    )
    exact = precision.average_precision(scored_df, ["cut"]).first()
    with metered(spark) as metrics:
        estimate = precision.approximate_average_precision(scored_df, ["cut"]).first()
    assert estimate == pytest.approx(exact, abs=0.001)
    assert metrics.rows_shuffled < 50_000


@pytest.mark.parametrize("mean", [0, 1, 7, 10**9])
def test_poisson_samples_are_deterministic_per_key(spark, mean):
    def collect_samples(num_partitions):
        df = spark.range(-10_000, 10_000, numPartitions=num_partitions)
        return dict(df.select("id", sample_poisson(lit(mean), col("id"))).collect())

    samples = collect_samples(1)
    assert samples == collect_samples(3)
    assert (np.mean([*samples.values()]), np.var([*samples.values()])) == pytest.approx(
        (mean, mean), rel=0.05
    )


def test_confidence_interval_matches_standard_bootstrap_with_many_frauds(spark):
    scored_df = spark.range(30_000, numPartitions=2).selectExpr(
        "1 AS cut",
        "CAST(id % 5 = 0 AS INT) AS fraud_flag",
        "randn(1) + 1.5 * fraud_flag AS score",
    )
    actual = bootstrap_average_precision(scored_df, ["cut"]).first()
    labels = scored_df.orderBy(desc("score")).toArrow()["fraud_flag"].to_numpy()
    rng = np.random.default_rng(0)

    def compute_resampled_ap():
        weights = np.bincount(
            rng.integers(len(labels), size=len(labels)), minlength=len(labels)
        )
        return np.average(
            np.cumsum(weights * labels) / np.maximum(np.cumsum(weights), 1),
            weights=weights * labels,
        )

    low, high = np.quantile(
        [compute_resampled_ap() for _ in range(1_000)], [0.05, 0.95]
    )
    assert (actual.ap_low, actual.ap_high) == pytest.approx(
        (low, high), abs=(high - low) / 6
    )


def test_confidence_interval_matches_standard_bootstrap(spark, sample_dir):
    logged_pdf = run_duckdb_sql(LOGGED_ROWS_SQL, sample_dir).to_pandas().fillna(0)
    rng = np.random.default_rng(0)
    for cut, actual in index_by_key(
        evaluation.gate_noise_interval(spark, sample_dir), "cut"
    ).items():
        fold_pdf = logged_pdf[(logged_pdf.cut == cut) & (logged_pdf.period >= cut)]
        labels = fold_pdf.fraud_flag.to_numpy()
        scores = ((fold_pdf.p_a + fold_pdf.p_b) / 2).to_numpy()
        assert actual["ap"] == pytest.approx(average_precision(labels, scores))

        meets_threshold = (scores[:, None] >= scores[labels == 1]).astype(float)
        weights = rng.multinomial(
            len(fold_pdf), np.full(len(fold_pdf), 1 / len(fold_pdf)), size=2_000
        ).astype(float)
        precisions = (
            (weights * labels)
            @ meets_threshold
            / np.maximum(weights @ meets_threshold, 1)
        )
        low, high = np.quantile(
            np.average(precisions, axis=1, weights=weights[:, labels == 1]),
            [0.05, 0.95],
        )
        assert (actual["ap_low"], actual["ap_high"]) == pytest.approx(
            (low, high), abs=(high - low) / 4
        )


def test_confidence_interval_is_zero_for_empty_input(spark, empty_dir):
    assert [
        row[1:] for row in evaluation.gate_noise_interval(spark, empty_dir).collect()
    ] == [(0, 0, 0)] * 3


def reference_isotonic_fit(points):
    """Return the distinct scores and their isotonic fit, using the max-min formula over all contiguous score ranges."""
    scores = sorted({score for score, _ in points})
    cum_frauds = np.cumsum(
        [
            0,
            *(
                sum(label for score, label in points if score == value)
                for value in scores
            ),
        ]
    )
    cum_counts = np.cumsum(
        [0, *(sum(score == value for score, _ in points) for value in scores)]
    )
    rates = [
        (
            (cum_frauds[i + 1 :] - cum_frauds[: i + 1, None])
            / (cum_counts[i + 1 :] - cum_counts[: i + 1, None])
        )
        .min(axis=1)
        .max()
        for i in range(len(scores))
    ]
    return scores, rates


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_calibration_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    logged_rows = [
        row
        for row in to_records(run_duckdb_sql(LOGGED_ROWS_SQL, data_dir))
        if row["p_a"] is not None
    ]
    expected = {}
    for cut in DEFAULT_SETTINGS.cuts:
        fold = [row for row in logged_rows if row["cut"] == cut]
        fitted = reference_isotonic_fit(
            [
                (row["p_a"], row["fraud_flag"])
                for row in fold
                if cut - 15 <= row["period"] < cut
            ]
        )
        expected |= {
            (cut, row["id"]): np.interp(row["p_a"], *fitted)
            for row in fold
            if row["period"] >= cut
        }
    actual = index_by_key(evaluation.calibrate_scores(spark, data_dir), "cut", "id")
    assert {key: row["calibrated"] for key, row in actual.items()} == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("size", [0, 1, 300])
def test_calibration_is_exact_across_partitions_and_null_without_labels(spark, size):
    rng = random.Random(size)
    points = [
        (score, int(rng.random() < score))
        for score in (round(rng.random(), 2) for _ in range(size))
    ]
    scores_df = create_local_table(
        spark, [(step / 37,) for step in range(38)], "p double"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual = calibrate(
            scores_df,
            create_local_table(spark, points, "p double, fraud_flag int"),
            "p",
        ).collect()
    expected = [
        np.interp(row.p, *reference_isotonic_fit(points)) if points else None
        for row in actual
    ]
    assert [row.calibrated for row in actual] == pytest.approx(expected, abs=1e-9)
