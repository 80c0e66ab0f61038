import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import index_by_key
from txrisk.operators.ordered import add_running_totals
from txrisk.operators.quantiles import SORT_LIMIT, exact_quantile, exact_quantile_by
from txrisk.sources.tables import create_local_table

_VALUE_GENERATORS = {
    "spread out": lambda rng: rng.lognormvariate(8, 3) - 50,
    "tied at the median": lambda rng: (
        500.0 if rng.random() < 0.34 else rng.uniform(0, 1000)
    ),
    "two values": lambda rng: float(rng.random() < 0.5),
}


def _create_amount_df(spark, values):
    return create_local_table(spark, [(value,) for value in values], "amount double")


@pytest.mark.parametrize("shape", _VALUE_GENERATORS)
@pytest.mark.parametrize(
    "sort_limit", [SORT_LIMIT, 1], ids=["few candidates", "many candidates"]
)
def test_quantile_of_large_column_is_exact(spark, shape, sort_limit):
    rng = random.Random(shape)
    values = [_VALUE_GENERATORS[shape](rng) for _ in range(30_002)]
    assert exact_quantile(
        _create_amount_df(spark, [None, *values]), "amount", 0.5, sort_limit
    ) == np.median(values)


def test_median_between_two_tied_groups_is_their_mean(spark):
    assert (
        exact_quantile(_create_amount_df(spark, [1.0, 4.0] * 10_000), "amount", 0.5)
        == 2.5
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(-5, 5).map(float), min_size=1, max_size=9),
    st.sampled_from([0.0, 0.5, 0.75, 1.0]),
)
def test_quantile_of_small_column_interpolates(spark, values, quantile):
    assert exact_quantile(
        _create_amount_df(spark, values), "amount", quantile
    ) == np.quantile(values, quantile)


def test_inaccurate_sketch_does_not_change_quantile(spark):
    df = _create_amount_df(spark, map(float, range(101)))
    assert exact_quantile(df, "amount", 0.5, sketch=(101, [70.0, 80.0] * 13)) == 50


def test_quantile_of_all_null_column_is_none(spark):
    assert exact_quantile(_create_amount_df(spark, [None]), "amount", 0.5) is None


@pytest.mark.parametrize(
    "sort_limit", [SORT_LIMIT, 6, 0], ids=["all small", "some large", "all large"]
)
def test_grouped_quantile_is_exact_for_small_and_large_groups(spark, sort_limit):
    rng = random.Random(3)
    groups = {
        f"size {size}": [rng.randint(-9, 30) / 4 for _ in range(size)]
        for size in [*range(1, 12), 400]
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        ("empty", None),
        (None, 1.0),
    ]
    df = create_local_table(spark, rows, "account string, amount double")
    actual = index_by_key(
        exact_quantile_by(df, ["account"], "amount", 0.75, "q75", sort_limit), "account"
    )
    assert {name: row["q75"] for name, row in actual.items()} == {
        name: np.quantile(values, 0.75) for name, values in groups.items()
    }


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_accumulate_across_ranges(spark, descending):
    rows = [
        (group, 0.5 + step * 1e-12, step % 7)
        for group, size in (("a", 500), ("b", 1))
        for step in range(size)
    ]
    histogram_df = create_local_table(spark, rows, "group string, value double, n long")
    actual = index_by_key(
        add_running_totals(histogram_df, ["group"], "value", ["n"], descending),
        "group",
        "value",
    )
    assert len(actual) == len(rows)
    for group, value, _ in rows:
        group_rows = [(other, n) for name, other, n in rows if name == group]
        running_total = sum(
            n
            for other, n in group_rows
            if (other >= value if descending else other <= value)
        )
        assert actual[group, value]["n_running"] == running_total
        assert actual[group, value]["n_total"] == sum(n for _, n in group_rows)
