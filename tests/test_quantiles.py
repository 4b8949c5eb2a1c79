import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forkcast.operators.quantiles import RankIndex, approx_quantiles, exact_quantiles

PROBS = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]


def test_exact_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng, size = np.random.default_rng(1), 30_000
    columns = {
        "normal": rng.normal(size=size),
        "mostly_one_value": np.where(rng.random(size) < 0.9, 3.0, rng.random(size)),
        "all_magnitudes": rng.choice([-1, 1], size)
        * 10.0 ** rng.uniform(-300, 300, size),
        "adjacent_doubles": np.append(
            1 + np.arange(size - 1) * np.finfo(float).eps, 1.001
        ),
        "counts": rng.geometric(0.1, size).astype(float) - 2,
    }
    actual = exact_quantiles(
        spark.createDataFrame(pa.table(columns)), list(columns), PROBS
    )
    for name, values in columns.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, PROBS), rtol=1e-15, err_msg=name
        )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e6, 1e6) | st.sampled_from([0.0, -0.0, 1.0]),
        min_size=1,
        max_size=40,
    )
)
def test_exact_quantiles_match_numpy_on_small_inputs(spark, values):
    actual = exact_quantiles(
        spark.createDataFrame(pa.table({"x": values})), ["x"], PROBS
    )
    assert actual["x"] == pytest.approx(np.quantile(values, PROBS), rel=1e-12, abs=1e-9)


def test_quantiles_ignore_null_and_nan(spark):
    df = spark.createDataFrame(
        [(None, 1.0), (float("nan"), None), (None, 2.0)], "x double, y double"
    )
    assert exact_quantiles(df, ["x", "y"], [0.5]) == {"x": [None], "y": [1.5]}
    assert approx_quantiles(df, ["x", "y"], [1.0], 0.01) == {"x": [None], "y": [2.0]}


def test_median_with_added_values_matches_median_of_combined_values(spark):
    rng = np.random.default_rng(2)
    columns = {
        "many": rng.integers(20, size=30).astype(float).tolist(),
        "one": [7.0],
        "none": [],
    }
    padded = {
        name: pa.array(values + [None] * (30 - len(values)), pa.float64())
        for name, values in columns.items()
    }
    rank_index = RankIndex(spark.createDataFrame(pa.table(padded)), list(columns))
    for name, values in columns.items():
        for _ in range(300):
            added_counts = [
                (rng.integers(-5, 50) / 2, int(rng.integers(25)))
                for _ in range(rng.integers(5))
            ]
            combined = values + [
                value for value, count in added_counts for _ in range(count)
            ]
            assert rank_index.median_with(name, added_counts) == (
                np.median(combined) if combined else None
            )
