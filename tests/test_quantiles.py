"""Exact quantiles against NumPy, including ties, infinities and the bracketed path."""

import numpy as np
import pytest

from churnscope.operators.quantiles import approx_quantiles, column_quantiles, exact_quantiles


def _numpy_q(values, p):
    return float(np.percentile(np.asarray(values, dtype=float), p * 100, method="linear"))


# Whole groups in one buffer; brackets; brackets narrowed until they hold few values.
LIMITS = [{}, {"small_group": 0, "accuracy": 50}, {"small_group": 0, "accuracy": 50, "bracket_values": 12}]


@pytest.mark.parametrize("limits", LIMITS)
def test_exact_quantiles_match_numpy(spark, limits):
    rng = np.random.default_rng(7)
    rows = []
    groups = {"a": rng.normal(size=900), "b": rng.integers(0, 5, size=700).astype(float),
              "c": np.array([3.0]), None: rng.exponential(size=300)}
    for g, vals in groups.items():
        rows += [(g, float(v)) for v in vals]
    rows += [("a", None), ("b", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.8, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"], **limits).collect()}
    for g, vals in groups.items():
        assert got[g]["n"] == len(vals)
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(_numpy_q(vals, p), rel=1e-12, abs=1e-12)


def test_global_quantile_and_infinity(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, float("inf"), float("nan"), None]], "v double")
    row = exact_quantiles(df, "v", [0.5, 0.8]).first()
    assert row["n"] == 4 and row["q0"] == 2.5 and row["q1"] == float("inf")
    row = exact_quantiles(spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double"), "v", [0.8]).first()
    assert row["q0"] == pytest.approx(5.8)


def test_empty_input_has_no_rows(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(df, "v", [0.5]).count() == 0


@pytest.mark.parametrize("limits", LIMITS)
def test_heavy_tie_group_is_exact(spark, limits):
    # a third of all rows share one value
    vals = [7.0] * 400 + [float(i) for i in range(800)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    probs = [0.2, 0.5, 0.9]
    row = exact_quantiles(df, "v", probs, **limits).first()
    for i, p in enumerate(probs):
        assert row[f"q{i}"] == pytest.approx(_numpy_q(vals, p))


def test_approx_quantiles_rank_error(spark):
    vals = list(range(10_000))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    row = approx_quantiles(df, "v", [0.1, 0.5, 0.9], accuracy=1000).first()
    for i, p in enumerate([0.1, 0.5, 0.9]):
        assert abs(row[f"q{i}"] - p * 10_000) <= 0.01 * 10_000


def test_columns_share_one_result_row(spark):
    df = spark.createDataFrame([(i, float(i * i)) for i in range(11)] + [(None, float("nan"))], "a int, b double")
    row = column_quantiles(df, ["a", "b"], 0.75).first()
    assert row["a"] == 7.5 and row["b"] == pytest.approx(56.5)
