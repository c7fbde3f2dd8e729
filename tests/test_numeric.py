"""Exact decimal rounding and the Student-t quantile."""

import random

import pytest

from churnscope.functions.numeric import round_half_even, round_half_up
from churnscope.functions.stats import t_quantile


def test_round_half_even_matches_python(spark):
    rnd = random.Random(3)
    values = [0.125, 1.015, 2.675, 0.5, 1.5, 2.5, -0.125, 72.45, 72.55, 1e-9, 12345.675]
    values += [round(rnd.uniform(-1000, 1000), rnd.randint(2, 4)) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round_half_even(df.x, 2).alias("r2"), round_half_even(df.x, 1).alias("r1")).collect()
    for row in got:
        assert row["r2"] == round(row["x"], 2)
        assert row["r1"] == round(row["x"], 1)


def test_round_half_up_on_exact_halves(spark):
    df = spark.createDataFrame([(0.125,), (2.5,), (7.745,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up(df.x, 2)).collect()]
    # 7.745 is stored just above the half, so it rounds up either way.
    assert got == [0.13, 2.5, 7.75, None]


def test_segment_share_example(spark):
    df = spark.createDataFrame([(562 / 775 * 100.0,)], "x double")
    assert df.select(round_half_even(df.x, 1)).first()[0] == 72.5


@pytest.mark.parametrize("p,df,expected", [
    (0.975, 4, 2.776445105), (0.975, 1, 12.70620474), (0.975, 30, 2.042272456),
    (0.95, 10, 1.812461123), (0.995, 3, 5.840909309), (0.975, 1e9, 1.959963985)])
def test_t_quantile_table(p, df, expected):
    assert t_quantile(p, df).item() == pytest.approx(expected, rel=1e-8)
