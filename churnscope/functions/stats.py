"""Student-t quantiles without SciPy, vectorised over NumPy arrays.

The t distribution function comes from the regularised incomplete beta
function (a continued fraction); the quantile is found by
bisection to full double precision.  Very large degrees of freedom use the
Cornish-Fisher expansion around the normal quantile, whose error there is
far below double precision.  ``student_t_quantile`` wraps this as an
Arrow-batched pandas UDF so it runs on executors over aggregated rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _each(function, x: np.ndarray) -> np.ndarray:
    """Apply a scalar function to every element."""
    return np.fromiter(map(function, x.ravel()), float, x.size).reshape(x.shape)


def _beta_fraction(a, b, x):
    """The continued fraction 1/(1 + d1/(1 + d2/(1 + ...))) of the incomplete beta function.

    Evaluated from the tail up; the terms needed grow with the square root of
    the larger parameter.
    """
    total = np.ones_like(x)
    for k in range(80 + int(4 * math.sqrt(max(a.max(), b.max()))), 0, -1):
        m = k // 2
        if k % 2:
            term = -(a + m) * (a + b + m) / ((a + 2 * m) * (a + 2 * m + 1))
        else:
            term = m * (b - m) / ((a + 2 * m - 1) * (a + 2 * m))
        total = 1.0 + term * x / total
    return 1.0 / total


def incomplete_beta(a, b, x):
    """Regularised incomplete beta I_x(a, b) for arrays."""
    a, b, x = (np.asarray(v, dtype=float) for v in (a, b, x))
    a, b, x = np.broadcast_arrays(a, b, x)
    out = np.where(x <= 0, 0.0, 1.0)
    inner = (x > 0) & (x < 1)
    if inner.any():
        ai, bi, xi = a[inner], b[inner], x[inner]
        front = np.exp(_each(math.lgamma, ai + bi) - _each(math.lgamma, ai) - _each(math.lgamma, bi)
                       + ai * np.log(xi) + bi * np.log1p(-xi))
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty_like(xi)
        if direct.any():
            res[direct] = front[direct] * _beta_fraction(ai[direct], bi[direct], xi[direct]) / ai[direct]
        if (~direct).any():
            nd = ~direct
            res[nd] = 1.0 - front[nd] * _beta_fraction(bi[nd], ai[nd], 1.0 - xi[nd]) / bi[nd]
        out = out.astype(float)
        out[inner] = res
    return out


def t_cdf(t, df):
    t, df = np.broadcast_arrays(np.asarray(t, dtype=float), np.asarray(df, dtype=float))
    x = df / (df + t * t)
    tail = 0.5 * incomplete_beta(df / 2.0, 0.5, x)
    return np.where(t >= 0, 1.0 - tail, tail)


def _normal_quantile(p):
    """Inverse normal CDF: rational start refined by Newton steps on erfc."""
    p = np.asarray(p, dtype=float)
    # Initial guess from a logistic-style approximation, then Newton.
    q = np.clip(p, 1e-300, 1 - 1e-16)
    z = np.sqrt(-2.0 * np.log(np.minimum(q, 1 - q)))
    z = z - (2.515517 + 0.802853 * z + 0.010328 * z * z) / (
        1 + 1.432788 * z + 0.189269 * z * z + 0.001308 * z ** 3)
    z = np.where(q < 0.5, -z, z)
    for _ in range(6):
        cdf = 0.5 * _each(math.erfc, -z / math.sqrt(2.0))
        pdf = np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
        z = z - (cdf - q) / pdf
    return z


def t_quantile(p, df):
    """Quantile of Student's t with ``df`` degrees of freedom at probability ``p``."""
    p, df = np.broadcast_arrays(np.asarray(p, dtype=float), np.asarray(df, dtype=float))
    out = np.full(p.shape, np.nan)
    ok = (df > 0) & (p > 0) & (p < 1)
    big = ok & (df > 1e5)
    if big.any():
        z, v = _normal_quantile(p[big]), df[big]
        g1 = (z ** 3 + z) / 4
        g2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96
        g3 = (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384
        g4 = (79 * z ** 9 + 776 * z ** 7 + 1482 * z ** 5 - 1920 * z ** 3 - 945 * z) / 92160
        out[big] = z + g1 / v + g2 / v ** 2 + g3 / v ** 3 + g4 / v ** 4
    small = ok & ~big
    if small.any():
        ps, vs = p[small], df[small]
        upper = np.where(ps >= 0.5, ps, 1 - ps)
        lo = np.zeros_like(ps)
        hi = np.ones_like(ps)
        while True:
            short = t_cdf(hi, vs) < upper
            if not short.any():
                break
            hi = np.where(short, hi * 2.0, hi)
        for _ in range(200):
            mid = 0.5 * (lo + hi)
            below = t_cdf(mid, vs) < upper
            lo = np.where(below, mid, lo)
            hi = np.where(below, hi, mid)
            if np.all(hi - lo <= 4e-16 * np.maximum(1.0, hi)):
                break
        t = 0.5 * (lo + hi)
        out[small] = np.where(ps >= 0.5, t, -t)
    return out


@F.pandas_udf(T.DoubleType())
def _t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(t_quantile(p.to_numpy(dtype=float), df.to_numpy(dtype=float)))


def student_t_quantile(p: Column, df: Column) -> Column:
    """Column expression for the t quantile; evaluated in Arrow batches."""
    return _t_quantile_udf(p.cast("double"), df.cast("double"))
