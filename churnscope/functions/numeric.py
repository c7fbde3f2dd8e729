"""Exact decimal rounding of doubles as Spark column expressions.

``round_half_even(x, 2)`` rounds the exact binary value of ``x`` (so 1.015,
stored as 1.01499999..., gives 1.01 and 0.125 gives 0.12), matching
Python's ``round``.  The product x * 10^d is split into its rounded value
and exact error with Dekker's two-product, so the half-way test is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2^27 + 1, Veltkamp splitting constant for doubles


def _scaled(x: Column, digits: int):
    scale = float(10 ** digits)
    p = x * scale
    c = x * _SPLITTER
    hi = c - (c - x)
    lo = x - hi
    err = (hi * scale - p) + lo * scale
    return p, err, scale


def _round(x: Column, digits: int, half_even: bool) -> Column:
    p, err, scale = _scaled(x, digits)
    fl = F.floor(p).cast("double")
    at_half = (p - fl) == 0.5
    if half_even:
        tie = F.rint(p)
    else:
        tie = F.when(p > 0, fl + 1.0).otherwise(fl)
    r = (F.when(at_half & (err > 0), fl + 1.0)
          .when(at_half & (err < 0), fl)
          .when(at_half, tie)
          .otherwise(F.rint(p)))
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(r / scale)


def round_half_even(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, exact halves to even (Python ``round``)."""
    return _round(x, digits, True)


def round_half_up(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, exact halves away from zero."""
    return _round(x, digits, False)


def round_half_even_sql(x: str, digits: int) -> str:
    """The same rounding as DuckDB SQL text, for reference queries."""
    return _round_sql(x, digits, True)


def round_half_up_sql(x: str, digits: int) -> str:
    return _round_sql(x, digits, False)


def _round_sql(x: str, digits: int, half_even: bool) -> str:
    scale = f"{float(10 ** digits)!r}"
    p = f"(({x}) * {scale})"
    c = f"(({x}) * {_SPLITTER!r})"
    hi = f"({c} - ({c} - ({x})))"
    lo = f"(({x}) - {hi})"
    err = f"(({hi} * {scale} - {p}) + {lo} * {scale})"
    fl = f"floor({p})"
    tie = f"round_even({p}, 0)" if half_even else f"(CASE WHEN {p} > 0 THEN {fl} + 1 ELSE {fl} END)"
    return (f"(CASE WHEN ({x}) IS NULL THEN NULL "
            f"WHEN {p} - {fl} = 0.5 AND {err} > 0 THEN {fl} + 1 "
            f"WHEN {p} - {fl} = 0.5 AND {err} < 0 THEN {fl} "
            f"WHEN {p} - {fl} = 0.5 THEN {tie} "
            f"ELSE round_even({p}, 0) END / {scale})")
