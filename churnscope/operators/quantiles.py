"""Exact and approximate quantiles that stay distributed at any table size.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so it serves only while the largest group is small.  In
larger groups each wanted rank is bracketed with ``percentile_approx`` (rank
error at most n / accuracy), and the brackets are narrowed until none holds
more values than one task may rank.  The values inside are counted per distinct
value (a partial aggregate, so a value held by a third of all rows costs one
row) and their cumulative counts are walked.  The result is the linear
interpolation between order statistics at position p x (n - 1), as pandas,
NumPy and DuckDB's ``quantile_cont`` define it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.joins import bounded_broadcast

DEFAULT_ACCURACY = 10_000
SMALL_GROUP = 50_000        # values of one group that an aggregation buffer may hold
BRACKET_VALUES = 500_000    # values of one bracket that one task may rank


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Null-safe equi-join on ``keys``, keeping the left key columns once."""
    lft, rgt = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = c if cond is None else cond & c
    rest = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return lft.join(rgt, cond, how).select(*[F.col(f"_l.{c}") for c in left.columns], *rest)


def _values(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    v = F.col(value_col).cast("double")
    return (df.select(*group_cols, v.alias("_v"))
              .where(F.col("_v").isNotNull() & ~F.isnan("_v")))


def _narrowed(per_q: DataFrame, brackets: DataFrame, keys: Sequence[str], accuracy: int) -> DataFrame:
    """Brackets cut down to a few grid steps around their ranks, from one pass over the values.

    ``inside`` counts the values strictly between the bounds; a bound moves only
    past values that cannot be wanted, so heavy ties at a bound cost nothing.
    """
    steps = max(accuracy // 10, 5)
    v, between = F.col("_v"), (F.col("_v") > F.col("lo")) & (F.col("_v") < F.col("hi"))
    fixed = ["n", "k_lo", "k_hi", "frac", "lo", "hi"]
    found = _join_on(per_q, brackets.drop("inside"), keys).groupBy(*keys, *fixed).agg(
        F.count_if(v <= F.col("lo")).alias("_before"), F.count_if(between).alias("_m"),
        F.percentile_approx(F.when(between, v), [i / steps for i in range(steps + 1)], accuracy).alias("_grid"))
    first = F.floor((F.col("k_lo") - F.col("_before")) / F.col("_m") * steps).cast("int") - 1
    last = F.ceil((F.col("k_hi") - F.col("_before") + 1) / F.col("_m") * steps).cast("int") + 1
    lo = F.when((F.col("_m") > 0) & (first >= 0), F.get("_grid", first)).otherwise(F.col("lo"))
    hi = F.when((F.col("_m") > 0) & (last <= steps), F.get("_grid", last)).otherwise(F.col("hi"))
    return found.select(*keys, *fixed[:4], lo.alias("lo"), hi.alias("hi"),
                        F.least("_m", F.ceil(F.col("_m") * 6 / steps)).alias("inside"))


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float], group_cols: Sequence[str] = (),
                    accuracy: int = DEFAULT_ACCURACY, small_group: int = SMALL_GROUP,
                    bracket_values: int = BRACKET_VALUES) -> DataFrame:
    """Exact interpolated quantiles of ``value_col`` per group.

    NULL and NaN are ignored; infinities count.  Returns one row per group
    with ``n`` and one column ``q0, q1, ...`` per entry of ``probs`` (a group
    with no values has no row).
    """
    gkey = list(group_cols)
    vals = _values(df, value_col, gkey)
    largest = vals.groupBy(*gkey).count().agg(F.max("count")).first()[0] or 0
    if largest <= small_group:
        whole = vals.groupBy(*gkey).agg(F.count("_v").alias("n"), F.percentile("_v", list(probs)).alias("_q"))
        return whole.where(F.col("n") > 0).select(
            *gkey, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])

    delta = 4.0 / accuracy
    edges = []
    for p in probs:
        edges += [max(0.0, p - delta), min(1.0, p + delta)]
    stats = vals.groupBy(*gkey).agg(
        F.count("_v").alias("n"),
        F.percentile_approx("_v", edges, accuracy).alias("_edges"))

    # One row per (group, quantile): the wanted ranks and a value bracket
    # that holds them.  Small groups use their whole range.
    small = F.col("n") <= F.lit(min(accuracy, bracket_values))
    rows = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1).cast("double")
        rows.append(F.struct(
            F.lit(i).alias("pi"),
            F.floor(pos).cast("long").alias("k_lo"),
            F.ceil(pos).cast("long").alias("k_hi"),
            (pos - F.floor(pos)).alias("frac"),
            F.when(small, F.lit(float("-inf"))).otherwise(F.col("_edges")[2 * i]).alias("lo"),
            F.when(small, F.lit(float("inf"))).otherwise(F.col("_edges")[2 * i + 1]).alias("hi"),
            F.when(small, F.col("n")).otherwise(F.ceil(F.col("n") * (2.5 * delta))).alias("inside"),
        ))
    brackets = bounded_broadcast(stats.select(*gkey, "n", F.explode(F.array(*rows)).alias("b"))
                                      .select(*gkey, "n", "b.*"))
    # Each row is paired with its quantile index, so the bracket join is an
    # equi-join on (group, index) and the small bracket table is broadcast.
    per_q = vals.select(*gkey, "_v", F.explode(F.array(*[F.lit(i) for i in range(len(probs))])).alias("pi"))
    while brackets.agg(F.max("inside")).first()[0] > bracket_values:
        brackets = bounded_broadcast(_narrowed(per_q, brackets, gkey + ["pi"], accuracy))

    # One pass over the data: rows below the bracket collapse to one count per
    # (group, quantile), rows inside it to one count per distinct value.  The
    # rank columns ride along as grouping keys (they are fixed per quantile).
    joined = _join_on(per_q, brackets, gkey + ["pi"])
    rank_cols = ["pi", "n", "k_lo", "k_hi", "frac"]
    tagged = (joined.where(F.col("_v") <= F.col("hi"))
                    .select(*gkey, *rank_cols, (F.col("_v") < F.col("lo")).alias("_below"),
                            F.when(F.col("_v") >= F.col("lo"), F.col("_v")).alias("_x")))
    counts = tagged.groupBy(*gkey, *rank_cols, "_below", "_x").agg(F.count(F.lit(1)).alias("_c"))

    w = (Window.partitionBy(*gkey, "pi")
               .orderBy(F.col("_below").desc(), F.col("_x").asc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = counts.withColumn("_cum", F.sum("_c").over(w))
    start = F.col("_cum") - F.col("_c")
    inside = ~F.col("_below")
    picked = cum.groupBy(*gkey, *rank_cols).agg(
        F.max(F.when(inside & (start <= F.col("k_lo")) & (F.col("k_lo") < F.col("_cum")),
                     F.col("_x"))).alias("_a"),
        F.max(F.when(inside & (start <= F.col("k_hi")) & (F.col("k_hi") < F.col("_cum")),
                     F.col("_x"))).alias("_b"))
    a, b, frac = F.col("_a"), F.col("_b"), F.col("frac")
    value = F.when((frac == 0) | (a == b), a).otherwise(a + (b - a) * frac)
    out = picked.groupBy(*gkey, "n").agg(
        *[F.max(F.when(F.col("pi") == i, value)).alias(f"q{i}") for i in range(len(probs))])
    return out


def column_quantiles(df: DataFrame, columns: Sequence[str], p: float) -> DataFrame:
    """One row with the exact ``p`` quantile of each column, all from the same passes."""
    cells = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns])
    q = exact_quantiles(df.select(F.inline(cells)), "value", [p], ["name"])
    return q.agg(*[F.max(F.when(F.col("name") == c, F.col("q0"))).alias(c) for c in columns])


def approx_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                     group_cols: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """Quantiles within a rank error of n / accuracy, in one partial aggregate.

    Each result is a value of the group.  Returns one row per group with
    ``n`` and ``q0, q1, ...``.
    """
    group_cols = list(group_cols)
    vals = _values(df, value_col, group_cols)
    agg = vals.groupBy(*group_cols).agg(
        F.count("_v").alias("n"),
        F.percentile_approx("_v", list(probs), accuracy).alias("_q"))
    return agg.select(*group_cols, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
