"""Synthetic scored customers, repeatable on any cluster layout.

Rows come from ``spark.range``; every random draw is a uniform derived from
a hash of (seed, draw name, row id), so a row's values do not depend on how
the range is partitioned.  Distributions are built from uniforms:
exponential by inversion, Gamma(2, theta) as a sum of two exponentials,
Beta(2, 2) as the median of three uniforms, Beta(3, 2) as the third
smallest of four, the normal by Box-Muller, and Poisson by inverting its
distribution function.  Segment and region shares come from the plan tables,
which may have any number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions import rules
from churnscope.operators.joins import bounded_broadcast
from churnscope.schema import INPUT_NAMES

SHARE_UNITS = 1 << 40       # shares are summed as whole numbers, so any order gives the same sums
PLAN_BUCKETS = 1024
ROWS_PER_PARTITION = 1_000_000


def uniform(seed: int, name: str) -> Column:
    """A uniform draw in (0, 1) from a hash of (seed, name, id)."""
    h = F.xxhash64(F.lit(seed), F.lit(name), F.col("id"))
    return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / float(2 ** 53)


def exponential(seed, name, mean) -> Column:
    return -float(mean) * F.log(uniform(seed, name))


def gamma2(seed, name, scale) -> Column:
    return -float(scale) * (F.log(uniform(seed, name + ".1")) + F.log(uniform(seed, name + ".2")))


def _sorted(us: list[Column]) -> list[Column]:
    return F.array_sort(F.array(*us))


def beta22(seed, name) -> Column:
    return _sorted([uniform(seed, f"{name}.{i}") for i in range(3)])[1]


def beta32(seed, name) -> Column:
    return _sorted([uniform(seed, f"{name}.{i}") for i in range(4)])[2]


def normal(seed, name) -> Column:
    u1, u2 = uniform(seed, name + ".r"), uniform(seed, name + ".t")
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def poisson(seed, name, lam: float) -> Column:
    """Inverse-CDF Poisson draw; the chain runs until the CDF reaches 1 in double precision."""
    u = uniform(seed, name)
    k, p = 0, math.exp(-lam)
    cdf = p
    expr = F.when(u < cdf, F.lit(k))
    while cdf < 1.0:
        k += 1
        p *= lam / k
        nxt = cdf + p
        if nxt == cdf:
            break
        cdf = nxt
        expr = expr.when(u < cdf, F.lit(k))
    return expr.otherwise(F.lit(k))


def _share_ranges(plans: DataFrame, *columns: str) -> DataFrame:
    """Each plan row with its own range of share units, ``low`` to below ``high``.

    Running sums are taken within hash buckets and over the bucket totals, so
    no task orders the whole table.  Rows without a positive share have no range.
    """
    units = F.round(F.col("population_share") * float(SHARE_UNITS)).cast("long")
    rows = plans.select(*columns, units.alias("units"), F.pmod(F.xxhash64(*columns), F.lit(PLAN_BUCKETS)).alias("bucket")
                        ).where("units > 0")
    totals = rows.groupBy("bucket").agg(F.sum("units").alias("total")).select(
        "bucket", (F.sum("total").over(Window.orderBy("bucket")) - F.col("total")).alias("start"))
    so_far = Window.partitionBy("bucket").orderBy(*columns, "units").rowsBetween(Window.unboundedPreceding, 0)
    high = F.col("start") + F.col("sum")
    return rows.withColumn("sum", F.sum("units").over(so_far)).join(F.broadcast(totals), "bucket").select(
        *columns, (high - F.col("units")).alias("low"), high.alias("high"))


def _with_drawn_plan(df: DataFrame, plans: DataFrame, seed: int, *columns: str) -> DataFrame:
    """Add ``columns`` of one plan row to each row, drawn by population share (NULL without plans).

    The units are cut into as many equal cells as there are plan rows.  Rows meet
    the plans of their cell only, two on average.
    """
    ranges = _share_ranges(plans, *columns)
    size = ranges.agg(F.max("high").alias("units"), F.count(F.lit(1)).alias("rows")).first()
    units = size["units"] or 0
    width = max(1, math.ceil(units / max(1, size["rows"])))
    cells = F.sequence(F.floor(F.col("low") / width), F.floor((F.col("high") - 1) / width))
    table = bounded_broadcast(ranges.withColumn("cell", F.explode(cells)))
    point = F.least(F.floor(uniform(seed, columns[0]) * units), F.lit(units - 1))
    drawn = df.withColumn("_point", point)
    here = ((F.floor(drawn["_point"] / width) == table["cell"])
            & (drawn["_point"] >= table["low"]) & (drawn["_point"] < table["high"]))
    return drawn.join(table, here, "left").drop("_point", "cell", "low", "high")


def synthetic_customers(spark: SparkSession, segment_plans: DataFrame, region_plans: DataFrame,
                        n: int = 5000, seed: int = 42) -> DataFrame:
    """n scored customers with the documented distributions and rule-based score and label."""
    parts = max(1, math.ceil(n / ROWS_PER_PARTITION))
    df = spark.range(0, n, 1, parts).select(
        "id",
        F.format_string("CUST_%06d", F.col("id") + 1).alias("customer_id"),
        F.least(F.greatest(F.floor(exponential(seed, "tenure", 24)), F.lit(1)), F.lit(120))
         .cast("int").alias("tenure_months"),
        F.exp(0.5 * normal(seed, "mrr")).alias("_mrr_factor"),
        gamma2(seed, "login", 2.0).alias("login_frequency_weekly"),
        (100.0 * beta22(seed, "adoption")).alias("feature_adoption_score"),
        poisson(seed, "tickets", 2.0).cast("int").alias("support_tickets_3m"),
        gamma2(seed, "resolution", 12.0).alias("avg_resolution_time_hours"),
        F.floor(exponential(seed, "idle", 7)).cast("int").alias("days_since_last_login"),
        gamma2(seed, "session", 15.0).alias("session_duration_avg_min"),
        poisson(seed, "late", 0.5).cast("int").alias("late_payments_6m"),
        beta32(seed, "email").alias("email_engagement_rate"))
    df = _with_drawn_plan(df, segment_plans, seed, "segment", "base_mrr")
    df = _with_drawn_plan(df, region_plans, seed, "region")
    df = df.withColumn("mrr", F.col("base_mrr").cast("double") * F.col("_mrr_factor"))
    score = rules.frustration_score()
    return df.select(*INPUT_NAMES, score.alias("frustration_score"),
                     rules.churn_risk_label(score).alias("churn_risk_label"))
