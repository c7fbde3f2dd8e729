"""Customers, revenue and risk per segment and region against the plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.schema import AT_RISK

OTHER, ALL = "Other", "All"


def name_key(name: Column) -> Column:
    """A name without case, hyphens and white space of any script, by which spellings are matched."""
    return F.lower(F.regexp_replace(name, r"[-\p{IsWhite_Space}]", ""))


def _matched(df: DataFrame, column: str, plan: DataFrame) -> DataFrame:
    """Replace a text column by the plan name it stands for, or 'Other'."""
    names = plan.groupBy(name_key(F.col(column)).alias("_key")).agg(F.min(column).alias("_name"))
    return df.withColumn("_key", name_key(F.col(column))).join(names, "_key", "left").withColumn(
        column, F.coalesce("_name", F.lit(OTHER))).drop("_key", "_name")


def region_plan_report(processed: DataFrame, segment_plans: DataFrame, region_plans: DataFrame) -> DataFrame:
    """One row per plan segment and region, for texts outside the plan, and for totals ('All').

    Customers are summed up per spelling first, so names are matched on a few rows only.
    """
    zero = F.lit(0).cast("long")
    sums = processed.groupBy("segment", "region").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("customer_status") == AT_RISK).alias("at_risk_customers"),
        F.sum("frustration_score").alias("score"), F.sum("mrr").alias("total_mrr"))
    sums = _matched(_matched(sums, "segment", segment_plans), "region", region_plans)
    pairs = segment_plans.select("segment").crossJoin(region_plans.select("region")).select(
        "segment", "region", zero.alias("customers"), zero.alias("at_risk_customers"), F.lit(0.0).alias("score"),
        F.lit(0.0).alias("total_mrr"))
    measures = ["customers", "at_risk_customers", "score", "total_mrr"]
    # The four grouping sets of the cube are the pairs, the totals of each name and the grand total.
    cube = sums.unionByName(pairs).cube("segment", "region").agg(
        *[F.sum(m).alias(m) for m in measures])
    named = cube.select(*[F.coalesce(c, F.lit(ALL)).alias(c) for c in ("segment", "region")], *measures)
    segments = segment_plans.select("segment", F.col("population_share").alias("_segment_share"), F.col("base_mrr").alias("planned_mrr"))
    regions = region_plans.select("region", F.col("population_share").alias("_region_share"))
    planned = named.join(segments, "segment", "left").join(regions, "region", "left")
    share = lambda c: F.when(F.col(c) == ALL, 1.0).otherwise(F.col(f"_{c}_share"))
    per_customer = lambda c: F.try_divide(c.cast("double"), F.col("customers").cast("double"))
    everyone = processed.agg(F.count(F.lit(1)).cast("double").alias("n")).scalar()
    return planned.select(
        "segment", "region", "customers", "at_risk_customers",
        (per_customer(F.col("at_risk_customers")) * 100.0).alias("at_risk_percentage"),
        per_customer(F.col("score")).alias("avg_frustration"), "total_mrr", per_customer(F.col("total_mrr")).alias("avg_mrr"),
        F.try_divide(F.col("customers").cast("double"), everyone).alias("customer_share"),
        (share("segment") * share("region")).alias("planned_share"), "planned_mrr")
