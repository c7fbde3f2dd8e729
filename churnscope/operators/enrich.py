"""Per-account enrichment: score, labels, derived ratios, value flag, status, text.

Table-wide statistics (percentiles) enter row expressions as scalar
subqueries: Spark computes each once and substitutes the value, so no join
and no driver round trip is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions import rules, text
from churnscope.operators.quantiles import approx_quantiles, column_quantiles, exact_quantiles


def with_frustration_score(df: DataFrame) -> DataFrame:
    return df.withColumn("frustration_score", rules.frustration_score())


def with_derived_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "mrr_per_tenure": rules.mrr_per_tenure(),
        "tickets_per_month": rules.tickets_per_month(),
        "engagement_ratio": rules.engagement_ratio(),
    })


def with_high_value_flag(df: DataFrame, quantile: float = 0.8) -> DataFrame:
    """high_value_customer = 1 when mrr is strictly above the table's exact 80th percentile."""
    p80 = exact_quantiles(df, "mrr", [quantile]).select("q0").scalar()
    flag = F.when(F.col("mrr") > p80, 1).otherwise(0).cast("int")
    return df.withColumn("high_value_customer", flag)


def with_approx_high_value_flag(df: DataFrame, quantile: float = 0.8,
                                accuracy: int = 10_000) -> DataFrame:
    """As ``with_high_value_flag`` against an approximate percentile (rank error n/accuracy)."""
    threshold = approx_quantiles(df, "mrr", [quantile], accuracy=accuracy).select("q0").scalar()
    out = df.withColumn("threshold", threshold)
    flag = F.when(F.col("mrr") > F.col("threshold"), 1).otherwise(0).cast("int")
    return out.withColumn("high_value_customer", flag)


def with_initial_status(df: DataFrame) -> DataFrame:
    return df.withColumn("customer_status", rules.initial_status())


def with_primary_issues(df: DataFrame, over: DataFrame | None = None, quantile: float = 0.8) -> DataFrame:
    """Add primary_issues, judging support load against 80th percentiles of ``over``.

    ``over`` defaults to ``df``; pass the whole table when ``df`` is a subset.
    """
    over = df if over is None else over
    load = ["support_tickets_3m", "avg_resolution_time_hours"]
    limits = column_quantiles(over, load, quantile).select(F.struct(*load)).scalar()
    return df.withColumn("primary_issues", text.primary_issues(*[limits[c] for c in load]))
