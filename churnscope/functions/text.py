"""Free-text explanations attached to accounts: issues and recommended actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def primary_issues(tickets_p80: Column, resolution_p80: Column) -> Column:
    """The account's main problems joined with ', ' in a fixed order.

    Support thresholds are table-wide 80th percentiles passed in as columns;
    'General dissatisfaction' stands in when nothing applies.
    """
    parts = [
        F.when(F.col("support_tickets_3m") > tickets_p80, F.lit("High support volume")),
        F.when(F.col("avg_resolution_time_hours") > resolution_p80, F.lit("Slow resolution times")),
        F.when(F.col("days_since_last_login") > 14, F.lit("Low engagement")),
        F.when(F.col("feature_adoption_score") < 30, F.lit("Poor feature adoption")),
        F.when(F.col("late_payments_6m") > 0, F.lit("Payment issues")),
    ]
    joined = F.concat_ws(", ", *parts)
    return F.coalesce(F.nullif(joined, F.lit("")), F.lit("General dissatisfaction"))


def action_plan() -> Column:
    """Recommended actions joined with '; ', always ending with a survey."""
    parts = [
        F.when(F.col("support_tickets_3m") > 3, F.lit("Assign dedicated CSM")),
        F.when(F.col("feature_adoption_score") < 50, F.lit("Schedule product training")),
        F.when(F.col("days_since_last_login") > 7, F.lit("Proactive outreach call")),
        F.when(F.col("mrr") > 1000, F.lit("Executive escalation")),
        F.lit("Satisfaction survey"),
    ]
    return F.concat_ws("; ", *parts)


def key_issues() -> Column:
    """Report issue text; keeps its trailing ', ' and is '' when nothing applies."""
    parts = [
        F.when(F.col("support_tickets_3m") > 5, F.lit("High Support Volume, ")).otherwise(""),
        F.when(F.col("days_since_last_login") > 14, F.lit("Low Engagement, ")).otherwise(""),
        F.when(F.col("feature_adoption_score") < 30, F.lit("Poor Adoption, ")).otherwise(""),
        F.when(F.col("late_payments_6m") > 0, F.lit("Payment Issues")).otherwise(""),
    ]
    return F.concat(*parts)
