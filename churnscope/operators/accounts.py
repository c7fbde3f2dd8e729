"""Per-account views over the base snapshot (repeats once, NaN as NULL).

Each returns one row per customer_id with the rule's inputs and result; they
are thin projections over the rule expressions in ``churnscope.functions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions import rules, text
from churnscope.operators import enrich


def frustration_scores(base: DataFrame) -> DataFrame:
    return base.select("customer_id", rules.frustration_score().alias("frustration_score"))


def churn_risk_labels(base: DataFrame) -> DataFrame:
    s = rules.frustration_score()
    return base.select("customer_id", s.alias("frustration_score"), "tenure_months",
                       rules.churn_risk_label(s).alias("churn_risk_label"))


def derived_features(base: DataFrame) -> DataFrame:
    return base.select("customer_id",
                       rules.mrr_per_tenure().alias("mrr_per_tenure"),
                       rules.tickets_per_month().alias("tickets_per_month"),
                       rules.engagement_ratio().alias("engagement_ratio"))


def high_value_flags(base: DataFrame) -> DataFrame:
    return enrich.with_high_value_flag(base).select("customer_id", "mrr", "high_value_customer")


def approx_high_value_flags(base: DataFrame, accuracy: int = 10_000) -> DataFrame:
    return (enrich.with_approx_high_value_flag(base, accuracy=accuracy)
                  .select("customer_id", "mrr", "threshold", "high_value_customer"))


def initial_statuses(base: DataFrame) -> DataFrame:
    s = rules.frustration_score()
    return base.select("customer_id", s.alias("frustration_score"),
                       rules.initial_status(s).alias("customer_status"))


def primary_issues(base: DataFrame) -> DataFrame:
    return enrich.with_primary_issues(base).select("customer_id", "primary_issues")


def action_plans(base: DataFrame) -> DataFrame:
    return base.select("customer_id", text.action_plan().alias("recommended_actions"))


def priority_scores(base: DataFrame) -> DataFrame:
    return base.select("customer_id",
                       rules.priority_score(score=rules.frustration_score()).alias("priority_score"))


def tenure_buckets(base: DataFrame) -> DataFrame:
    return base.select("customer_id", "tenure_months", rules.tenure_bucket().alias("tenure_bucket"))


def label_agreement(base: DataFrame) -> DataFrame:
    """Recorded risk label against the rule's label: customers per pair (label noise)."""
    rule = rules.churn_risk_label(rules.frustration_score())
    return (base.select(F.col("churn_risk_label").alias("stored_label"), rule.alias("rule_label"))
                .groupBy("stored_label", "rule_label").agg(F.count(F.lit(1)).alias("customers")))


# Reference SQL (DuckDB dialect) over the snapshot expressions of
# ``churnscope.plans.etl`` (``base_accounts`` and ``scored_accounts``).
FRUSTRATION_SCORE_SQL = "SELECT customer_id, frustration_score FROM scored_accounts"

CHURN_RISK_LABEL_SQL = """
SELECT customer_id, frustration_score, tenure_months,
       CASE WHEN frustration_score > 70 OR (frustration_score > 50 AND tenure_months < 6) THEN 'High Risk'
            WHEN frustration_score > 40 OR (frustration_score > 30 AND tenure_months < 12) THEN 'Medium Risk'
            ELSE 'Low Risk' END AS churn_risk_label
FROM scored_accounts"""

DERIVED_FEATURES_SQL = """
SELECT customer_id,
       CASE WHEN tenure_months + 1 = 0 THEN NULL ELSE mrr / (tenure_months + 1) END AS mrr_per_tenure,
       support_tickets_3m / 3.0 AS tickets_per_month,
       login_frequency_weekly * email_engagement_rate AS engagement_ratio
FROM base_accounts"""

HIGH_VALUE_FLAG_SQL = """
SELECT customer_id, mrr,
       CASE WHEN mrr > (SELECT quantile_cont(mrr, 0.8) FROM base_accounts) THEN 1 ELSE 0 END
           AS high_value_customer
FROM base_accounts"""

INITIAL_STATUS_SQL = """
SELECT customer_id, frustration_score,
       CASE WHEN frustration_score > 70 THEN 'At Risk'
            WHEN frustration_score > 40 THEN 'Frustrated' ELSE 'Healthy' END AS customer_status
FROM scored_accounts"""

PRIMARY_ISSUES_BODY_SQL = """
coalesce(nullif(concat_ws(', ',
    CASE WHEN support_tickets_3m > (SELECT quantile_cont(support_tickets_3m, 0.8) FROM {over})
         THEN 'High support volume' END,
    CASE WHEN avg_resolution_time_hours > (SELECT quantile_cont(avg_resolution_time_hours, 0.8) FROM {over})
         THEN 'Slow resolution times' END,
    CASE WHEN days_since_last_login > 14 THEN 'Low engagement' END,
    CASE WHEN feature_adoption_score < 30 THEN 'Poor feature adoption' END,
    CASE WHEN late_payments_6m > 0 THEN 'Payment issues' END), ''), 'General dissatisfaction')"""

PRIMARY_ISSUES_SQL = ("SELECT customer_id, " + PRIMARY_ISSUES_BODY_SQL.format(over="base_accounts")
                      + " AS primary_issues FROM base_accounts")

ACTION_PLAN_BODY_SQL = """
concat_ws('; ',
    CASE WHEN support_tickets_3m > 3 THEN 'Assign dedicated CSM' END,
    CASE WHEN feature_adoption_score < 50 THEN 'Schedule product training' END,
    CASE WHEN days_since_last_login > 7 THEN 'Proactive outreach call' END,
    CASE WHEN mrr > 1000 THEN 'Executive escalation' END,
    'Satisfaction survey')"""

ACTION_PLAN_SQL = "SELECT customer_id, " + ACTION_PLAN_BODY_SQL + " AS recommended_actions FROM base_accounts"

PRIORITY_BODY_SQL = """
CASE WHEN mrr IS NULL OR frustration_score IS NULL OR tenure_months IS NULL THEN NULL
     ELSE least(least(mrr / 1000.0 * 20.0, 40.0) + frustration_score * 0.3
                + least(tenure_months * 0.5, 20.0), 100.0) END"""

PRIORITY_SCORE_SQL = "SELECT customer_id, " + PRIORITY_BODY_SQL + " AS priority_score FROM scored_accounts"

TENURE_BUCKET_BODY_SQL = """
CASE WHEN tenure_months <= 0 THEN NULL
     WHEN tenure_months <= 6 THEN '0-6m' WHEN tenure_months <= 12 THEN '6-12m'
     WHEN tenure_months <= 24 THEN '1-2y' WHEN tenure_months <= 48 THEN '2-4y'
     WHEN tenure_months > 0 THEN '4y+' END"""

TENURE_BUCKET_SQL = ("SELECT customer_id, tenure_months, " + TENURE_BUCKET_BODY_SQL
                     + " AS tenure_bucket FROM base_accounts")

LABEL_AGREEMENT_SQL = """
SELECT churn_risk_label AS stored_label,
       CASE WHEN frustration_score > 70 OR (frustration_score > 50 AND tenure_months < 6) THEN 'High Risk'
            WHEN frustration_score > 40 OR (frustration_score > 30 AND tenure_months < 12) THEN 'Medium Risk'
            ELSE 'Low Risk' END AS rule_label,
       count(*)::BIGINT AS customers
FROM scored_accounts GROUP BY ALL"""
