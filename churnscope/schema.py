"""Column names, types and category values of the account tables."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "customer_id"

# The thirteen account input columns in snapshot order, with their types.
INPUT_COLUMNS = [
    ("customer_id", T.StringType()),
    ("segment", T.StringType()),
    ("region", T.StringType()),
    ("tenure_months", T.IntegerType()),
    ("mrr", T.DoubleType()),
    ("login_frequency_weekly", T.DoubleType()),
    ("feature_adoption_score", T.DoubleType()),
    ("support_tickets_3m", T.IntegerType()),
    ("avg_resolution_time_hours", T.DoubleType()),
    ("days_since_last_login", T.IntegerType()),
    ("session_duration_avg_min", T.DoubleType()),
    ("late_payments_6m", T.IntegerType()),
    ("email_engagement_rate", T.DoubleType()),
]
INPUT_NAMES = [name for name, _ in INPUT_COLUMNS]

# The ten numeric signals of an account, in snapshot order.
NUMERIC_FIELDS = INPUT_COLUMNS[3:]
NUMERIC_NAMES = [name for name, _ in NUMERIC_FIELDS]

ACCOUNT_COLUMNS = INPUT_NAMES + ["churn_risk_label", "updated_at"]

# Columns of the processed (cleaned, validated and scored) customer table.
PROCESSED_COLUMNS = INPUT_NAMES + [
    "churn_risk_label", "frustration_score", "mrr_per_tenure",
    "tickets_per_month", "engagement_ratio", "high_value_customer",
    "customer_status",
]

# Model features: the ten numeric inputs, then the three derived ratios.
FEATURES = [
    "tenure_months", "mrr", "login_frequency_weekly", "feature_adoption_score",
    "support_tickets_3m", "avg_resolution_time_hours", "days_since_last_login",
    "session_duration_avg_min", "late_payments_6m", "email_engagement_rate",
    "mrr_per_tenure", "tickets_per_month", "engagement_ratio",
]

HISTORY_COLUMNS = ["customer_id", "analysis_date", "segment",
                   "frustration_score", "customer_status", "recorded_at"]

# Status and risk vocabularies.
AT_RISK, FRUSTRATED, HEALTHY = "At Risk", "Frustrated", "Healthy"
STATUSES = [HEALTHY, FRUSTRATED, AT_RISK]
HIGH_RISK, MEDIUM_RISK, LOW_RISK = "High Risk", "Medium Risk", "Low Risk"
RISK_LEVELS = [HIGH_RISK, MEDIUM_RISK, LOW_RISK]

# Tenure bands, shortest first, with their right-closed upper bounds.
TENURE_BANDS = [("0-6m", 6), ("6-12m", 12), ("1-2y", 24), ("2-4y", 48), ("4y+", None)]

INPUT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in INPUT_COLUMNS])
