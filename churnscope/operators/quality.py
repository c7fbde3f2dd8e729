"""Data-quality operators: completeness, key and range checks, and quality reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class QualityCheckFailed(RuntimeError):
    """Raised by a gate when a quality check does not pass."""


def _missing(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with NULL or NaN in any column; infinities are values."""
    return df.dropna(how="any")


def check_unique_key(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row: row_count, distinct_ids and passed (ids exactly identify rows)."""
    return (df.agg(F.count(F.lit(1)).alias("row_count"),
                   F.count_distinct(F.col(key)).alias("distinct_ids"))
              .withColumn("passed", F.col("row_count") == F.col("distinct_ids")))


def check_score_range(df: DataFrame, score: str = "frustration_score",
                      lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """One row: rows_checked, missing, out_of_range and passed for a score column."""
    s = F.col(score)
    missing = s.isNull() | F.isnan(s)
    return (df.agg(F.count(F.lit(1)).alias("rows_checked"),
                   F.count_if(missing).alias("missing"),
                   F.count_if(~missing & ((s < lo) | (s > hi))).alias("out_of_range"))
              .withColumn("passed", (F.col("missing") == 0) & (F.col("out_of_range") == 0)))


def enforce(report: DataFrame, name: str) -> dict:
    """Gate: run a one-row check report and raise naming the check if it failed."""
    row = report.first()
    result = row.asDict() if row is not None else {"passed": False}
    if not result.get("passed"):
        raise QualityCheckFailed(f"quality check '{name}' failed: {result}")
    return result


def validate_processed(df: DataFrame, key: str = "customer_id",
                       score: str = "frustration_score") -> dict:
    """Unique-key and score-range gates computed in a single aggregate.

    Raises ``QualityCheckFailed`` naming each failed check.
    """
    s = F.col(score)
    row = df.agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct(F.col(key)).alias("distinct_ids"),
                 F.count_if(s.isNull() | F.isnan(s) | (s < 0) | (s > 100)).alias("bad_scores")
                 ).first().asDict()
    failed = []
    if row["row_count"] != row["distinct_ids"]:
        failed.append("check_unique_key")
    if row["bad_scores"]:
        failed.append("check_score_range")
    if failed:
        raise QualityCheckFailed(f"quality checks {failed} failed: {row}")
    return row


def _missing_cells(df: DataFrame):
    return reduce(lambda a, b: a + b,
                  [_missing(df, f.name).cast("long") for f in df.schema.fields], F.lit(0).cast("long"))


def data_quality_report(df: DataFrame, score: str = "frustration_score") -> DataFrame:
    """One-row summary: size, missing cells, whole-row repeats, negative revenue, types.

    Repeats come from one grouped count over all columns (a single shuffle);
    every other figure is a weighted sum over those groups.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    aggs = [
        F.sum(n).alias("total_rows"),
        F.sum(_missing_cells(df) * n).alias("missing_values"),
        F.sum(n - 1).alias("duplicates"),
        (F.sum(F.when(F.col("mrr") < 0, n).otherwise(0)) if "mrr" in cols
         else F.lit(None).cast("long")).alias("negative_mrr"),
        (F.sum(F.when((F.col(score) < 0) | (F.col(score) > 100), n).otherwise(0)) if score in cols
         else F.lit(None).cast("long")).alias("frustration_out_of_range"),
    ]
    types = F.create_map(*[x for f in df.schema.fields
                           for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    out = grouped.agg(*aggs)
    return out.select(
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.lit(len(cols)).cast("int").alias("total_columns"),
        F.coalesce(F.col("missing_values"), F.lit(0)).cast("long").alias("missing_values"),
        F.coalesce(F.col("duplicates"), F.lit(0)).cast("long").alias("duplicates"),
        F.col("negative_mrr").cast("long").alias("negative_mrr"),
        F.col("frustration_out_of_range").cast("long").alias("frustration_out_of_range"),
        types.alias("data_types"))


def history_quality_report(history: DataFrame, late_after_days: int = 14) -> DataFrame:
    """One-row summary of dated history: size, missing cells, repeats, range, conflicts, lateness.

    A conflicting key is a (customer_id, analysis_date) with two or more
    distinct rows; a late row arrives more than ``late_after_days`` after
    its date's midnight.
    """
    cols = history.columns
    s = F.col("frustration_score")
    late = F.col("recorded_at") > (F.col("analysis_date").cast("timestamp_ntz")
                                   + F.expr(f"INTERVAL {int(late_after_days)} DAYS"))
    # Exact repeats collapse in a partial aggregate before any shuffle, so a
    # burst of copies of one row never lands whole in a single task.
    distinct_rows = history.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    per_key = distinct_rows.groupBy("customer_id", "analysis_date").agg(
        F.sum(n).alias("_rows"),
        F.count(F.lit(1)).alias("_variants"),
        F.sum(_missing_cells(history) * n).alias("_missing"),
        F.sum(F.when(~(s.isNull() | F.isnan(s)) & ((s < 0) | (s > 100)), n).otherwise(0)).alias("_oor"),
        F.sum(F.when(late, n).otherwise(0)).alias("_late"))
    out = per_key.agg(
        F.sum("_rows").alias("total_rows"),
        F.sum("_missing").alias("missing_values"),
        F.sum(F.col("_rows") - F.col("_variants")).alias("duplicates"),
        F.sum("_oor").alias("frustration_out_of_range"),
        F.count_if(F.col("_variants") >= 2).alias("conflicting_keys"),
        F.sum("_late").alias("late_rows"))
    zero = F.lit(0).cast("long")
    return out.select(
        F.coalesce(F.col("total_rows").cast("long"), zero).alias("total_rows"),
        F.lit(len(cols)).cast("int").alias("total_columns"),
        F.coalesce(F.col("missing_values").cast("long"), zero).alias("missing_values"),
        F.coalesce(F.col("duplicates").cast("long"), zero).alias("duplicates"),
        F.coalesce(F.col("frustration_out_of_range").cast("long"), zero).alias("frustration_out_of_range"),
        F.col("conflicting_keys").cast("long").alias("conflicting_keys"),
        F.coalesce(F.col("late_rows").cast("long"), zero).alias("late_rows"))


# Reference SQL (DuckDB dialect) over the raw ``accounts`` and ``account_history`` views.
_ACCOUNT_NOT_MISSING_SQL = """
customer_id IS NOT NULL AND segment IS NOT NULL AND region IS NOT NULL AND tenure_months IS NOT NULL
AND mrr IS NOT NULL AND NOT isnan(mrr) AND login_frequency_weekly IS NOT NULL AND NOT isnan(login_frequency_weekly)
AND feature_adoption_score IS NOT NULL AND NOT isnan(feature_adoption_score)
AND support_tickets_3m IS NOT NULL AND avg_resolution_time_hours IS NOT NULL
AND NOT isnan(avg_resolution_time_hours) AND days_since_last_login IS NOT NULL
AND session_duration_avg_min IS NOT NULL AND NOT isnan(session_duration_avg_min)
AND late_payments_6m IS NOT NULL AND email_engagement_rate IS NOT NULL AND NOT isnan(email_engagement_rate)
AND churn_risk_label IS NOT NULL AND updated_at IS NOT NULL"""

DROP_INCOMPLETE_SQL = "SELECT * FROM accounts WHERE " + _ACCOUNT_NOT_MISSING_SQL

CHECK_UNIQUE_KEY_SQL = """
SELECT count(*)::BIGINT AS row_count, count(DISTINCT customer_id)::BIGINT AS distinct_ids,
       count(*) = count(DISTINCT customer_id) AS passed
FROM accounts"""

CHECK_SCORE_RANGE_SQL = """
SELECT count(*)::BIGINT AS rows_checked,
       count_if(frustration_score IS NULL OR isnan(frustration_score))::BIGINT AS missing,
       count_if(NOT (frustration_score IS NULL OR isnan(frustration_score))
                AND (frustration_score < 0 OR frustration_score > 100))::BIGINT AS out_of_range,
       (count_if(frustration_score IS NULL OR isnan(frustration_score)) = 0
        AND count_if(NOT (frustration_score IS NULL OR isnan(frustration_score))
                     AND (frustration_score < 0 OR frustration_score > 100)) = 0) AS passed
FROM account_history"""

DATA_QUALITY_REPORT_SQL = """
SELECT count(*)::BIGINT AS total_rows, 15 AS total_columns,
       sum((customer_id IS NULL)::INT + (segment IS NULL)::INT + (region IS NULL)::INT
           + (tenure_months IS NULL)::INT + (mrr IS NULL OR isnan(mrr))::INT
           + (login_frequency_weekly IS NULL OR isnan(login_frequency_weekly))::INT
           + (feature_adoption_score IS NULL OR isnan(feature_adoption_score))::INT
           + (support_tickets_3m IS NULL)::INT
           + (avg_resolution_time_hours IS NULL OR isnan(avg_resolution_time_hours))::INT
           + (days_since_last_login IS NULL)::INT
           + (session_duration_avg_min IS NULL OR isnan(session_duration_avg_min))::INT
           + (late_payments_6m IS NULL)::INT
           + (email_engagement_rate IS NULL OR isnan(email_engagement_rate))::INT
           + (churn_risk_label IS NULL)::INT + (updated_at IS NULL)::INT)::BIGINT AS missing_values,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)))::BIGINT AS duplicates,
       count_if(mrr < 0)::BIGINT AS negative_mrr,
       NULL::BIGINT AS frustration_out_of_range,
       MAP {'customer_id': 'string', 'segment': 'string', 'region': 'string', 'tenure_months': 'int',
            'mrr': 'double', 'login_frequency_weekly': 'double', 'feature_adoption_score': 'double',
            'support_tickets_3m': 'int', 'avg_resolution_time_hours': 'double', 'days_since_last_login': 'int',
            'session_duration_avg_min': 'double', 'late_payments_6m': 'int', 'email_engagement_rate': 'double',
            'churn_risk_label': 'string', 'updated_at': 'timestamp_ntz'} AS data_types
FROM accounts"""

HISTORY_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_history),
     k AS (SELECT customer_id, analysis_date, count(*) AS variants FROM d GROUP BY ALL)
SELECT count(*)::BIGINT AS total_rows, 6 AS total_columns,
       sum((customer_id IS NULL)::INT + (analysis_date IS NULL)::INT + (segment IS NULL)::INT
           + (frustration_score IS NULL OR isnan(frustration_score))::INT
           + (customer_status IS NULL)::INT + (recorded_at IS NULL)::INT)::BIGINT AS missing_values,
       (count(*) - (SELECT count(*) FROM d))::BIGINT AS duplicates,
       count_if(NOT isnan(frustration_score) AND (frustration_score < 0 OR frustration_score > 100))::BIGINT
           AS frustration_out_of_range,
       (SELECT count_if(variants >= 2) FROM k)::BIGINT AS conflicting_keys,
       count_if(recorded_at > CAST(analysis_date AS TIMESTAMP) + INTERVAL 14 DAY)::BIGINT AS late_rows
FROM account_history"""
