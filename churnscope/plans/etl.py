"""Customer ETL: clean, validate, score and write the processed customer table.

accounts -> repeats once, NaN as NULL -> drop incomplete rows -> gate on a
unique customer_id and an in-range score -> derived ratios -> high-value flag
-> initial status -> Parquet.  Every report reads the written table, so the
snapshot is cleaned and validated once, not once per report.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schema
from churnscope.operators import enrich, quality
from churnscope.session import checkpoint_root, run_folder
from churnscope.sources import tables
from churnscope.sources.snapshot import folder_state


def score_accounts(base: DataFrame) -> DataFrame:
    """Per-account rules over a cleaned snapshot (no validation, no write)."""
    df = base.select(*schema.INPUT_NAMES, "churn_risk_label")
    df = enrich.with_frustration_score(df)
    df = enrich.with_derived_features(df)
    df = enrich.with_high_value_flag(df)
    df = enrich.with_initial_status(df)
    return df.select(*schema.PROCESSED_COLUMNS)


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Snapshot rows counted once, NaN as NULL, and incomplete rows dropped."""
    return quality.drop_incomplete(tables.base_accounts(accounts))


def customer_etl(accounts: DataFrame, output_path: str | None = None) -> DataFrame:
    """Build (and optionally write) the processed customer table.

    The unique-key and score-range gates run first; a failed gate raises
    ``QualityCheckFailed`` before anything is written.  With an
    ``output_path`` the table is written there as Parquet (replacing what
    is there) and the written table is returned, cutting the lineage.
    """
    spark = accounts.sparkSession
    checkpoint_root(spark)
    # The cleaned snapshot is materialised once (a reliable checkpoint in the
    # shared checkpoint folder), so the de-duplication shuffle runs once and
    # validation, the percentile and the write all read the stored rows.
    cleaned = enrich.with_frustration_score(clean_accounts(accounts)).checkpoint()
    quality.validate_processed(cleaned)
    processed = score_accounts(cleaned)
    if output_path is None:
        return processed
    processed.write.mode("overwrite").parquet(output_path)
    return processed.sparkSession.read.parquet(output_path)


_PROCESSED: dict[tuple[str, str, str], str] = {}
_LOCK = threading.Lock()


def source_key(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str, str]:
    """Identifies a table's present content within the application."""
    root = tables_dir.rstrip("/")
    return spark.sparkContext.applicationId, root, folder_state(spark, f"{root}/{name}.parquet")


def register_processed(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Make ``path`` (written by ``customer_etl``) the processed table for ``tables_dir``."""
    with _LOCK:
        _PROCESSED[source_key(spark, tables_dir, "accounts")] = path


def processed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed table for a tables folder, built once for each state of its snapshot.

    The first call runs ``customer_etl`` into a fresh folder below the
    session's checkpoint root; later calls read that written table.
    """
    key = source_key(spark, tables_dir, "accounts")
    with _LOCK:
        path = _PROCESSED.get(key)
        if path is None:
            path = run_folder(spark, "processed")
            customer_etl(tables.accounts(spark, tables_dir), path)
            _PROCESSED[key] = path
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) for the processed table, used by tests to
# check the Spark plan: the cleaned snapshot and the scored customers as
# common table expressions over a view named ``accounts``.
BASE_ACCOUNTS_SQL = """
base_accounts AS (
    SELECT DISTINCT customer_id, segment, region, tenure_months,
        CASE WHEN isnan(mrr) THEN NULL ELSE mrr END AS mrr,
        CASE WHEN isnan(login_frequency_weekly) THEN NULL ELSE login_frequency_weekly END AS login_frequency_weekly,
        CASE WHEN isnan(feature_adoption_score) THEN NULL ELSE feature_adoption_score END AS feature_adoption_score,
        support_tickets_3m,
        CASE WHEN isnan(avg_resolution_time_hours) THEN NULL ELSE avg_resolution_time_hours END AS avg_resolution_time_hours,
        days_since_last_login,
        CASE WHEN isnan(session_duration_avg_min) THEN NULL ELSE session_duration_avg_min END AS session_duration_avg_min,
        late_payments_6m,
        CASE WHEN isnan(email_engagement_rate) THEN NULL ELSE email_engagement_rate END AS email_engagement_rate,
        churn_risk_label, updated_at
    FROM accounts
),
scored_accounts AS (
    SELECT *,
        CASE WHEN support_tickets_3m IS NULL OR avg_resolution_time_hours IS NULL
                  OR days_since_last_login IS NULL OR feature_adoption_score IS NULL
                  OR late_payments_6m IS NULL THEN NULL
             ELSE least(greatest(
                  least(greatest(support_tickets_3m * 10.0, 0), 40)
                + least(greatest(avg_resolution_time_hours / 24.0 * 15.0, 0), 20)
                + least(greatest(days_since_last_login / 30.0 * 20.0, 0), 20)
                + least(greatest((100.0 - feature_adoption_score) / 5.0, 0), 10)
                + least(greatest(late_payments_6m * 5.0, 0), 10), 0), 100)
        END AS frustration_score
    FROM base_accounts
)"""

PROCESSED_SQL = """
complete_accounts AS (
    SELECT * FROM scored_accounts
    WHERE customer_id IS NOT NULL AND segment IS NOT NULL AND region IS NOT NULL
      AND tenure_months IS NOT NULL AND mrr IS NOT NULL AND login_frequency_weekly IS NOT NULL
      AND feature_adoption_score IS NOT NULL AND support_tickets_3m IS NOT NULL
      AND avg_resolution_time_hours IS NOT NULL AND days_since_last_login IS NOT NULL
      AND session_duration_avg_min IS NOT NULL AND late_payments_6m IS NOT NULL
      AND email_engagement_rate IS NOT NULL AND churn_risk_label IS NOT NULL
      AND updated_at IS NOT NULL
),
processed AS (
    SELECT customer_id, segment, region, tenure_months, mrr, login_frequency_weekly,
        feature_adoption_score, support_tickets_3m, avg_resolution_time_hours,
        days_since_last_login, session_duration_avg_min, late_payments_6m,
        email_engagement_rate, churn_risk_label, frustration_score,
        CASE WHEN tenure_months + 1 = 0 THEN NULL ELSE mrr / (tenure_months + 1) END AS mrr_per_tenure,
        support_tickets_3m / 3.0 AS tickets_per_month,
        login_frequency_weekly * email_engagement_rate AS engagement_ratio,
        CASE WHEN mrr > (SELECT quantile_cont(mrr, 0.8) FROM complete_accounts) THEN 1 ELSE 0 END
            AS high_value_customer,
        CASE WHEN frustration_score > 70 THEN 'At Risk'
             WHEN frustration_score > 40 THEN 'Frustrated' ELSE 'Healthy' END AS customer_status
    FROM complete_accounts
)"""


def with_tables_sql(body: str, *ctes: str) -> str:
    """Prefix a reference query with the snapshot and processed-table expressions."""
    parts = [BASE_ACCOUNTS_SQL, PROCESSED_SQL, *ctes]
    return "WITH " + ",".join(parts) + "\n" + body
