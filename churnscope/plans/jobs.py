"""Scheduled jobs: each takes a session and a tables folder and returns a DataFrame.

These are the entry points a scheduler calls.  Each reads the account tables
from ``tables_dir`` (``<tables_dir>/<name>.parquet``) and composes library
operators.  Reports over processed customers share one written processed
table per application (see ``churnscope.plans.etl.processed_table``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import accounts as acct
from churnscope.operators import aggregates, cohorts, history, quality, reports
from churnscope.models import classify, features, split
from churnscope.plans import etl, modeling, refresh
from churnscope.plans.etl import processed_table
from churnscope.plans.history_tables import latest_history_table, register_latest_history
from churnscope.session import lasting_folder, run_folder
from churnscope.sources import csv_io, feed, snapshot, tables


def _base(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The de-duplicated snapshot, restricted to ``columns`` when given."""
    return tables.base_accounts(tables.accounts(spark, tables_dir), list(columns) if columns else None)


# Inputs of the frustration score.
_SCORE_INPUTS = ("support_tickets_3m", "avg_resolution_time_hours", "days_since_last_login",
                 "feature_adoption_score", "late_payments_6m")


# Per-account rules over the base snapshot.

def frustration_score_job(spark, tables_dir):
    """Frustration score per account."""
    return acct.frustration_scores(_base(spark, tables_dir, *_SCORE_INPUTS))


def churn_risk_label_job(spark, tables_dir):
    """Rule-based churn risk label per account."""
    return acct.churn_risk_labels(_base(spark, tables_dir, *_SCORE_INPUTS, "tenure_months"))


def derived_features_job(spark, tables_dir):
    """Revenue per tenure month, tickets per month and engagement ratio per account."""
    return acct.derived_features(_base(
        spark, tables_dir, "mrr", "tenure_months", "support_tickets_3m", "login_frequency_weekly",
        "email_engagement_rate"))


def high_value_flag_job(spark, tables_dir):
    """Accounts strictly above the exact 80th percentile of revenue."""
    return acct.high_value_flags(_base(spark, tables_dir, "mrr"))


def approx_high_value_flag_job(spark, tables_dir):
    """High-revenue flag against an approximate 80th percentile."""
    return acct.approx_high_value_flags(_base(spark, tables_dir, "mrr"))


def initial_status_job(spark, tables_dir):
    """Healthy / Frustrated / At Risk from the score alone."""
    return acct.initial_statuses(_base(spark, tables_dir, *_SCORE_INPUTS))


def primary_issues_job(spark, tables_dir):
    """Main problems per account against table-wide support percentiles."""
    return acct.primary_issues(_base(spark, tables_dir, *_SCORE_INPUTS))


def action_plan_job(spark, tables_dir):
    """Recommended actions per account."""
    return acct.action_plans(_base(
        spark, tables_dir, "support_tickets_3m", "feature_adoption_score", "days_since_last_login", "mrr"))


def priority_score_job(spark, tables_dir):
    """Intervention urgency per account."""
    return acct.priority_scores(_base(spark, tables_dir, *_SCORE_INPUTS, "mrr", "tenure_months"))


def tenure_bucket_job(spark, tables_dir):
    """Tenure band per account."""
    return acct.tenure_buckets(_base(spark, tables_dir, "tenure_months"))


def label_agreement_job(spark, tables_dir):
    """Recorded vs rule risk labels: the size of label noise."""
    return acct.label_agreement(_base(spark, tables_dir, *_SCORE_INPUTS, "tenure_months", "churn_risk_label"))


# Quality checks and reports.

def drop_incomplete_job(spark, tables_dir):
    """Account rows with no missing value."""
    return quality.drop_incomplete(tables.accounts(spark, tables_dir))


def check_unique_key_job(spark, tables_dir, gate=False):
    """Does customer_id identify one snapshot row?  As a gate, a failed check stops the run."""
    report = quality.check_unique_key(tables.accounts(spark, tables_dir))
    if gate:
        quality.enforce(report, "unique customer_id")
    return report


def check_score_range_job(spark, tables_dir, gate=False):
    """Are all recorded history scores within 0-100?  As a gate, a failed check stops the run."""
    report = quality.check_score_range(tables.account_history(spark, tables_dir))
    if gate:
        quality.enforce(report, "score range")
    return report


def data_quality_report_job(spark, tables_dir):
    """Snapshot quality summary."""
    return quality.data_quality_report(tables.accounts(spark, tables_dir))


def history_quality_report_job(spark, tables_dir):
    """History quality summary."""
    return quality.history_quality_report(tables.account_history(spark, tables_dir))


# Reports over the processed customer table.

def churn_risk_tiers_job(spark, tables_dir):
    """Every processed customer tiered High / Medium / Low by score and idle days, worst first."""
    return reports.churn_risk_tiers(processed_table(spark, tables_dir))


def health_scorecard_job(spark, tables_dir):
    """Health grade, engagement level and value tier per customer, Poor grades first."""
    return reports.health_scorecard(processed_table(spark, tables_dir))


def top_at_risk_job(spark, tables_dir):
    """The 100 most frustrated At Risk customers paying more than 500 a month."""
    return reports.top_at_risk(processed_table(spark, tables_dir))


def intervention_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 50 At Risk or Frustrated customers above $100/month by intervention priority."""
    return reports.intervention_candidates(processed_table(spark, tables_dir))


def recommendations_job(spark, tables_dir):
    """Issues, actions and priority for the first ten At Risk customers by id."""
    return reports.recommendations(processed_table(spark, tables_dir))


def kpis_job(spark, tables_dir):
    """The fifteen headline KPIs of customer health and revenue at risk."""
    return aggregates.kpis(processed_table(spark, tables_dir))


def segment_analysis_job(spark, tables_dir):
    """Per-segment frustration, revenue, tenure and at-risk share, rounded for the saved table."""
    return aggregates.segment_analysis(processed_table(spark, tables_dir))


def segment_churn_job(spark, tables_dir):
    """Segments ranked by At Risk share, with revenue at risk."""
    return aggregates.segment_churn(processed_table(spark, tables_dir))


def support_by_segment_job(spark, tables_dir):
    """Support load per segment and frustration at high and low ticket volume."""
    return aggregates.support_by_segment(processed_table(spark, tables_dir))


def status_crosstab_job(spark, tables_dir):
    """Customers per segment and status."""
    return aggregates.status_crosstab(processed_table(spark, tables_dir))


def status_crosstab_pct_job(spark, tables_dir):
    """Status shares within each segment, in percent."""
    return aggregates.status_crosstab_pct(processed_table(spark, tables_dir))


def tenure_analysis_job(spark, tables_dir):
    """Frustration, size and at-risk share for each of the five tenure bands."""
    return aggregates.tenure_analysis(processed_table(spark, tables_dir))


def tenure_segment_matrix_job(spark, tables_dir):
    """Segment x tenure band counts, at-risk share and mean frustration."""
    return aggregates.tenure_segment_matrix(processed_table(spark, tables_dir))


def score_histogram_job(spark, tables_dir):
    """Thirty-bin histogram of frustration scores with the mean."""
    return aggregates.score_histogram(processed_table(spark, tables_dir))


def box_stats_job(spark, tables_dir):
    """Exact quartiles, whiskers and outlier counts for the three box-plot views."""
    return aggregates.box_stats(processed_table(spark, tables_dir))


def approx_box_stats_job(spark, tables_dir):
    """Box-plot statistics from approximate quartiles, for very large tables."""
    return aggregates.approx_box_stats(processed_table(spark, tables_dir))


def mrr_trend_line_job(spark, tables_dir):
    """Least-squares line of revenue on frustration score."""
    return aggregates.mrr_trend_line(processed_table(spark, tables_dir))


def confidence_interval_job(spark, tables_dir):
    """Student-t 95% interval for the mean frustration score."""
    return aggregates.confidence_interval(processed_table(spark, tables_dir))


def segment_confidence_intervals_job(spark, tables_dir):
    """Student-t 95% interval of mean frustration per segment."""
    return aggregates.segment_confidence_intervals(processed_table(spark, tables_dir))


def revenue_at_risk_by_tier_job(spark, tables_dir):
    """Customers, revenue and share of segment revenue per churn risk tier."""
    return aggregates.revenue_at_risk_by_tier(reports.churn_risk_tiers(processed_table(spark, tables_dir), ordered=False))


def scorecard_summary_job(spark, tables_dir):
    """Customers, revenue and mean frustration per grade, engagement and value tier."""
    return aggregates.scorecard_summary(reports.health_scorecard(processed_table(spark, tables_dir), ordered=False))


# Cohort drill-down with default filters (every customer).

def filter_cohort_job(spark, tables_dir):
    """The processed customers of the default cohort (every filter off)."""
    return cohorts.filter_cohort(processed_table(spark, tables_dir))


def search_customers_job(spark, tables_dir):
    """Search results for the default cohort and an empty term (every customer)."""
    return cohorts.search_customers(processed_table(spark, tables_dir))


def customer_details_job(spark, tables_dir):
    """The 100 customers of the default cohort with the highest frustration."""
    return cohorts.customer_details(processed_table(spark, tables_dir))


def cohort_kpis_job(spark, tables_dir):
    """Headline numbers of the default cohort and their difference from the whole base."""
    return cohorts.cohort_kpis(processed_table(spark, tables_dir))


def cohort_filters_report_job(spark, tables_dir, cohort=cohorts.Cohort(
        segment="SMB", status="Frustrated", risk="Medium Risk", mrr_min=200.0, mrr_max=1000.0)):
    """What the drill-down shows for one cohort: headline numbers, status crosstab and score histogram, cell by cell."""
    return cohorts.cohort_report(processed_table(spark, tables_dir), cohort)


def filter_domains_job(spark, tables_dir):
    """Values offered by the cohort filters and the revenue bounds."""
    return cohorts.filter_domains(processed_table(spark, tables_dir))


def scatter_points_job(spark, tables_dir):
    """One plotting point per processed customer."""
    return cohorts.scatter_points(processed_table(spark, tables_dir))


def cohort_recommendations_job(spark, tables_dir):
    """Recommendations inside the default cohort, first 20 by id."""
    processed = processed_table(spark, tables_dir)
    recs = reports.recommendations(processed, limit=None)
    return cohorts.cohort_recommendations(recs, processed)


# Account history.

def _latest(spark, tables_dir):
    """The de-duplicated history table shared by the history reports."""
    return latest_history_table(spark, tables_dir)


def history_latest_snapshot_job(spark, tables_dir):
    """Reduce history to the latest record per customer and day, and write it."""
    path = f"{run_folder(spark, 'history_latest')}/latest"
    history.history_latest_snapshot(tables.account_history(spark, tables_dir)).write.parquet(path)
    register_latest_history(spark, tables_dir, path)
    return spark.read.parquet(path)


def monthly_trend_job(spark, tables_dir):
    """Monthly segment trend of frustration and at-risk rows over the last twelve months."""
    return history.monthly_trend(tables.account_history(spark, tables_dir))


def monthly_status_mix_job(spark, tables_dir):
    """Rows and customers per month, segment and recorded status."""
    return history.monthly_status_mix(_latest(spark, tables_dir))


def status_transitions_job(spark, tables_dir):
    """Customers moving between statuses from one recorded month to the next."""
    return history.status_transitions(_latest(spark, tables_dir))


def customer_score_change_job(spark, tables_dir):
    """First and latest recorded score per customer and the change."""
    return history.customer_score_change(_latest(spark, tables_dir))


def monthly_kpis_job(spark, tables_dir):
    """Customers, snapshots, mean score and status counts per month."""
    return history.monthly_kpis(_latest(spark, tables_dir))


def segment_mismatch_job(spark, tables_dir):
    """Customers whose latest history segment differs from their snapshot segment."""
    return history.segment_mismatch(_base(spark, tables_dir, "segment"), _latest(spark, tables_dir))


def approx_score_quantiles_job(spark, tables_dir):
    """Approximate score deciles per segment over the whole history."""
    return history.approx_score_quantiles(tables.account_history(spark, tables_dir))


def approx_history_customers_job(spark, tables_dir):
    """Approximate distinct customers per month, with exact row counts."""
    return history.approx_history_customers(tables.account_history(spark, tables_dir))


# ETL, feed ingestion, refresh and result files.  Tables that a later run
# replaces or goes on with lie under ``root``, by default one lasting folder per job and
# tables folder.  Other results go to a fresh run folder.

def lasting_root(spark, tables_dir, job):
    """The folder that every run of a job over a tables folder shares."""
    return lasting_folder(spark, job, tables_dir.rstrip("/"))


def stream_root(spark, tables_dir, job, source):
    """The folder with a stream's tables and progress.

    A source that is a folder grows by new files, and the stream goes on with
    those.  A source that is one file can only be replaced, and a replaced
    file is read from its start.
    """
    path = f"{tables_dir.rstrip('/')}/{source}.parquet"
    state = [] if snapshot.is_folder(spark, path) else [snapshot.folder_state(spark, path)]
    return lasting_folder(spark, job, tables_dir.rstrip("/"), *state)


def customer_etl_job(spark, tables_dir, root=None):
    """Clean, validate, score and write the processed customer table, replacing the previous one.

    The written table becomes the processed table later reports read.
    """
    processed = etl.customer_etl(tables.accounts(spark, tables_dir))
    path = snapshot.write_version(processed, root or lasting_root(spark, tables_dir, "customer_etl"))
    etl.register_processed(spark, tables_dir, path)
    return spark.read.parquet(path)


def feed_ingest_job(spark, tables_dir):
    """Parse the CRM feed into typed rows (returned) and a quarantine."""
    typed_rows, _ = feed.ingest_feed(tables.account_feed(spark, tables_dir), run_folder(spark, "feed_ingest"))
    return typed_rows


def accounts_refresh_job(spark, tables_dir, root=None):
    """Upsert the parsed feed into the current snapshot and write it as the new current version.

    The first run starts from the accounts table, later ones from the version
    before, so updates of earlier feeds stay.  A replaced accounts table is a new start.
    """
    root = root or lasting_root(spark, tables_dir, "accounts_refresh")
    source = snapshot.folder_state(spark, f"{tables_dir.rstrip('/')}/accounts.parquet")
    started = snapshot.current_version(spark, root) is not None and snapshot.version_source(spark, root) == source
    current = snapshot.read_current(spark, root) if started else _base(spark, tables_dir)
    typed_rows = feed.typed_rows(feed.parse_feed(tables.account_feed(spark, tables_dir)))
    return spark.read.parquet(snapshot.write_version(refresh.refresh_accounts(current, typed_rows), root, source))


def write_csv_job(spark, tables_dir):
    """Write the processed table as CSV and read it back with its types."""
    processed = processed_table(spark, tables_dir)
    path = f"{run_folder(spark, 'write_csv')}/processed"
    csv_io.write_csv(processed, path)
    return csv_io.read_csv(spark, path, processed.schema)


def read_result_table_job(spark, tables_dir):
    """Save the recommendations as CSV, then read the saved table back by schema."""
    recs = reports.recommendations(processed_table(spark, tables_dir))
    path = f"{run_folder(spark, 'read_result_table')}/recommendations"
    csv_io.write_csv(recs, path)
    return csv_io.read_result_table(spark, path, csv_io.RECOMMENDATIONS_SCHEMA)


def export_snapshot_job(spark, tables_dir):
    """Export the (default, whole) cohort as a time-stamped CSV folder."""
    processed = processed_table(spark, tables_dir)
    cohort = cohorts.filter_cohort(processed)
    path = csv_io.export_snapshot(cohort, run_folder(spark, "export"), "customer_export.csv",
                                  datetime.now())
    return csv_io.read_csv(spark, path, processed.schema)


# Models.  Each is fitted once per application and tables folder, when first needed, then shared.

ALL_MODELS = ("iforest", "forest", "logistic")


def fitted(spark, tables_dir, *models):
    """The processed table, the models' working folder and a bundle with the named models fitted."""
    processed = processed_table(spark, tables_dir)
    workdir, bundle = modeling.fitted_models(spark, tables_dir, processed, models)
    return processed, workdir, bundle


def prepare_features_job(spark, tables_dir):
    """The 13 model features with missing and infinite cells set to medians."""
    return features.prepare_features(processed_table(spark, tables_dir))


def standardize_job(spark, tables_dir):
    """Features standardised to zero mean and unit population deviation."""
    return features.standardize(features.prepare_features(processed_table(spark, tables_dir)))


def encode_labels_job(spark, tables_dir):
    """Risk labels coded in alphabetical order."""
    processed = processed_table(spark, tables_dir)
    return classify.encode_labels(processed, classify.fit_label_indexer(processed))


def stratified_split_job(spark, tables_dir):
    """80/20 split preserving each risk label's share, seed 42."""
    processed = processed_table(spark, tables_dir)
    return split.stratified_split(processed.select("customer_id", "churn_risk_label"))


def isolation_forest_job(spark, tables_dir):
    """Anomaly score and flag for every customer."""
    processed, _, bundle = fitted(spark, tables_dir, "iforest")
    return bundle.iforest.transform(bundle.standardized(processed)).select(
        "customer_id", "anomaly_score", "is_anomaly")


def random_forest_job(spark, tables_dir):
    """Forest predictions and class probabilities for the test customers."""
    processed, workdir, bundle = fitted(spark, tables_dir, "forest")
    test = spark.read.parquet(f"{workdir}/training").where("is_test")
    scored = classify.class_probabilities(bundle.forest, test, bundle.labels)
    return scored.select(
        "customer_id", "churn_risk_label", "predicted_risk",
        classify.probability_of("High Risk", bundle.labels).alias("p_high_risk"),
        classify.probability_of("Medium Risk", bundle.labels).alias("p_medium_risk"),
        classify.probability_of("Low Risk", bundle.labels).alias("p_low_risk"))


def logistic_regression_job(spark, tables_dir):
    """Coefficients of the multinomial logistic regression."""
    _, _, bundle = fitted(spark, tables_dir, "logistic")
    return classify.logistic_coefficients(spark, bundle.logistic, bundle.labels)


def feature_importance_job(spark, tables_dir):
    """Random forest importance of each feature, largest first."""
    _, _, bundle = fitted(spark, tables_dir, "forest")
    return classify.feature_importance(spark, bundle.forest)


def score_customers_job(spark, tables_dir):
    """Score every processed customer and write the scored table."""
    processed, _, bundle = fitted(spark, tables_dir, "iforest", "forest")
    path = f"{run_folder(spark, 'scored')}/scored"
    bundle.score(processed).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def model_roundtrip_job(spark, tables_dir):
    """Save every model, reload in a new session and score again."""
    processed, _, bundle = fitted(spark, tables_dir, *ALL_MODELS)
    path = f"{run_folder(spark, 'model_roundtrip')}/bundle"
    bundle.save(spark, path)
    other = spark.newSession()
    reloaded = modeling.ModelBundle.load(other, path)
    return reloaded.score(processed).select("customer_id", "anomaly_score", "is_anomaly",
                                        "churn_probability", "predicted_risk")


# Streaming and generation.

def feed_stream_ingest_job(spark, tables_dir, root=None):
    """Stream the CRM feed into typed rows and a quarantine, going on where the last run stopped."""
    from churnscope.streaming import feed_stream
    root = root or stream_root(spark, tables_dir, "feed_stream", "account_feed")
    feed_stream.run_until_caught_up(spark, f"{tables_dir.rstrip('/')}/account_feed.parquet",
                                    f"{root}/out", f"{root}/checkpoints")
    return feed_stream.read_typed(spark, f"{root}/out")


def monthly_trend_stream_job(spark, tables_dir, root=None):
    """Stream account history into the live monthly trend, going on where the last run stopped."""
    from churnscope.streaming import trend_stream
    root = root or stream_root(spark, tables_dir, "trend_stream", "account_history")
    q = trend_stream.start_trend_stream(spark, f"{tables_dir.rstrip('/')}/account_history.parquet",
                                        f"{root}/updates", f"{root}/checkpoint")
    q.awaitTermination()
    return trend_stream.current_trend(spark, f"{root}/updates")


def synthetic_customers_job(spark, tables_dir, n=5000):
    """A synthetic population of n customers from the plan tables."""
    from churnscope.sources import synthetic
    return synthetic.synthetic_customers(spark, tables.read_table(spark, tables_dir, "segment_plans"),
                                         tables.read_table(spark, tables_dir, "region_plans"), n=n)


def synthetic_population_job(spark, tables_dir):
    """A synthetic population as large as the account snapshot, to rehearse reports at full size."""
    n = tables.accounts(spark, tables_dir).select("customer_id").distinct().count()
    return synthetic_customers_job(spark, tables_dir, n)


def full_pipeline_job(spark, tables_dir):
    """Run the whole pipeline; returns the KPIs on the model-based final status.

    The session's processed table and fitted models are reused when present.
    """
    from churnscope.plans import pipeline
    return pipeline.run_full_pipeline(spark, tables_dir).kpis


def read_customers_job(spark, tables_dir):
    """Write the processed table as the fallback CSV and read it back as the drill-down input."""
    processed = processed_table(spark, tables_dir)
    root = run_folder(spark, "read_customers")
    csv_io.write_csv(processed.drop("customer_status"), f"{root}/processed")
    return csv_io.read_customers(spark, f"{root}/scored", f"{root}/processed", processed.schema)


def feed_quarantine_report_job(spark, tables_dir):
    """Quarantined CRM lines per export file and failing column, with their share of the file."""
    return feed.quarantine_report(feed.parse_feed(tables.account_feed(spark, tables_dir)))
