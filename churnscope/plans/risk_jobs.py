"""Scheduled jobs about risk over time, the plan, the CRM exchange and the models' quality.

Like ``churnscope.plans.jobs``, each takes a session and a tables folder and returns a DataFrame.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions import text
from churnscope.models import classify, evaluate, features, forecast
from churnscope.operators import aggregates, enrich, plan_report, risk_history
from churnscope.operators.cells import as_cells
from churnscope.operators.ranking import with_global_rank
from churnscope.plans import crm_sync, jobs
from churnscope.plans.etl import processed_table
from churnscope.plans.history_tables import latest_history_table
from churnscope.session import run_folder
from churnscope.sources import feed, snapshot, tables


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# Risk over time.

def at_risk_alerts_stream_job(spark, tables_dir, root=None):
    """Raise an alert when a customer turns At Risk and close it on recovery, as history streams in."""
    from churnscope.streaming import alert_stream
    root = root or jobs.stream_root(spark, tables_dir, "alert_stream", "account_history")
    alert_stream.start_alert_stream(spark, f"{tables_dir.rstrip('/')}/account_history.parquet", root,
                                    f"{root}/checkpoint").awaitTermination()
    return alert_stream.current_alerts(spark, root)


def at_risk_share_daily_job(spark, tables_dir):
    """Each day's share of known customers At Risk, per segment and overall, with an alert above 20 percent."""
    return risk_history.at_risk_share_daily(latest_history_table(spark, tables_dir))


def time_to_at_risk_job(spark, tables_dir):
    """How long customers stay clear of At Risk, per segment."""
    return risk_history.time_to_at_risk(latest_history_table(spark, tables_dir))


def at_risk_forecast_job(spark, tables_dir, target_month=date(2026, 6, 1)):
    """Who will be recorded At Risk in a month, judged from history known before it."""
    return forecast.at_risk_forecast(tables.account_history(spark, tables_dir), target_month)


def intervention_priority_history_job(spark, tables_dir):
    """All intervention candidates, ranked by how much their frustration changed over their last three months."""
    changes = risk_history.candidates_with_change(processed_table(spark, tables_dir), latest_history_table(spark, tables_dir))
    ranked = with_global_rank(changes, risk_history.by_change(), "priority_rank", f"{run_folder(spark, 'priority')}/sorted")
    return ranked.select("priority_rank", *changes.columns)


# Reports on accounts.

def region_plan_report_job(spark, tables_dir):
    """Customers, revenue and risk per segment and region against the plan."""
    return plan_report.region_plan_report(processed_table(spark, tables_dir), tables.read_table(spark, tables_dir, "segment_plans"),
                                          tables.read_table(spark, tables_dir, "region_plans"))


def customer_profiles_job(spark, tables_dir):
    """Write one profile per account: current health, issues, actions and monthly history."""
    base = enrich.with_frustration_score(tables.base_accounts(tables.accounts(spark, tables_dir)))
    current = enrich.with_primary_issues(enrich.with_initial_status(base)).select(
        "customer_id", "segment", "region", "tenure_months", "mrr", "frustration_score", "customer_status", "primary_issues",
        text.action_plan().alias("recommended_actions"))
    months = risk_history.monthly_profiles(latest_history_table(spark, tables_dir))
    none = F.array().cast(months.schema["history"].dataType)
    profiles = current.join(months, "customer_id", "left").withColumn("history", F.coalesce("history", none))
    return _written(profiles, f"{run_folder(spark, 'customer_profiles')}/profiles")


def chart_tables_job(spark, tables_dir):
    """Score all customers, write the table behind every summary chart, and return all their cells."""
    processed, _, bundle = jobs.fitted(spark, tables_dir, "iforest", "forest")
    root = run_folder(spark, "charts")
    scored = _written(bundle.with_scores(processed), f"{root}/scored")
    charts = {
        "status_crosstab": (aggregates.status_crosstab(scored), ["segment"]),
        "status_crosstab_pct": (aggregates.status_crosstab_pct(scored), ["segment"]),
        "tenure_analysis": (aggregates.tenure_analysis(scored), ["tenure_bucket"]),
        "score_histogram": (aggregates.score_histogram(scored), ["bin"]),
        "box_stats": (aggregates.box_stats(scored), ["measure", "group_value"]),
        "mrr_trend_line": (aggregates.mrr_trend_line(scored), []),
        "feature_importance": (classify.feature_importance(spark, bundle.forest).limit(10), ["feature"]),
    }
    return as_cells({name: (_written(table, f"{root}/{name}"), keys) for name, (table, keys) in charts.items()}, "chart")


# The CRM exchange.

def crm_score_updates_job(spark, tables_dir):
    """Write which risk scores the CRM must add, change or remove after the latest exports."""
    before = tables.base_accounts(tables.accounts(spark, tables_dir))
    updates = crm_sync.crm_score_updates(before, jobs.accounts_refresh_job(spark, tables_dir))
    return _written(updates, f"{run_folder(spark, 'crm_score_updates')}/updates")


def history_backfill_job(spark, tables_dir, root=None):
    """Add dated snapshots from past CRM lines to account history, written as a new version; returns the added rows."""
    history = tables.account_history(spark, tables_dir)
    added = _written(crm_sync.missing_snapshots(
        feed.typed_rows(feed.parse_feed(tables.account_feed(spark, tables_dir))),
        tables.base_accounts(tables.accounts(spark, tables_dir), ["segment"]), history), f"{run_folder(spark, 'backfill')}/added")
    snapshot.write_version(history.unionByName(added), root or jobs.lasting_root(spark, tables_dir, "history_backfill"))
    return added


# Model quality and retraining.

def evaluate_risk_models_job(spark, tables_dir):
    """Save both risk classifiers and report their quality on held-out customers."""
    _, workdir, bundle = jobs.fitted(spark, tables_dir, "forest", "logistic")
    root = run_folder(spark, "risk_models")
    bundle.save(spark, f"{root}/models")
    classify.feature_importance(spark, bundle.forest).write.parquet(f"{root}/feature_importance")
    test = lambda name: spark.read.parquet(f"{workdir}/{name}").where("is_test")
    inputs = {"random_forest": (bundle.forest, test("training")),
              "logistic_regression": (bundle.logistic, features.apply_scaler(test("features"), bundle.scaler_train))}
    reports = [classify.classification_report(classify.class_probabilities(model, rows, bundle.labels), bundle.labels)
               .select(F.lit(name).alias("model"), "*") for name, (model, rows) in inputs.items()]
    return reports[0].unionByName(reports[1])


def retrain_risk_forest_job(spark, tables_dir, max_depths=(5, 10, 15), folds=3, seed=42):
    """Choose the forest's depth by cross-validation, test it on held-out customers and save it for scoring."""
    _, workdir, bundle = jobs.fitted(spark, tables_dir, "iforest")
    rows = spark.read.parquet(f"{workdir}/training")
    root = run_folder(spark, "risk_forest")
    report, forest = evaluate.choose_depth(rows.where("NOT is_test"), rows.where("is_test"), bundle.indexer, f"{root}/ranked",
                                           max_depths, folds, seed)
    replace(bundle, forest=forest).save(spark, f"{root}/models")
    return report


def score_feed_stream_job(spark, tables_dir, root=None):
    """Score CRM lines as they arrive with models fitted on the accounts and saved before the first line."""
    from churnscope.streaming import score_stream
    root = root or jobs.stream_root(spark, tables_dir, "score_stream", "account_feed")
    if not snapshot.path_exists(spark, f"{root}/models/_SUCCESS"):     # later runs go on with the models of the first
        _, _, bundle = jobs.fitted(spark, tables_dir, "iforest", "forest")
        path = f"{run_folder(spark, 'score_models')}/models"
        bundle.save(spark, path)
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").json(f"{root}/models")
    models = spark.read.json(f"{root}/models").first()["path"]
    score_stream.start_score_stream(spark, f"{tables_dir.rstrip('/')}/account_feed.parquet", models, f"{root}/scored",
                                    f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/scored").select(*score_stream.SCORED_COLUMNS)
