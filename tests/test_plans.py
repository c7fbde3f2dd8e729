"""Physical-plan checks: pruning and pushdown reach the scan, no cartesian products,
and no Python evaluation over customer rows outside the model scoring."""

import shutil

import pytest

from churnscope.operators import cohorts
from churnscope.plans import etl, jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NON_MODEL_JOBS = [
    "frustration_score", "high_value_flag", "primary_issues", "kpis", "segment_analysis", "box_stats",
    "score_histogram", "recommendations", "cohort_recommendations", "history_latest_snapshot",
    "monthly_trend", "status_transitions", "segment_mismatch", "feed_ingest", "data_quality_report",
    "history_quality_report", "filter_domains", "tenure_analysis", "approx_box_stats", "stratified_split",
]


@pytest.mark.parametrize("name", NON_MODEL_JOBS)
def test_no_cartesian_and_no_python_over_rows(spark, small_tables, name):
    df = getattr(jobs, name + "_job")(spark, small_tables)
    df.collect()
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_cohort_filter_is_pushed_to_the_scan(spark, small_tables):
    processed = etl.processed_table(spark, small_tables)
    df = cohorts.customer_details(processed, cohorts.Cohort(segment="SMB", mrr_min=100.0))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(segment), IsNotNull(mrr), EqualTo(segment,SMB), " \
           "GreaterThanOrEqual(mrr,100.0)]" in plan
    assert "TakeOrderedAndProject" in plan


def test_projection_is_pruned_at_the_scan(spark, small_tables):
    df = jobs.kpis_job(spark, small_tables)
    plan = _plan(df)
    assert "region" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("name,absent", [("frustration_score", "region"), ("tenure_bucket", "mrr"),
                                         ("segment_mismatch", "email_engagement_rate")])
def test_per_account_jobs_read_only_their_columns(spark, small_tables, name, absent):
    df = getattr(jobs, name + "_job")(spark, small_tables)
    schemas = [s.split("\n")[0] for s in _plan(df).split("ReadSchema:")[1:]]
    assert schemas and all(absent not in s for s in schemas)


def test_scoring_and_splitting_join_no_customers(spark, small_tables, tmp_path):
    shutil.copyfile(f"{small_tables}/accounts.parquet", tmp_path / "accounts.parquet")     # no model is fitted for it yet
    processed, _, bundle = jobs.fitted(spark, str(tmp_path), "iforest", "forest")
    assert "Join" not in _plan(bundle.score(processed)) and bundle.logistic is None
    split = jobs.stratified_split_job(spark, small_tables)
    joins = [x for x in split._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join" in x]
    assert joins and not any("customer_id" in x for x in joins)
