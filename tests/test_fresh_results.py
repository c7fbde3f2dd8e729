"""Results follow the tables; writes recover; gates stop a run; parsing is exact at its limits."""

import os
import shutil
import subprocess
import sys

import pytest

from churnscope.functions import rules
from churnscope.operators.quality import QualityCheckFailed
from churnscope.plans import jobs
from churnscope.sources import snapshot


def test_kpis_follow_a_replaced_snapshot(spark, small_tables, scratch_dir):
    path = f"{scratch_dir}/accounts.parquet"
    shutil.copy(f"{small_tables}/accounts.parquet", path)
    before = jobs.kpis_job(spark, scratch_dir).first()
    spark.read.parquet(f"{small_tables}/accounts.parquet").limit(100).toPandas().to_parquet(
        f"{scratch_dir}/smaller", coerce_timestamps="us")
    os.replace(f"{scratch_dir}/smaller", path)
    spark.catalog.refreshByPath(path)
    after = jobs.kpis_job(spark, scratch_dir).first()
    assert after[0] != before[0] and after != before


def test_a_write_after_a_failed_write_succeeds(spark, scratch_dir):
    snapshot.write_version(spark.range(3), scratch_dir)
    os.makedirs(f"{scratch_dir}/version=1")     # what a failed write leaves: no _SUCCESS
    snapshot.write_version(spark.range(5), scratch_dir)
    assert snapshot.current_version(spark, scratch_dir) == 2
    assert snapshot.read_current(spark, scratch_dir).count() == 5


def test_second_runs_replace_or_resume(spark, small_tables, scratch_dir):
    first = jobs.customer_etl_job(spark, small_tables, f"{scratch_dir}/etl").count()
    assert jobs.customer_etl_job(spark, small_tables, f"{scratch_dir}/etl").count() == first
    assert snapshot.current_version(spark, f"{scratch_dir}/etl") == 1
    once = jobs.accounts_refresh_job(spark, small_tables, f"{scratch_dir}/refresh").collect()
    again = jobs.accounts_refresh_job(spark, small_tables, f"{scratch_dir}/refresh").collect()
    assert sorted(once, key=repr) == sorted(again, key=repr)
    for job in (jobs.feed_stream_ingest_job, jobs.monthly_trend_stream_job):
        one = job(spark, small_tables).collect()      # the default folder is the same for the same input
        assert sorted(one, key=repr) == sorted(job(spark, small_tables).collect(), key=repr)


def test_gates_stop_the_run(spark, small_tables):
    with pytest.raises(QualityCheckFailed, match="customer_id"):
        jobs.check_unique_key_job(spark, small_tables, gate=True)
    with pytest.raises(QualityCheckFailed, match="score range"):
        jobs.check_score_range_job(spark, small_tables, gate=True)


def test_largest_tenure_does_not_overflow(spark):
    df = spark.createDataFrame([(2147483648.0, 2147483647)], "mrr double, tenure_months int")
    assert df.select(rules.mrr_per_tenure()).first()[0] == 1.0


def test_summaries_do_not_sort_customers(spark, small_tables):
    for job in (jobs.revenue_at_risk_by_tier_job, jobs.scorecard_summary_job):
        plan = job(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
        assert "frustration_score#" in plan and plan.count("Sort [") <= 1


def test_python_functions_run_where_the_package_is_not_installed(small_tables, scratch_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = f"""
import sys
sys.path.insert(0, {root!r})
from churnscope.session import build_session
from churnscope.plans import jobs
spark = build_session("local[2]", "elsewhere", 2, {{"spark.checkpoint.dir": {scratch_dir!r}}})
print("interval", jobs.confidence_interval_job(spark, {small_tables!r}).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=scratch_dir, env=env, capture_output=True, text=True)
    assert "interval 1" in done.stdout, done.stderr[-2000:]
