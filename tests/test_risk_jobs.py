"""Plan report, CRM exchange, model evaluation and chart cells; lasting tables when input arrives."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnscope.functions import rules
from churnscope.operators import aggregates, cohorts, plan_report
from churnscope.plans import crm_sync, jobs, risk_jobs
from churnscope.plans.etl import processed_table
from churnscope.sources import snapshot, tables

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def plain_name(text):
    return "".join(c for c in text if not c.isspace() and c != "-").lower()


@FOLDERS
def test_region_plan_totals(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    segments = {plain_name(r.segment): r for r in tables.read_table(spark, tables_dir, "segment_plans").collect()}
    regions = {plain_name(r.region): r for r in tables.read_table(spark, tables_dir, "region_plans").collect()}
    name = lambda plans, text, c: plans[plain_name(text)][c] if plain_name(text) in plans else "Other"
    want = {(s.segment, r.region): [0, 0, 0.0, 0.0] for s in segments.values() for r in regions.values()}
    rows = processed_table(spark, tables_dir).collect()
    for r in rows:
        pair = want.setdefault((name(segments, r.segment, "segment"), name(regions, r.region, "region")), [0, 0, 0.0, 0.0])
        for i, v in enumerate((1, r.customer_status == "At Risk", r.frustration_score, r.mrr)):
            pair[i] += v
    for (s, r), values in list(want.items()):
        for key in ((s, "All"), ("All", r), ("All", "All")):
            want[key] = [a + b for a, b in zip(want.get(key, [0] * 4), values)]
    got = {(r.segment, r.region): r for r in risk_jobs.region_plan_report_job(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for key, (n, risk, score, mrr) in want.items():
        r = got[key]
        assert (r.customers, r.at_risk_customers, r.total_mrr) == (n, risk, pytest.approx(mrr))
        assert r.customer_share == pytest.approx(n / len(rows))
        assert (r.avg_frustration, r.at_risk_percentage) == ((pytest.approx(score / n), pytest.approx(100 * risk / n)) if n else (None, None))
        assert (r.planned_share is None) == ("Other" in key) and (r.planned_mrr is None) == (key[0] in ("All", "Other"))
    assert got["All", "All"].planned_share == 1.0


def test_names_match_across_spellings(spark):
    df = spark.createDataFrame([("ASIA - pacific\n",), ("Asia Pacific",), ("Äsia",)], "n string")
    assert [r[0] for r in df.select(plan_report.name_key(F.col("n"))).collect()] == ["asiapacific", "asiapacific", "äsia"]


@FOLDERS
def test_score_updates_turn_the_old_list_into_the_new(spark, data_root, folder):
    before = tables.base_accounts(tables.accounts(spark, f"{data_root}/{folder}"))
    after = jobs.accounts_refresh_job(spark, f"{data_root}/{folder}")
    listed = lambda df: {r[0]: r[1] for r in df.select("customer_id", rules.frustration_score()).collect() if (r[1] or 0) > 70}
    old, new = listed(before), listed(after)
    updates = crm_sync.crm_score_updates(before, after).collect()
    assert len(updates) == len({r.customer_id for r in updates})
    for r in updates:
        assert r.previous_score == old.get(r.customer_id) and r.frustration_score == new.get(r.customer_id)
        assert r.action == ("add" if r.customer_id not in old else "remove" if r.customer_id not in new else "change")
        old.pop(r.customer_id, None) if r.action == "remove" else old.update({r.customer_id: r.frustration_score})
    assert old.keys() == new.keys() and all(abs(old[k] - new[k]) <= 1e-6 for k in new)
    assert crm_sync.crm_score_updates(after, after).count() == 0


def test_models_are_judged_on_held_out_customers(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    report = {(r.model, r.label): r for r in risk_jobs.evaluate_risk_models_job(spark, tables_dir).collect()}
    counts = {r["churn_risk_label"]: r["count"] for r in processed_table(spark, tables_dir).groupBy("churn_risk_label").count().collect()}
    assert len(report) == 12
    for model, least in (("random_forest", 0.85), ("logistic_regression", 0.65)):
        assert report[model, "accuracy"].f1 >= least
        assert all(report[model, label].support == int(0.2 * n + 0.5) for label, n in counts.items())


def test_lines_are_scored_like_customers(spark, small_tables, scratch_dir):
    from churnscope.schema import NUMERIC_NAMES
    shutil.copy(f"{small_tables}/accounts.parquet", scratch_dir)
    customers = processed_table(spark, scratch_dir)
    ids = customers.select(F.row_number().over(Window.orderBy("customer_id")).cast("long").alias("line_id"),
                           F.lit(None).cast("timestamp_ntz").alias("loaded_at"), F.lit("f").alias("source_file"), "customer_id",
                           "segment", "region", *[F.col(c).cast("string").alias(c) for c in NUMERIC_NAMES])
    source = f"{scratch_dir}/account_feed.parquet"
    ids.where("line_id % 2 = 0").write.parquet(source)
    first = risk_jobs.score_feed_stream_job(spark, scratch_dir).count()
    ids.where("line_id % 2 = 1").write.mode("append").parquet(source)       # more lines arrive; only those are read
    lines = {r.customer_id: r for r in risk_jobs.score_feed_stream_job(spark, scratch_dir).collect()}
    scored = {r.customer_id: r for r in jobs.score_customers_job(spark, scratch_dir).collect()}
    finite = [r.customer_id for r in customers.collect() if all(abs(r[c]) < float("inf") for c in NUMERIC_NAMES)]
    assert 0 < first < len(lines) and set(finite) <= set(lines)
    for i in finite:
        assert all(lines[i][c] == scored[i][c] for c in ("is_anomaly", "churn_probability", "predicted_risk", "customer_status"))


def test_new_files_keep_earlier_updates_and_progress(spark, small_tables, tmp_path):
    shutil.copy(f"{small_tables}/accounts.parquet", tmp_path)
    lines = pq.read_table(f"{small_tables}/account_feed.parquet")
    source = tmp_path / "account_feed.parquet"
    os.mkdir(source)
    half = lines.num_rows // 2
    pq.write_table(lines.slice(0, half), source / "a.parquet")
    jobs.accounts_refresh_job(spark, str(tmp_path)).count()
    streamed = jobs.feed_stream_ingest_job(spark, str(tmp_path)).count()
    shutil.move(source / "a.parquet", tmp_path / "archived")        # the next export comes alone
    pq.write_table(lines.slice(half), source / "b.parquet")
    spark.catalog.refreshByPath(str(source))
    refreshed = jobs.accounts_refresh_job(spark, str(tmp_path)).collect()
    whole = jobs.accounts_refresh_job(spark, small_tables).collect()
    assert sorted(refreshed, key=repr) == sorted(whole, key=repr)
    total = jobs.feed_stream_ingest_job(spark, str(tmp_path))
    assert streamed < total.count() == jobs.feed_ingest_job(spark, small_tables).count()


def test_replaced_accounts_replace_the_processed_table(spark, small_tables, tmp_path):
    shutil.copyfile(f"{small_tables}/accounts.parquet", tmp_path / "accounts.parquet")
    jobs.customer_etl_job(spark, str(tmp_path))
    root = jobs.lasting_root(spark, str(tmp_path), "customer_etl")
    pq.write_table(pq.read_table(f"{small_tables}/accounts.parquet").slice(0, 50), tmp_path / "accounts.parquet")
    spark.catalog.refreshByPath(str(tmp_path))
    assert jobs.customer_etl_job(spark, str(tmp_path)).count() <= 50
    assert snapshot.read_current(spark, root).count() <= 50 and snapshot.current_version(spark, root) == 1


def cells(df, section):
    return {(r.row_label, r.column_label): r.value for r in df.collect() if r[0] == section}


def test_cohort_report_cells(spark, small_tables):
    processed = processed_table(spark, small_tables)
    every = cohorts.cohort_report(processed)
    crosstab = {(r.segment, c): float(r[c]) for r in aggregates.status_crosstab(processed).collect() for c in ("healthy", "frustrated", "at_risk")}
    assert cells(every, "status_crosstab") == crosstab and len(cells(every, "score_histogram")) == 120
    some = jobs.cohort_filters_report_job(spark, small_tables)
    count = cells(some, "cohort_kpis")["", "cohort_count"]
    assert sum(cells(some, "status_crosstab").values()) == count
    assert sum(v for (_, c), v in cells(some, "score_histogram").items() if c == "row_count") == count
    none = cohorts.cohort_report(processed, cohorts.Cohort(segment="nobody")).collect()
    assert {r.section for r in none} == {"cohort_kpis"} and len(none) == 8


def test_chart_cells_equal_single_reports(spark, small_tables):
    df = risk_jobs.chart_tables_job(spark, small_tables)
    histogram = {(str(r.bin), "row_count"): float(r.row_count) for r in jobs.score_histogram_job(spark, small_tables).collect()}
    assert {k: v for k, v in cells(df, "score_histogram").items() if k[1] == "row_count"} == histogram
    assert len(cells(df, "feature_importance")) == 10 and len(cells(df, "tenure_analysis")) == 20
    line = jobs.mrr_trend_line_job(spark, small_tables).first()
    assert cells(df, "mrr_trend_line")["", "slope"] == pytest.approx(line.slope)
    status = {(r.segment, r.customer_status): r["count"] for r in
              jobs.fitted(spark, small_tables, "iforest", "forest")[2].with_scores(processed_table(spark, small_tables))
              .groupBy("segment", "customer_status").count().collect()}
    assert sum(status.values()) == sum(cells(df, "status_crosstab").values())
