"""Risk over time against plain loops over the same records, and streams against batches."""

import os
from collections import defaultdict
from datetime import date, timedelta
from math import prod, sqrt
from statistics import mean, variance

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnscope.operators import risk_history
from churnscope.plans import jobs, risk_jobs
from churnscope.plans.etl import processed_table
from churnscope.plans.history_tables import latest_history_table
from churnscope.streaming import alert_stream

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def by_customer(rows, has):
    """Records with a value in ``has``, per customer in date order."""
    out = defaultdict(list)
    for r in sorted((r for r in rows if r[has] is not None), key=lambda r: r.analysis_date):
        out[r.customer_id].append(r)
    return out


def expected_alerts(rows):
    out = set()
    for customer, own in by_customer(rows, "customer_status").items():
        i = 0
        while i < len(own):
            j = i
            while j < len(own) and own[j].customer_status == "At Risk":
                j += 1
            if j > i:
                scores = [r.frustration_score for r in own[i:j] if r.frustration_score is not None]
                out.add((customer, own[i].analysis_date, own[j - 1].analysis_date, own[i - 1].customer_status if i else None,
                         own[j].analysis_date if j < len(own) else None, max(scores, default=None), j - i))
            i = max(j, i + 1)
    return out


@FOLDERS
def test_alerts_follow_batches_restarts_and_corrections(spark, data_root, scratch_dir, folder):
    table = pq.read_table(f"{data_root}/{folder}/account_history.parquet")
    source = f"{scratch_dir}/history"
    os.makedirs(source)
    step = table.num_rows // 5 + 1
    for turn, part in enumerate((3, 0, 4, 1, 2)):        # files arrive out of order, with a restart after each pair
        pq.write_table(table.slice(part * step, step), f"{source}/{turn}.parquet")
        if turn % 2 == 0:
            alert_stream.start_alert_stream(spark, source, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint",
                                            max_files_per_trigger=1, compact_every=2).awaitTermination()
    got = [tuple(r) for r in alert_stream.current_alerts(spark, f"{scratch_dir}/out").collect()]
    want = expected_alerts(latest_history_table(spark, f"{data_root}/{folder}").collect())
    assert len(got) == len(set(got)) and set(got) == want
    assert os.path.isdir(f"{scratch_dir}/out/days/compacted")


@FOLDERS
def test_daily_shares(spark, data_root, folder):
    rows = latest_history_table(spark, f"{data_root}/{folder}").collect()
    per_day, standing, want = defaultdict(list), {}, {}
    for r in rows:
        if r.customer_status is not None:
            per_day[r.analysis_date].append(r)
    for day in sorted(per_day):
        standing.update({r.customer_id: (r.segment, r.customer_status == "At Risk") for r in per_day[day]})
        counts = defaultdict(lambda: [0, 0])
        for segment, risk in standing.values():
            for key in ((day, segment, False), (day, None, True)):
                counts[key][0] += 1
                counts[key][1] += risk
        want |= counts
    got = risk_jobs.at_risk_share_daily_job(spark, f"{data_root}/{folder}").collect()
    assert {(r.analysis_date, r.segment, r.is_total): [r.customers, r.at_risk_customers] for r in got} == want
    assert len(got) == len(want) and all(r.alert == (100 * r.at_risk_customers > 20 * r.customers) for r in got)


@FOLDERS
def test_time_to_at_risk(spark, data_root, folder):
    ends = defaultdict(list)
    for own in by_customer(latest_history_table(spark, f"{data_root}/{folder}").collect(), "customer_status").values():
        if own[0].customer_status != "At Risk":
            turned = next((r for r in own if r.customer_status == "At Risk"), None)
            ends[own[0].segment].append((((turned or own[-1]).analysis_date - own[0].analysis_date).days, turned is not None))
    want = {}
    for segment, customers in ends.items():
        days = sorted({d for d, turned in customers if turned})
        counts = [(sum(d >= at for d, _ in customers), customers.count((at, True))) for at in days]
        for i, at in enumerate(days):
            want[segment, at] = (*counts[i], pytest.approx(prod(1 - t / f for f, t in counts[:i + 1]), abs=1e-12))
    got = risk_jobs.time_to_at_risk_job(spark, f"{data_root}/{folder}").collect()
    assert {(r.segment, r.days): (r.followed, r.turned, r.share_clear) for r in got} == want


@FOLDERS
def test_intervention_effect(spark, data_root, folder):
    start, days = date(2026, 1, 1), 90
    latest = latest_history_table(spark, f"{data_root}/{folder}")
    groups = defaultdict(lambda: ([], []))
    for customer, own in by_customer(latest.collect(), "frustration_score").items():
        before = [r for r in own if r.analysis_date < start]
        old = [r.frustration_score for r in before if r.analysis_date >= start - timedelta(days)]
        new = [r.frustration_score for r in own if start <= r.analysis_date < start + timedelta(days)]
        if old and new and customer[-1] != "5":
            for key in ((before[-1].segment, False), (None, True)):
                groups[key][customer[-1] in "02468"].append(mean(new) - mean(old))
    contacted = F.when(~F.col("customer_id").endswith("5"), F.right("customer_id", F.lit(1)).isin(*"02468"))
    got = {(r.segment, r.is_total): r for r in risk_history.intervention_effect(latest, contacted, start, days).collect()}
    assert set(groups) <= set(got)
    for key, (controls, reached) in groups.items():
        r = got[key]
        assert (r.contacted, r.controls) == (len(reached), len(controls))
        if len(reached) > 1 and len(controls) > 1:
            effect = mean(reached) - mean(controls)
            margin = 1.96 * sqrt(variance(reached) / len(reached) + variance(controls) / len(controls))
            assert (r.effect, r.effect_low, r.effect_high) == pytest.approx((effect, effect - margin, effect + margin))
        else:
            assert r.effect_low is None and r.effect_high is None


@FOLDERS
def test_priority_ranks_every_candidate(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    months = {}
    for customer, own in by_customer(latest_history_table(spark, tables_dir).collect(), "frustration_score").items():
        months[customer] = sorted({r.analysis_date.replace(day=1): r.frustration_score for r in own}.items())[-3:]
    rows = []
    for r in processed_table(spark, tables_dir).collect():
        if r.customer_status in ("At Risk", "Frustrated") and r.mrr > 100:
            used = months.get(r.customer_id, [])
            change = used[-1][1] - used[0][1] if len(used) > 1 else None
            priority = min(r.mrr / 100, 50) + r.frustration_score * 0.3 + min(r.tenure_months * 0.5, 20)
            rows.append((r.customer_id, len(used), used[0][0] if used else None, used[-1][0] if used else None, change, priority))
    rows.sort(key=lambda r: (r[4] is None, -(r[4] or 0), -r[5], r[0]))
    df = risk_jobs.intervention_priority_history_job(spark, tables_dir)
    got = df.orderBy("priority_rank").collect()
    assert [r.priority_rank for r in got] == list(range(1, len(rows) + 1))
    assert [(r.customer_id, r.months_used, r.first_month, r.last_month, r.frustration_change) for r in got] == [r[:5] for r in rows]
    assert "Window" not in df._jdf.queryExecution().optimizedPlan().toString()


@FOLDERS
def test_profiles_hold_every_month_once(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    months = defaultdict(dict)
    for r in sorted(latest_history_table(spark, tables_dir).collect(), key=lambda r: r.analysis_date):
        first = r.analysis_date.replace(day=1)
        months[r.customer_id][first] = (first, r.segment, r.frustration_score, r.customer_status)
    got = risk_jobs.customer_profiles_job(spark, tables_dir).collect()
    issues = {r.customer_id: r.primary_issues for r in jobs.primary_issues_job(spark, tables_dir).collect()}
    assert {r.customer_id: r.primary_issues for r in got} == issues and len(got) == len(issues)
    for r in got:
        assert [tuple(m) for m in r.history] == [m for _, m in sorted(months.get(r.customer_id, {}).items())]


def test_forecast_ignores_what_is_not_known_yet(spark, data_root):
    from churnscope.models.forecast import at_risk_forecast
    from churnscope.sources import tables
    history = tables.account_history(spark, f"{data_root}/sf0.01")
    target = date(2026, 6, 1)
    rows = at_risk_forecast(history, target).collect()
    known = (F.col("analysis_date") < F.lit(target)) & (F.col("recorded_at") < F.lit(target).cast("timestamp_ntz"))
    less = at_risk_forecast(history.where(known), target).collect()
    assert {r.customer_id: r.at_risk_probability for r in rows} == {r.customer_id: r.at_risk_probability for r in less}
    judged = [(r.at_risk_probability, r.was_at_risk) for r in rows if r.was_at_risk is not None]
    risky, others = [p for p, y in judged if y], [p for p, y in judged if not y]
    assert mean([(a > b) + (a == b) / 2 for a in risky for b in others]) >= 0.7
    assert abs(mean([p for p, _ in judged]) - len(risky) / len(judged)) <= 0.05
    live = at_risk_forecast(history, date(2026, 7, 1))
    assert live.count() >= len(less) and live.where("was_at_risk IS NOT NULL").count() == 0


def test_forecast_without_outcomes(spark):
    from churnscope.models.forecast import at_risk_forecast
    schema = "customer_id string, analysis_date date, segment string, frustration_score double, customer_status string, recorded_at timestamp_ntz"
    empty = spark.createDataFrame([], schema)
    assert at_risk_forecast(empty, date(2026, 6, 1)).count() == 0
    from datetime import datetime
    late = [("A", date(2026, 5, 30), None, None, None, datetime(2026, 5, 31)), ("B", date(2026, 5, 30), None, 1.0, "Healthy", datetime(2026, 6, 2))]
    assert [r.customer_id for r in at_risk_forecast(spark.createDataFrame(late, schema), date(2026, 6, 1)).collect()] == ["A"]
