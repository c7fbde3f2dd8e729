"""Business rules at, just below and just above every threshold."""

import pytest
from pyspark.sql import functions as F

from churnscope.functions import rules, text
from churnscope.operators import accounts, enrich

BOUNDARY = [
    # tickets, resolution, idle, adoption, late, tenure, score, label, status, grade
    (0, 0.0, 0, 100.0, 0, 1, 0.0, "Low Risk", "Healthy", "Excellent"),
    (3, 0.0, 0, 100.0, 0, 1, 30.0, "Low Risk", "Healthy", "Good"),
    (4, 0.0, 0, 100.0, 0, 11, 40.0, "Medium Risk", "Healthy", "Good"),
    (4, 0.0, 0, 100.0, 0, 12, 40.0, "Low Risk", "Healthy", "Good"),
    (4, 0.0, 0, 50.0, 0, 5, 50.0, "Medium Risk", "Frustrated", "Fair"),
    (2, 24.0, 15, 75.0, 1, 5, 55.0, "High Risk", "Frustrated", "Fair"),
    (2, 24.0, 15, 75.0, 1, 6, 55.0, "Medium Risk", "Frustrated", "Fair"),
    (4, 48.0, 0, 50.0, 0, 6, 70.0, "Medium Risk", "Frustrated", "Poor"),
    (4, 48.0, 3, 50.0, 0, 60, 72.0, "High Risk", "At Risk", "Poor"),
    (9, 100.0, 90, 0.0, 5, 60, 100.0, "High Risk", "At Risk", "Poor"),
]

SCHEMA = ("support_tickets_3m int, avg_resolution_time_hours double, days_since_last_login int, "
          "feature_adoption_score double, late_payments_6m int, tenure_months int")


def test_score_label_status_grade_boundaries(spark):
    df = spark.createDataFrame([r[:6] for r in BOUNDARY], SCHEMA)
    s = rules.frustration_score()
    out = df.select(s.alias("score"), rules.churn_risk_label(s).alias("label"),
                    rules.initial_status(s).alias("status"), rules.health_grade(s).alias("grade")).collect()
    for row, expected in zip(out, BOUNDARY):
        assert row["score"] == pytest.approx(expected[6], abs=1e-12)
        assert (row["label"], row["status"], row["grade"]) == expected[7:]


def test_score_is_null_when_an_input_is_null_and_label_then_low(spark):
    df = spark.createDataFrame([(None, 10.0, 1, 50.0, 0, 3)], SCHEMA)
    s = rules.frustration_score()
    row = df.select(s.alias("s"), rules.churn_risk_label(s).alias("l"),
                    rules.initial_status(s).alias("st")).first()
    assert row["s"] is None and row["l"] == "Low Risk" and row["st"] == "Healthy"


def test_score_bounded_and_monotonic(spark):
    rows = []
    for t in (0, 2, 5, 9):
        for r in (0.0, 30.0, 1e9):
            for i in (0, 20, 500):
                for a in (-10.0, 0.0, 60.0, 150.0):
                    for lp in (0, 1, 3):
                        rows.append((t, r, i, a, lp, 12))
    df = spark.createDataFrame(rows, SCHEMA).select("*", rules.frustration_score().alias("s"))
    got = {tuple(r[:5]): r["s"] for r in df.collect()}
    assert all(0.0 <= v <= 100.0 for v in got.values())
    for (t, r, i, a, lp), v in got.items():
        for bigger in [(t + 3, r, i, a, lp), (t, r + 30.0, i, a, lp), (t, r, i + 20, a, lp),
                       (t, r, i, a - 10.0, lp), (t, r, i, a, lp + 1)]:
            if bigger in got:
                assert got[bigger] >= v


def test_tenure_bucket_edges(spark):
    df = spark.createDataFrame([(t,) for t in [0, 6, 7, 12, 24, 48, 49, -3, None]], "tenure_months int")
    got = [r[0] for r in df.select(rules.tenure_bucket()).collect()]
    assert got == [None, "0-6m", "6-12m", "6-12m", "1-2y", "2-4y", "4y+", None, None]


def test_priority_score_examples(spark):
    df = spark.createDataFrame([(2500.0, 62.55201358829436, 45), (2000.0, 49.771811640910585, 1),
                                (None, 50.0, 3)], "mrr double, frustration_score double, tenure_months int")
    got = [r[0] for r in df.select(rules.priority_score()).collect()]
    assert got[0] == pytest.approx(78.7656040764883, abs=1e-12)
    assert got[1] == pytest.approx(55.43154349227318, abs=1e-12)
    assert got[2] is None


def test_high_value_flag_interpolates(spark):
    df = spark.createDataFrame([(f"C{i}", v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None])],
                               "customer_id string, mrr double")
    flags = {r["customer_id"]: r["high_value_customer"] for r in enrich.with_high_value_flag(df).collect()}
    assert flags == {"C0": 0, "C1": 0, "C2": 0, "C3": 1, "C4": 0}
    same = spark.createDataFrame([(f"C{i}", 5.0) for i in range(4)], "customer_id string, mrr double")
    assert sum(r["high_value_customer"] for r in enrich.with_high_value_flag(same).collect()) == 0


def test_key_issues_keep_trailing_separator(spark):
    df = spark.createDataFrame([(6, 0, 50.0, 0), (0, 0, 50.0, 0), (6, 20, 10.0, 2)],
                               "support_tickets_3m int, days_since_last_login int, "
                               "feature_adoption_score double, late_payments_6m int")
    got = [r[0] for r in df.select(text.key_issues()).collect()]
    assert got == ["High Support Volume, ", "",
                   "High Support Volume, Low Engagement, Poor Adoption, Payment Issues"]


def test_action_plan_never_empty(spark):
    df = spark.createDataFrame([(None, None, None, None), (5, 10.0, 8, 2000.0)],
                               "support_tickets_3m int, feature_adoption_score double, "
                               "days_since_last_login int, mrr double")
    got = [r[0] for r in df.select(text.action_plan()).collect()]
    assert got == ["Satisfaction survey",
                   "Assign dedicated CSM; Schedule product training; Proactive outreach call; "
                   "Executive escalation; Satisfaction survey"]


def test_primary_issues_default_and_order(spark):
    rows = [("A", 1, 10.0, 0, 90.0, 0), ("B", 1, 10.0, 0, 90.0, 0), ("C", 9, 99.0, 30, 10.0, 2)]
    df = spark.createDataFrame(rows, "customer_id string, support_tickets_3m int, avg_resolution_time_hours "
                                     "double, days_since_last_login int, feature_adoption_score double, "
                                     "late_payments_6m int")
    got = {r[0]: r[1] for r in accounts.primary_issues(df).collect()}
    assert got["A"] == "General dissatisfaction"
    assert got["C"] == ("High support volume, Slow resolution times, Low engagement, "
                        "Poor feature adoption, Payment issues")


def test_final_status_absent_model_columns_count_as_zero(spark):
    df = spark.createDataFrame([(75.0,), (50.0,), (10.0,)], "frustration_score double")
    got = [r[0] for r in df.select(rules.final_status(None, None)).collect()]
    assert got == ["At Risk", "Frustrated", "Healthy"]
    df2 = spark.createDataFrame([(0.71, 0, 10.0), (0.41, 0, 10.0), (0.1, 1, 10.0), (None, None, 10.0)],
                                "churn_probability double, is_anomaly int, frustration_score double")
    got2 = [r[0] for r in df2.select(rules.final_status()).collect()]
    assert got2 == ["At Risk", "Frustrated", "At Risk", "Healthy"]
