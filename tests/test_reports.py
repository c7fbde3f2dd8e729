"""Report operators on hand-built rows: intervals, trend line, search, gates, cohorts."""

import pytest
from pyspark.sql import functions as F

from churnscope.operators import aggregates, cohorts, quality
from churnscope.plans import etl, jobs


def test_confidence_interval_example(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5]], "frustration_score double")
    row = aggregates.confidence_interval(df).first()
    assert row["n"] == 5 and row["mean"] == 3.0
    assert round(row["lower"], 4) == 1.0368 and round(row["upper"], 4) == 4.9632


def test_interval_bounds_null_for_one_row_groups(spark):
    df = spark.createDataFrame([("A", 10.0), ("B", 1.0), ("B", 3.0)], "segment string, frustration_score double")
    got = {r["segment"]: r for r in aggregates.segment_confidence_intervals(df).collect()}
    assert got["A"]["lower"] is None and got["A"]["upper"] is None and got["A"]["n"] == 1
    assert got["B"]["lower"] < 2.0 < got["B"]["upper"]


def test_trend_line_null_for_constant_scores(spark):
    df = spark.createDataFrame([(50.0, 1.0), (50.0, 9.0)], "frustration_score double, mrr double")
    row = aggregates.mrr_trend_line(df).first()
    assert row["slope"] is None and row["intercept"] is None and row["row_count"] == 2
    df2 = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "frustration_score double, mrr double")
    row2 = aggregates.mrr_trend_line(df2).first()
    assert row2["slope"] == pytest.approx(2.0) and row2["intercept"] == pytest.approx(1.0)


def test_search_term_is_case_insensitive_regex(spark):
    ids = [f"CUST_{i:06d}" for i in range(1, 40)] + ["CUST_1000010"]
    df = spark.createDataFrame([(i, "SMB", "Healthy", 1.0, 10.0, "Low Risk") for i in ids],
                               "customer_id string, segment string, customer_status string, "
                               "frustration_score double, mrr double, churn_risk_label string")
    got = sorted(r[0] for r in cohorts.search_customers(df, term="cust_00001").collect())
    assert got == [f"CUST_{i:06d}" for i in range(10, 20)]
    assert cohorts.search_customers(df, term="").count() == len(ids)


def test_gates_raise_naming_the_check(spark, small_tables):
    report = jobs.check_unique_key_job(spark, small_tables)
    assert report.first()["passed"] is False
    with pytest.raises(quality.QualityCheckFailed, match="check_unique_key"):
        quality.enforce(report, "check_unique_key")
    bad = spark.createDataFrame([("A", 120.0), ("A", 5.0)], "customer_id string, frustration_score double")
    with pytest.raises(quality.QualityCheckFailed, match="check_score_range"):
        quality.validate_processed(bad)


def test_scored_customers_follow_the_status_rule(spark, small_tables):
    scored = jobs.score_customers_job(spark, small_tables)
    processed = etl.processed_table(spark, small_tables)
    j = scored.join(processed.select("customer_id", "churn_risk_label"), "customer_id")
    agree = j.agg(F.avg((F.col("predicted_risk") == F.col("churn_risk_label")).cast("double"))).first()[0]
    assert agree >= 0.88
    rows = scored.collect()
    for r in rows:
        p, a, s = r["churn_probability"], r["is_anomaly"], r["frustration_score"]
        assert 0.0 <= p <= 1.0
        want = ("At Risk" if (p > 0.7 or s > 70 or a == 1) else
                "Frustrated" if (p > 0.4 or s > 40) else "Healthy")
        assert r["customer_status"] == want


def test_scatter_sample_is_repeatable_subset(spark, small_tables):
    processed = etl.processed_table(spark, small_tables)
    everyone = cohorts.scatter_points(processed)
    half = cohorts.scatter_points(processed, fraction=0.5)
    again = cohorts.scatter_points(processed.repartition(3), fraction=0.5)
    assert sorted(half.collect()) == sorted(again.collect())
    assert half.exceptAll(everyone).count() == 0
    assert 0.3 < half.count() / everyone.count() < 0.7


@pytest.mark.parametrize("name", ["kpis", "segment_analysis", "segment_churn", "support_by_segment",
                                  "status_crosstab", "tenure_analysis", "score_histogram", "box_stats",
                                  "mrr_trend_line", "filter_domains"])
def test_results_do_not_depend_on_partitioning(spark, small_tables, name):
    processed = etl.processed_table(spark, small_tables)
    op = getattr(aggregates, name, None) or getattr(cohorts, name)
    a = sorted(map(tuple, op(processed).collect()), key=str)
    b = sorted(map(tuple, op(processed.repartition(7, "segment")).collect()), key=str)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-9)
            else:
                assert u == v


def test_unique_key_check_compares_text_exactly(spark):
    df = spark.createDataFrame([("CUST_000001",), ("cust_000001",), ("CUST_000001 ",), ("CUST_000001",)],
                               "customer_id string")
    row = quality.check_unique_key(df).first()
    assert (row["row_count"], row["distinct_ids"], row["passed"]) == (4, 3, False)
    ok = quality.check_unique_key(df.distinct()).first()
    assert ok["passed"] is True
