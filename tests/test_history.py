"""History deduplication, monthly trend and transitions on hand-built rows."""

from datetime import date, datetime

from churnscope.operators import history

SCHEMA = ("customer_id string, analysis_date date, segment string, frustration_score double, "
          "customer_status string, recorded_at timestamp_ntz")


def test_latest_snapshot_tie_breaks(spark):
    t = datetime(2026, 1, 2)
    rows = [
        ("A", date(2026, 1, 1), "SMB", 10.0, "Healthy", datetime(2026, 1, 1)),
        ("A", date(2026, 1, 1), "SMB", 20.0, "Healthy", t),
        ("A", date(2026, 1, 1), "SMB", float("nan"), "At Risk", t),
        ("A", date(2026, 1, 1), "SMB", 20.0, "Healthy", t),
        ("B", date(2026, 1, 1), None, None, None, t),
        ("B", date(2026, 1, 1), "Startup", None, None, t),
    ]
    out = {r["customer_id"]: r for r in history.history_latest_snapshot(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out["A"]["frustration_score"] == 20.0 and out["A"]["customer_status"] == "Healthy"
    assert out["B"]["segment"] == "Startup"


def test_monthly_trend_cutoff_gap_and_lag(spark):
    t = datetime(2026, 1, 1)
    rows = [
        ("A", date(2025, 6, 30), "SMB", 99.0, "At Risk", t),      # before the cut-off
        ("A", date(2025, 7, 1), "SMB", 10.0, "At Risk", t),       # exactly on the cut-off
        ("B", date(2025, 7, 15), "SMB", None, "Healthy", t),
        ("A", date(2025, 9, 3), "SMB", 30.0, "Healthy", t),       # August missing
        ("A", date(2025, 9, 4), None, 50.0, "At Risk", t),
    ]
    out = history.monthly_trend(spark.createDataFrame(rows, SCHEMA), as_of=date(2026, 7, 1)).collect()
    got = {(r["month"], r["segment"]): r for r in out}
    assert set(got) == {(date(2025, 7, 1), "SMB"), (date(2025, 9, 1), "SMB"), (date(2025, 9, 1), None)}
    july = got[(date(2025, 7, 1), "SMB")]
    assert july["avg_frustration"] == 10.0 and july["total_customers"] == 2 and july["at_risk_count"] == 1
    assert july["prev_month_frustration"] is None
    assert got[(date(2025, 9, 1), "SMB")]["prev_month_frustration"] == 10.0
    assert got[(date(2025, 9, 1), None)]["prev_month_frustration"] is None
    assert [r["month"] for r in out] == sorted([r["month"] for r in out], reverse=True)


def test_status_transitions_skip_gaps_and_keep_null(spark):
    t = datetime(2026, 1, 1)
    rows = [
        ("A", date(2025, 1, 5), "SMB", 1.0, "Healthy", t),
        ("A", date(2025, 1, 20), "SMB", 1.0, "Frustrated", t),   # last day of January wins
        ("A", date(2025, 3, 2), "SMB", 1.0, None, t),            # February missing: still a move
        ("B", date(2025, 3, 2), "SMB", 1.0, "Healthy", t),       # first month: no move
    ]
    out = {(r["month"], r["from_status"], r["to_status"]): r["customers"]
           for r in history.status_transitions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {(date(2025, 3, 1), "Frustrated", None): 1}


def test_score_change_ignores_unscored(spark):
    t = datetime(2026, 1, 1)
    rows = [("A", date(2025, 1, 1), "SMB", None, "Healthy", t),
            ("A", date(2025, 2, 1), "SMB", 40.0, "Healthy", t),
            ("A", date(2025, 3, 1), "SMB", 55.0, "Healthy", t),
            ("A", date(2025, 4, 1), "SMB", float("nan"), "Healthy", t)]
    row = history.customer_score_change(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row["first_date"], row["last_date"], row["change"], row["snapshots"]) == \
        (date(2025, 2, 1), date(2025, 3, 1), 15.0, 2)


def test_a_third_of_rows_being_copies_of_one_row(spark):
    from churnscope.operators import quality
    t = datetime(2026, 1, 2)
    hot = [("CUST_000007", date(2026, 1, 1), "SMB", 55.0, "Frustrated", t)] * 1000
    rest = [(f"CUST_{i:06d}", date(2026, 1, 1 + i % 28), "SMB", float(i % 100), "Healthy", t)
            for i in range(10, 2010)]
    df = spark.createDataFrame(hot + rest, SCHEMA)
    latest = history.history_latest_snapshot(df)
    assert latest.count() == 1 + 2000
    rep = quality.history_quality_report(df).first()
    assert (rep["total_rows"], rep["duplicates"], rep["conflicting_keys"]) == (3000, 999, 0)
    kpis = history.monthly_kpis(latest).first()
    assert kpis["snapshots"] == 2001 and kpis["customers"] == 2001
