"""Summary and customer reports against results worked out by hand."""

import pytest

from churnscope.operators import aggregates

# customer, segment, status, score, mrr, tenure, tickets, resolution hours, idle days, adoption, late payments
CUSTOMERS = [
    ("A1", "SMB", "At Risk", 80.0, 600.0, 6, 5, 10.0, 20, 20.0, 1),
    ("A2", "SMB", "Healthy", 20.0, 200.0, 12, 1, 20.0, 3, 80.0, 0),
    ("A3", "SMB", "Frustrated", 50.0, 400.0, 30, 3, 30.0, 10, 50.0, 0),
    ("B1", "Startup", "At Risk", 90.0, 100.0, 60, 4, 40.0, 40, 10.0, 2),
    ("B2", "Startup", "At Risk", 75.0, 900.0, 6, 0, 50.0, 15, 75.0, 0),
    ("N1", None, "Healthy", 15.0, 50.0, 0, 2, 30.0, 1, 60.0, 0),
]
SCHEMA = ("customer_id string, segment string, customer_status string, frustration_score double, mrr double, "
          "tenure_months int, support_tickets_3m int, avg_resolution_time_hours double, "
          "days_since_last_login int, feature_adoption_score double, late_payments_6m int")


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame(CUSTOMERS, SCHEMA)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_kpis(customers):
    assert aggregates.kpis(customers).first().asDict() == pytest.approx({
        "total_customers": 6, "avg_frustration_score": 55.0, "customers_at_risk": 3, "frustrated_customers": 1,
        "healthy_customers": 2, "avg_mrr": 375.0, "total_mrr": 2250.0, "at_risk_mrr": 1600.0, "avg_tenure": 19.0,
        "avg_support_tickets": 2.5, "avg_resolution_time": 30.0, "at_risk_percentage": 50.0,
        "frustrated_percentage": 100 / 6, "healthy_percentage": 100 / 3, "at_risk_mrr_percentage": 640 / 9})


def test_segment_reports(customers):
    assert sorted(_rows(aggregates.segment_analysis(customers))) == [
        ("SMB", 50.0, 30.0, 3, 1, 400.0, 1200.0, 16.0, 3.0, 33.3),
        ("Startup", 82.5, 10.61, 2, 2, 500.0, 1000.0, 33.0, 2.0, 100.0)]
    assert _rows(aggregates.segment_churn(customers)) == [
        ("Startup", 2, 2, 100.0, 82.5, 500.0, 1000.0), ("SMB", 3, 1, 33.33, 50.0, 400.0, 600.0),
        (None, 1, 0, 0.0, 15.0, 50.0, 0.0)]
    assert _rows(aggregates.support_by_segment(customers)) == [
        ("SMB", 3.0, 20.0, 80.0, 20.0, 1), ("Startup", 2.0, 45.0, 90.0, 75.0, 1), (None, 2.0, 30.0, None, None, 0)]


def test_status_tables(customers):
    assert sorted(_rows(aggregates.status_crosstab(customers))) == [("SMB", 1, 1, 1), ("Startup", 0, 0, 2)]
    smb, startup = sorted(_rows(aggregates.status_crosstab_pct(customers)))
    assert smb[1:] == pytest.approx((100 / 3, 100 / 3, 100 / 3)) and startup == ("Startup", 0.0, 0.0, 100.0)


def test_tenure_bands_leave_out_new_customers(customers):
    assert _rows(aggregates.tenure_analysis(customers)) == [
        ("0-6m", 1, 77.5, 2, 100.0), ("6-12m", 2, 20.0, 1, 0.0), ("1-2y", 3, None, 0, None),
        ("2-4y", 4, 50.0, 1, 0.0), ("4y+", 5, 90.0, 1, 100.0)]
