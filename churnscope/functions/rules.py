"""Scoring and labelling rules as native Spark column expressions.

Every rule here is a ``Column`` so it runs inside whole-stage codegen.
Thresholds are parameters with the business defaults.  Comparisons with
NULL are false, as analysts expect; the frustration and priority scores are
NULL when one of their inputs is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnscope.schema import (AT_RISK, FRUSTRATED, HEALTHY, HIGH_RISK,
                               LOW_RISK, MEDIUM_RISK, TENURE_BANDS)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(x: Column, lo: float, hi: float) -> Column:
    """min(max(x, lo), hi), NULL stays NULL (Spark's least/greatest skip NULL)."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(float(lo))), F.lit(float(hi))))


def frustration_score(tickets="support_tickets_3m", resolution="avg_resolution_time_hours",
                      idle="days_since_last_login", adoption="feature_adoption_score",
                      late="late_payments_6m") -> Column:
    """0-100 frustration score from support load, idle days, adoption and late payments.

    Five capped parts, added in order: tickets x10 (max 40), resolution hours
    /24 x15 (max 20), idle days /30 x20 (max 20), missing adoption /5 (max 10)
    and late payments x5 (max 10); the total is clipped to 0-100.
    """
    t, r, i, a, lp = (_col(c).cast("double") for c in (tickets, resolution, idle, adoption, late))
    total = (clip(t * 10.0, 0, 40)
             + clip(r / 24.0 * 15.0, 0, 20)
             + clip(i / 30.0 * 20.0, 0, 20)
             + clip((100.0 - a) / 5.0, 0, 10)
             + clip(lp * 5.0, 0, 10))
    return clip(total, 0, 100)


def churn_risk_label(score="frustration_score", tenure="tenure_months") -> Column:
    """High / Medium / Low Risk from the score, with a stricter bar for new accounts."""
    s, t = _col(score), _col(tenure)
    return (F.when((s > 70) | ((s > 50) & (t < 6)), HIGH_RISK)
            .when((s > 40) | ((s > 30) & (t < 12)), MEDIUM_RISK)
            .otherwise(LOW_RISK))


def initial_status(score="frustration_score", at_risk_above: float = 70,
                   frustrated_above: float = 40) -> Column:
    """Healthy / Frustrated / At Risk from the frustration score alone."""
    s = _col(score)
    return (F.when(s > at_risk_above, AT_RISK)
            .when(s > frustrated_above, FRUSTRATED)
            .otherwise(HEALTHY))


def final_status(probability="churn_probability", anomaly="is_anomaly",
                 score="frustration_score") -> Column:
    """Status from the churn model, the anomaly flag and the score.

    A model column given as ``None`` counts as 0.
    """
    p = F.lit(0.0) if probability is None else _col(probability)
    a = F.lit(0) if anomaly is None else _col(anomaly)
    s = _col(score)
    return (F.when((p > 0.7) | (s > 70) | (a == 1), AT_RISK)
            .when((p > 0.4) | (s > 40), FRUSTRATED)
            .otherwise(HEALTHY))


def mrr_per_tenure(mrr="mrr", tenure="tenure_months") -> Column:
    return F.try_divide(_col(mrr).cast("double"), _col(tenure).cast("double") + 1.0)


def tickets_per_month(tickets="support_tickets_3m") -> Column:
    return _col(tickets).cast("double") / 3.0


def engagement_ratio(logins="login_frequency_weekly", email="email_engagement_rate") -> Column:
    return _col(logins) * _col(email)


def priority_score(mrr="mrr", score="frustration_score", tenure="tenure_months") -> Column:
    """Urgency of an intervention: revenue (max 40) + 0.3 x score + tenure (max 20), max 100."""
    m, s, t = _col(mrr).cast("double"), _col(score), _col(tenure).cast("double")
    raw = (F.least(m / 1000.0 * 20.0, F.lit(40.0)) + s * 0.3
           + F.least(t * 0.5, F.lit(20.0)))
    return F.when(m.isNotNull() & s.isNotNull() & t.isNotNull(), F.least(raw, F.lit(100.0)))


def intervention_priority(mrr="mrr", score="frustration_score", tenure="tenure_months") -> Column:
    """Report ranking: min(mrr/100, 50) + 0.3 x score + min(tenure x 0.5, 20)."""
    m, s, t = _col(mrr).cast("double"), _col(score), _col(tenure).cast("double")
    return F.least(m / 100.0, F.lit(50.0)) + s * 0.3 + F.least(t * 0.5, F.lit(20.0))


def tenure_bucket(tenure="tenure_months") -> Column:
    """Right-closed tenure band; tenure of 0 or below (or NULL) has none."""
    t = _col(tenure)
    expr = F.when(t <= 0, F.lit(None).cast("string"))
    for label, upper in TENURE_BANDS:
        expr = expr.when(t <= upper, label) if upper is not None else expr.when(t > 0, label)
    return expr


def tenure_bucket_order(bucket="tenure_bucket") -> Column:
    b = _col(bucket)
    expr = None
    for i, (label, _) in enumerate(TENURE_BANDS, start=1):
        expr = F.when(b == label, i) if expr is None else expr.when(b == label, i)
    return expr


def churn_risk_tier(score="frustration_score", idle="days_since_last_login") -> Column:
    """Report tier: High, Medium or Low from the score and idle days."""
    s, i = _col(score), _col(idle)
    return (F.when((s > 70) | (i > 30), "High")
            .when((s > 40) | (i > 14), "Medium")
            .otherwise("Low"))


def health_grade(score="frustration_score") -> Column:
    s = _col(score)
    return (F.when(s < 30, "Excellent").when(s < 50, "Good")
            .when(s < 70, "Fair").otherwise("Poor"))


def health_grade_order(grade="health_grade") -> Column:
    """Worst grade first: Poor 1, Fair 2, Good 3, Excellent 4."""
    g = _col(grade)
    return (F.when(g == "Poor", 1).when(g == "Fair", 2)
            .when(g == "Good", 3).when(g == "Excellent", 4))


def engagement_level(idle="days_since_last_login", adoption="feature_adoption_score") -> Column:
    i, a = _col(idle), _col(adoption)
    return (F.when((i <= 7) & (a > 70), "Highly Engaged")
            .when((i <= 14) & (a > 40), "Engaged")
            .when(i <= 30, "Moderately Engaged")
            .otherwise("Disengaged"))


def value_tier(mrr="mrr") -> Column:
    m = _col(mrr)
    return (F.when(m >= 1000, "Enterprise").when(m >= 200, "Growth")
            .when(m >= 50, "Standard").otherwise("Basic"))


def id_order() -> list[Column]:
    """Natural order of account ids: shorter ids first, then text."""
    return [F.length("customer_id").asc(), F.col("customer_id").asc()]
