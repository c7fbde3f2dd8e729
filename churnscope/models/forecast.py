"""Forecast of who will be recorded At Risk in a month, from history known before it.

The same question is put to the months before, whose answers are known by
now: what was recorded about a customer before the month, and did the month end At
Risk?  A logistic regression learns from those months; with its log-loss
the mean forecast follows the share that turned out At Risk.  A record is known at
a month if it is dated and arrived before it, so late records and
corrections never leak into the past.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.models.classify import assemble, repeatable_parts
from churnscope.operators.history import history_latest_snapshot
from churnscope.schema import AT_RISK, FRUSTRATED

SIGNALS = ["last_at_risk", "last_frustrated", "last_score", "mean_score", "at_risk_share", "score_change", "months_silent"]


def month_start(target: Column, months_before: int) -> Column:
    return F.add_months(target, -months_before)


def signals(history: DataFrame, months: Column) -> DataFrame:
    """What was known about each customer at each of the given month starts.

    Every record counts for the months after its date and arrival; partial
    sums keep accounts with very many records small.
    """
    score = F.when(~F.isnan("frustration_score"), F.least(F.greatest("frustration_score", F.lit(0.0)), F.lit(100.0)))
    status = F.col("customer_status")
    known = history.select(
        "customer_id", "analysis_date", "recorded_at", score.alias("score"), status.alias("status"), F.explode(F.filter(
            months, lambda m: (m > F.col("analysis_date")) & (m.cast("timestamp_ntz") > F.col("recorded_at")))).alias("month"))
    latest = F.struct("analysis_date", "recorded_at", "score", "status")
    seen = known.groupBy("customer_id", "month").agg(
        F.max(latest).alias("last"), F.avg("score").alias("mean_score"),
        F.avg((F.col("status") == AT_RISK).cast("double")).alias("at_risk_share"))
    is_last = lambda s: F.coalesce((F.col("last.status") == s).cast("double"), F.lit(0.0))
    mean = F.coalesce("mean_score", F.lit(50.0))
    last = F.coalesce("last.score", mean)
    columns = dict(zip(SIGNALS, [
        is_last(AT_RISK), is_last(FRUSTRATED), last / 100, mean / 100, F.coalesce("at_risk_share", F.lit(0.0)), (last - mean) / 100,
        F.least(F.months_between("month", "last.analysis_date"), F.lit(24.0)) / 12]))
    # Rounding takes out the last digits, which depend on the order in which parts were added up.
    return seen.select("customer_id", "month", *[F.round(c, 6).alias(n) for n, c in columns.items()])


def outcomes(latest: DataFrame) -> DataFrame:
    """Whether each customer's last record of a month stands At Risk; NULL if its status is."""
    last = F.max(F.struct("analysis_date", "customer_status")).alias("last")
    return latest.groupBy("customer_id", F.trunc("analysis_date", "month").alias("month")).agg(last).select(
        "customer_id", "month", (F.col("last.customer_status") == AT_RISK).alias("was_at_risk"))


def at_risk_forecast(history: DataFrame, target_month: date, training_months: int = 6) -> DataFrame:
    """Probability that each known customer is recorded At Risk in ``target_month``, and whether they were.

    With no outcome to learn from, the customer's own share of At Risk records stands in.
    """
    target = F.lit(target_month)
    known = history.where((F.col("analysis_date") < target) & (F.col("recorded_at") < target.cast("timestamp_ntz")))
    months = F.array(*[month_start(target, k) for k in range(training_months + 1)])
    seen = signals(known, months)
    answered = outcomes(history_latest_snapshot(known)).where("was_at_risk IS NOT NULL")
    train = assemble(seen.where(F.col("month") < target).join(answered, ["customer_id", "month"]), SIGNALS).select(
        "customer_id", "month", "features", F.col("was_at_risk").cast("double").alias("label"))
    now = seen.where(F.col("month") == target)
    data = repeatable_parts(train, ["customer_id", "month"]).select("features", "label").persist()
    try:
        if data.isEmpty():
            forecast = now.withColumn("at_risk_probability", F.col("at_risk_share"))
        else:
            model = LogisticRegression(family="binomial", regParam=1e-4, maxIter=200, tol=1e-9).fit(data)
            forecast = model.transform(assemble(now, SIGNALS)).withColumn(
                "at_risk_probability", F.round(vector_to_array("probability")[1], 9))
    finally:
        data.unpersist()
    came = outcomes(history_latest_snapshot(history.where(F.trunc("analysis_date", "month") == target))).drop("month")
    return forecast.select("customer_id", "at_risk_probability").join(came, "customer_id", "left")
