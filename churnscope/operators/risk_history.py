"""How customers move into and out of At Risk over their recorded history.

All functions read the de-duplicated history (one record per customer and
day).  Windows run within one customer, whose rows are bounded by the days
recorded, or over tables already reduced to days and segments.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import rules
from churnscope.operators.history import month_of
from churnscope.schema import AT_RISK, FRUSTRATED


def _with_status(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("customer_status").isNotNull())


def at_risk_alerts(latest: DataFrame) -> DataFrame:
    """One row per alert: a run of consecutive records in which a customer stands At Risk.

    An alert closes on the date of the first record after the run; gaps
    between dates do not break a run.
    """
    own = Window.partitionBy("customer_id").orderBy("analysis_date")
    at_risk = F.col("customer_status") == AT_RISK
    rows = _with_status(latest).select(
        "customer_id", "analysis_date", "frustration_score", at_risk.alias("at_risk"),
        F.lag("customer_status").over(own).alias("before"), F.lead("analysis_date").over(own).alias("next"),
        F.count_if(~at_risk).over(own).alias("run"))
    return rows.where("at_risk").groupBy("customer_id", "run").agg(
        F.min("analysis_date").alias("started_on"), F.max("analysis_date").alias("last_seen_on"),
        F.min_by("before", "analysis_date").alias("previous_status"),
        F.max_by("next", "analysis_date").alias("closed_on"),
        F.max("frustration_score").alias("peak_score"), F.count(F.lit(1)).alias("snapshots")).drop("run")


def at_risk_share_daily(latest: DataFrame, threshold: float = 20.0) -> DataFrame:
    """The share of known customers that stands At Risk on each recorded day, per segment and overall.

    A record holds until the customer's next one.  Every record adds its
    customer to its segment and takes them out of the segment before, so a running sum of
    daily changes gives the standing numbers.
    """
    own = Window.partitionBy("customer_id").orderBy("analysis_date")
    standing_as = F.struct("segment", (F.col("customer_status") == AT_RISK).cast("long").alias("risk"))
    rows = _with_status(latest).select("analysis_date", standing_as.alias("now"), F.lag(standing_as).over(own).alias("was"))
    moves = F.array(F.struct(F.col("now.segment").alias("segment"), F.lit(1).alias("n"), F.col("now.risk").alias("risk")),
                    F.when(F.col("was").isNotNull(), F.struct(
                        F.col("was.segment").alias("segment"), F.lit(-1).alias("n"), (-F.col("was.risk")).alias("risk"))))
    changes = (rows.select("analysis_date", F.explode(moves).alias("m")).where("m IS NOT NULL")
               .groupBy("analysis_date", "m.segment").agg(F.sum("m.n").alias("n"), F.sum("m.risk").alias("risk")))
    # Days are bounded by the calendar, so they travel as one list.
    days = _with_status(latest).agg(F.collect_set("analysis_date").alias("d")).scalar()
    grid = changes.select("segment").distinct().select("segment", F.explode(days).alias("analysis_date"), F.lit(0).alias("n"),
                                                       F.lit(0).alias("risk"))
    daily = changes.select("segment", "analysis_date", "n", "risk").unionByName(grid).groupBy("segment", "analysis_date").agg(
        F.sum("n").alias("n"), F.sum("risk").alias("risk"))
    upto = Window.partitionBy("segment").orderBy("analysis_date")
    standing = daily.select("analysis_date", "segment", F.sum("n").over(upto).alias("n"), F.sum("risk").over(upto).alias("risk"))
    total = standing.groupBy("analysis_date").agg(F.sum("n").alias("n"), F.sum("risk").alias("risk")).select(
        "analysis_date", F.lit(None).cast("string").alias("segment"), F.lit(True).alias("is_total"), "n", "risk")
    share = F.col("risk") / F.col("n") * 100.0
    return standing.where("n > 0").withColumn("is_total", F.lit(False)).unionByName(total).select(
        "analysis_date", "segment", "is_total", F.col("n").alias("customers"), F.col("risk").alias("at_risk_customers"),
        share.alias("at_risk_percentage"), (share > threshold).alias("alert"))


def time_to_at_risk(latest: DataFrame) -> DataFrame:
    """Per segment, the share of customers still clear of At Risk after so many days (Kaplan-Meier).

    Customers who never turned count for as long as they were followed;
    those whose first record is At Risk are left out.
    """
    day = F.col("analysis_date")
    customers = _with_status(latest).groupBy("customer_id").agg(
        F.min(F.struct("analysis_date", "customer_status", "segment")).alias("first"), F.max(day).alias("last"),
        F.min(F.when(F.col("customer_status") == AT_RISK, day)).alias("turned_on")).where(
        F.col("first.customer_status") != AT_RISK)
    days = F.date_diff(F.coalesce("turned_on", "last"), "first.analysis_date")
    ends = customers.groupBy(F.col("first.segment").alias("segment"), days.alias("days")).agg(
        F.count(F.lit(1)).alias("ended"), F.count("turned_on").alias("turned"))
    per = Window.partitionBy("segment")
    ends = ends.withColumn("followed", F.sum("ended").over(per.orderBy(F.desc("days"))))
    clear = F.product(1 - F.col("turned") / F.col("followed")).over(per.orderBy("days"))
    return ends.withColumn("share_clear", clear).where("turned > 0").select("segment", "days", "followed", "turned", "share_clear")


def intervention_effect(latest: DataFrame, contacted: Column, start: date = date(2026, 1, 1), days: int = 90) -> DataFrame:
    """Change of mean frustration of contacted customers against a control group, per segment and overall.

    ``contacted`` is true for contacted customers, false for controls and
    NULL for others, who are left out.  Each customer's mean score over
    ``days`` from ``start`` is compared with that over as many days before.
    """
    scores = latest.where(F.col("frustration_score").isNotNull())
    day, first = F.col("analysis_date"), F.lit(start)
    mean_between = lambda a, b: F.avg(F.when((day >= F.date_add(first, a)) & (day < F.date_add(first, b)), F.col("frustration_score")))
    customers = scores.withColumn("contacted", contacted).where("contacted IS NOT NULL").groupBy("customer_id", "contacted").agg(
        (mean_between(0, days) - mean_between(-days, 0)).alias("change"),
        F.max(F.when(day < first, F.struct("analysis_date", "segment"))).alias("last")).where("change IS NOT NULL")
    of = lambda agg, who: agg(F.when(F.col("contacted") == who, F.col("change")))
    sides = [f(who).alias(f"{name}_{int(who)}") for who in (True, False) for name, f in (
        ("n", lambda w: of(F.count, w)), ("mean", lambda w: of(F.avg, w)), ("var", lambda w: of(F.var_samp, w)))]
    grouped = customers.select(F.col("last.segment").alias("segment"), "contacted", "change").rollup("segment").agg(
        F.grouping("segment").alias("all"), *sides)
    effect = F.col("mean_1") - F.col("mean_0")
    margin = F.when((F.col("n_1") > 1) & (F.col("n_0") > 1), 1.96 * F.sqrt(
        F.col("var_1") / F.col("n_1") + F.col("var_0") / F.col("n_0")))
    return grouped.select("segment", (F.col("all") == 1).alias("is_total"), F.col("n_1").alias("contacted"),
                          F.col("n_0").alias("controls"), F.col("mean_1").alias("contacted_change"),
                          F.col("mean_0").alias("control_change"), effect.alias("effect"),
                          (effect - margin).alias("effect_low"), (effect + margin).alias("effect_high"))


def last_of_each_month(latest: DataFrame, *columns: str) -> DataFrame:
    """The given columns of each customer's last record in every month."""
    last = F.max(F.struct("analysis_date", *columns)).alias("r")
    return latest.groupBy("customer_id", month_of().alias("month")).agg(last).select(
        "customer_id", "month", *[F.col(f"r.{c}").alias(c) for c in columns])


def candidates_with_change(processed: DataFrame, latest: DataFrame, months: int = 3, min_mrr: float = 100.0) -> DataFrame:
    """Every intervention candidate with the change of frustration over the last ``months`` recorded months."""
    monthly = last_of_each_month(latest.where(F.col("frustration_score").isNotNull()), "frustration_score")
    recent = monthly.groupBy("customer_id").agg(F.slice(F.sort_array(F.collect_list(
        F.struct("month", "frustration_score")), asc=False), 1, months).alias("used"))
    candidates = processed.where(F.col("customer_status").isin(AT_RISK, FRUSTRATED) & (F.col("mrr") > min_mrr)).select(
        "customer_id", "segment", "mrr", "frustration_score", rules.intervention_priority().alias("intervention_priority"))
    n = F.when(F.col("used").isNull(), 0).otherwise(F.size("used"))
    newest, oldest = F.get("used", F.lit(0)), F.get("used", n - 1)
    change = F.when(n > 1, newest["frustration_score"] - oldest["frustration_score"])
    return candidates.join(recent, "customer_id", "left").select(
        *candidates.columns, n.cast("int").alias("months_used"), oldest["month"].alias("first_month"),
        newest["month"].alias("last_month"), change.alias("frustration_change"))


def by_change() -> list[Column]:
    """Candidates who got worse most come first."""
    return [F.desc_nulls_last("frustration_change"), F.desc_nulls_last("intervention_priority"), F.asc("customer_id")]


def monthly_profiles(latest: DataFrame) -> DataFrame:
    """Per customer, one list entry for each recorded month, oldest first."""
    entry = F.struct("month", "segment", "frustration_score", "customer_status")
    monthly = last_of_each_month(latest, "segment", "frustration_score", "customer_status")
    return monthly.groupBy("customer_id").agg(F.sort_array(F.collect_list(entry)).alias("history"))
