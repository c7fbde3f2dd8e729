"""What the CRM exchange leaves behind: score updates to send back and snapshots of past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import rules
from churnscope.schema import AT_RISK, HISTORY_COLUMNS


def _scored(accounts: DataFrame) -> DataFrame:
    score = rules.frustration_score()
    return accounts.select("customer_id", score.alias("score"), rules.initial_status(score).alias("status"), "updated_at")


def crm_score_updates(before: DataFrame, after: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Differences between the At Risk scores the CRM shows and those after a refresh.

    Both tables are account snapshots with one row per customer.
    """
    listed = F.col("status") == AT_RISK
    old = _scored(before).select("customer_id", F.when(listed, F.col("score")).alias("previous_score"))
    new = _scored(after).select("customer_id", F.when(listed, F.col("score")).alias("frustration_score"),
                                F.col("status").alias("customer_status"), "updated_at")
    was, now = F.col("previous_score"), F.col("frustration_score")
    action = (F.when(was.isNull() & now.isNotNull(), "add").when(was.isNotNull() & now.isNull(), "remove")
              .when(F.abs(was - now) > tolerance, "change"))
    return new.join(old, "customer_id", "left").withColumn("action", action).where("action IS NOT NULL").select(
        "customer_id", "action", "previous_score", "frustration_score", "customer_status", "updated_at")


def missing_snapshots(lines: DataFrame, accounts: DataFrame, history: DataFrame) -> DataFrame:
    """Dated risk snapshots from past CRM lines for days on which a customer has no history.

    A day's last line counts.  A line without a segment takes that of the
    customer's latest earlier line that has one, else the stored account's.
    """
    day = F.to_date("loaded_at")
    arrival = F.struct("loaded_at", "line_id")
    score = rules.frustration_score()
    # Each day's last line and last named segment are found before rows of one customer meet.
    daily = lines.select("customer_id", day.alias("analysis_date"), arrival.alias("at"), "segment", score.alias("score")).groupBy(
        "customer_id", "analysis_date").agg(
        F.max(F.struct("at", "score", "segment")).alias("last"),
        F.max(F.when(F.col("segment").isNotNull(), F.struct("at", "segment"))).alias("named"))
    upto = Window.partitionBy("customer_id").orderBy("analysis_date")
    daily = daily.withColumn("segment", F.coalesce("last.segment", F.last("named", ignorenulls=True).over(upto)["segment"]))
    stored = accounts.select("customer_id", F.col("segment").alias("stored_segment"))
    recorded = history.select("customer_id", "analysis_date").distinct()
    new = daily.join(recorded, ["customer_id", "analysis_date"], "left_anti").join(stored, "customer_id", "left")
    return new.select("customer_id", "analysis_date", F.coalesce("segment", "stored_segment").alias("segment"),
                      F.col("last.score").alias("frustration_score"), rules.initial_status("last.score").alias("customer_status"),
                      F.col("last.at.loaded_at").alias("recorded_at")).select(*HISTORY_COLUMNS)
