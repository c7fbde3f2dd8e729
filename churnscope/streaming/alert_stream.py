"""At Risk alerts kept current while account history streams in.

Records arrive late, twice or corrected, so a new one may open, split, join
or withdraw alerts already reported.  Each micro-batch therefore keeps the
winning record of every customer and day, and works out the alerts of the
customers it touches anew from all their days.  The winner is a maximum, so
neither the order of batches nor a repeated batch changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnscope.operators.history import history_latest_snapshot
from churnscope.operators.risk_history import at_risk_alerts
from churnscope.streaming.sources import parquet_stream
from churnscope.streaming.trend_stream import HISTORY_SCHEMA
from churnscope.streaming.update_log import UpdateLog

ALERT_COLUMNS = ["started_on", "last_seen_on", "previous_status", "closed_on", "peak_score", "snapshots"]
ALERT_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("batch_id", T.LongType()),
    T.StructField("alerts", T.ArrayType(T.StructType([
        T.StructField("started_on", T.DateType()), T.StructField("last_seen_on", T.DateType()),
        T.StructField("previous_status", T.StringType()), T.StructField("closed_on", T.DateType()),
        T.StructField("peak_score", T.DoubleType()), T.StructField("snapshots", T.LongType())])))])


def _days(spark: SparkSession, root: str, compact_every: int) -> UpdateLog:
    # Ties on arrival go to the larger score, status and segment, as in the de-duplicated history.
    return UpdateLog(spark, f"{root}/days", HISTORY_SCHEMA, ["customer_id", "analysis_date"],
                     ["recorded_at", "frustration_score", "customer_status", "segment"], compact_every)


def _alerts(spark: SparkSession, root: str, compact_every: int = 20) -> UpdateLog:
    return UpdateLog(spark, f"{root}/alerts", ALERT_SCHEMA, ["customer_id"], ["batch_id"], compact_every)


def start_alert_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       compact_every: int = 20) -> StreamingQuery:
    """Start the query; its tables lie below ``root`` and its progress in ``checkpoint``."""
    def revise(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        days = _days(session, root, compact_every)
        days.append(history_latest_snapshot(batch), batch_id)
        touched = session.read.schema(HISTORY_SCHEMA).parquet(f"{root}/days/batches/{batch_id}").select("customer_id").distinct()
        found = at_risk_alerts(days.current(only=touched)).groupBy("customer_id").agg(
            F.collect_list(F.struct(*ALERT_COLUMNS)).alias("alerts"))
        none = F.array().cast(ALERT_SCHEMA["alerts"].dataType)
        revised = touched.join(found, "customer_id", "left").select(      # an empty list withdraws earlier alerts
            "customer_id", F.lit(batch_id).cast("long").alias("batch_id"), F.coalesce("alerts", none).alias("alerts"))
        _alerts(session, root, compact_every).append(revised, batch_id)

    writer = (parquet_stream(spark, source, HISTORY_SCHEMA, max_files_per_trigger).writeStream
              .foreachBatch(revise).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alert table as of the last batch."""
    return _alerts(spark, root).current().select("customer_id", F.inline("alerts"))
