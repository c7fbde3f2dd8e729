"""A monthly segment trend kept current while history rows stream in.

A streaming aggregation keeps one state row per (month, segment) -- the key
space is calendar months times segments, so state stays small without a
watermark, and late rows (arriving months after their date) simply update
their own month.  Each micro-batch adds the updated groups, tagged with the
batch id, to an update log.  Offsets and state live in the checkpoint.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnscope.operators.history import DEFAULT_AS_OF, finish_monthly_trend, month_of
from churnscope.schema import AT_RISK
from churnscope.streaming.sources import parquet_stream
from churnscope.streaming.update_log import UpdateLog

HISTORY_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("analysis_date", T.DateType()),
    T.StructField("segment", T.StringType()),
    T.StructField("frustration_score", T.DoubleType()),
    T.StructField("customer_status", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])


UPDATE_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("segment", T.StringType()),
    T.StructField("score_sum", T.DoubleType()), T.StructField("score_count", T.LongType()),
    T.StructField("at_risk_count", T.LongType()), T.StructField("total_customers", T.LongType()),
    T.StructField("batch_id", T.LongType())])


def _log(spark: SparkSession, path: str) -> UpdateLog:
    return UpdateLog(spark, path, UPDATE_SCHEMA, ["month", "segment"], ["batch_id"])


def start_trend_stream(spark: SparkSession, source: str, updates_path: str, checkpoint: str,
                       as_of: date = DEFAULT_AS_OF, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    rows = parquet_stream(spark, source, HISTORY_SCHEMA, max_files_per_trigger)
    s = F.col("frustration_score")
    agg = (rows.where(F.col("analysis_date") >= F.add_months(F.lit(as_of), -12))
               .groupBy(month_of().alias("month"), F.col("segment"))
               .agg(F.sum(F.when(~F.isnan(s), s)).alias("score_sum"),
                    F.count(F.when(~F.isnan(s), s)).alias("score_count"),
                    F.count_if(F.col("customer_status") == AT_RISK).alias("at_risk_count"),
                    F.count(F.lit(1)).alias("total_customers")))

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        _log(spark, updates_path).append(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    writer = (agg.writeStream.outputMode("update").foreachBatch(append_updates)
                 .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_trend(spark: SparkSession, updates_path: str) -> DataFrame:
    """The trend table from the newest update of each (month, segment)."""
    mean = F.try_divide(F.col("score_sum"), F.col("score_count").cast("double"))
    latest = _log(spark, updates_path).current().select(
        "month", "segment", mean.alias("avg_frustration"), "at_risk_count", "total_customers")
    return finish_monthly_trend(latest)
