"""Continuous ingestion of CRM export files into typed rows and a quarantine.

One streaming query parses each arriving line once and appends it, with its
verdict (the first column that failed, or NULL), to a Parquet file sink.
The file sink commits every micro-batch atomically in its
``_spark_metadata`` log against the query's checkpoint, so a restart
resumes from the saved offsets and neither loses nor repeats a line; batch
readers of the sink see committed files only.  Typed rows and the
quarantine are the two sides of the verdict, read back with a filter that
Parquet pushes down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnscope.sources import feed
from churnscope.streaming.sources import parquet_stream

FEED_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("loaded_at", T.TimestampNTZType()),
     T.StructField("source_file", T.StringType()), T.StructField("customer_id", T.StringType()),
     T.StructField("segment", T.StringType()), T.StructField("region", T.StringType())]
    + [T.StructField(n, T.StringType()) for n, _ in feed.NUMERIC_FIELDS])


def start_feed_stream(spark: SparkSession, source: str, output_root: str, checkpoint_root: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start the ingestion query; returns its handle."""
    parsed = feed.parse_feed(parquet_stream(spark, source, FEED_SCHEMA, max_files_per_trigger))
    writer = (parsed.writeStream.format("parquet").outputMode("append")
                    .option("path", f"{output_root}/lines")
                    .option("checkpointLocation", f"{checkpoint_root}/lines"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(spark: SparkSession, source: str, output_root: str, checkpoint_root: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Process everything available now (resuming from saved progress) and stop."""
    start_feed_stream(spark, source, output_root, checkpoint_root, max_files_per_trigger).awaitTermination()


def read_typed(spark: SparkSession, output_root: str) -> DataFrame:
    lines = spark.read.parquet(f"{output_root}/lines")
    return lines.where(F.col("failed_column").isNull()).select(*feed.TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, output_root: str) -> DataFrame:
    lines = spark.read.parquet(f"{output_root}/lines")
    return lines.where(F.col("failed_column").isNotNull()).select(*feed.QUARANTINE_COLUMNS)
