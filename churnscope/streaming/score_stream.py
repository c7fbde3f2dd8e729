"""Scoring CRM lines as they arrive, with models that were fitted and saved before.

The stream loads the saved bundle once and never refits it: medians, scaling
and the anomaly threshold are those of the training customers, so equal
lines get equal results in every batch.  Scored lines go to a file sink that
writes each line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnscope.operators import enrich
from churnscope.plans.modeling import ModelBundle
from churnscope.sources import feed
from churnscope.streaming.feed_stream import FEED_SCHEMA
from churnscope.streaming.sources import parquet_stream

SCORED_COLUMNS = ["line_id", "customer_id", "frustration_score", "is_anomaly", "churn_probability", "predicted_risk",
                  "customer_status"]


def score_lines(lines: DataFrame, models: ModelBundle) -> DataFrame:
    """Scores and status of each parsed line from the line's own values."""
    signals = enrich.with_derived_features(enrich.with_frustration_score(lines))
    return models.with_scores(signals).select(*SCORED_COLUMNS)


def start_score_stream(spark: SparkSession, source: str, models_path: str, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the query with the models saved at ``models_path``."""
    lines = feed.typed_rows(feed.parse_feed(parquet_stream(spark, source, FEED_SCHEMA, max_files_per_trigger)))
    writer = (score_lines(lines, ModelBundle.load(spark, models_path)).writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
