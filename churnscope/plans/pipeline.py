"""The full batch pipeline: ETL, models, scoring, summaries and result files.

accounts -> processed table -> isolation forest -> random forest (and its
test-set report) -> scored customers with the final status -> KPIs, segment
and chart tables and recommendations on the scored status -> CSV result folders.  If
supervised training fails, scoring continues with the anomaly model alone
(churn probability NULL, counting as 0 in the status rule).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from churnscope.models import classify
from churnscope.models.split import stratified_split
from churnscope.operators import aggregates, reports
from churnscope.plans import etl, modeling
from churnscope.session import run_folder
from churnscope.sources import csv_io

log = logging.getLogger(__name__)


@dataclass
class PipelineResult:
    scored: DataFrame
    kpis: DataFrame
    recommendations: DataFrame
    output_root: str


def fit_with_fallback(fit: Callable[..., modeling.ModelBundle]) -> modeling.ModelBundle:
    """All models; if supervised training fails, the anomaly model alone.

    ``fit(*names)`` fits the named models and returns their bundle.
    """
    bundle = fit("iforest")
    try:
        return fit("forest", "logistic")
    except Exception:   # supervised training is optional
        log.exception("supervised training failed; continuing with the anomaly model only")
        return replace(bundle, forest=None, logistic=None)


def run_full_pipeline(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                      positive_class: str = "High Risk") -> PipelineResult:
    """Run every stage; the session's processed table and fitted models are reused when present."""
    root = output_root or run_folder(spark, "pipeline")
    processed = etl.processed_table(spark, tables_dir)
    bundle = fit_with_fallback(lambda *names: modeling.fitted_models(spark, tables_dir, processed, names)[1])
    scored = bundle.with_scores(processed, positive_class=positive_class)
    scored.write.mode("errorifexists").parquet(f"{root}/scored")
    scored = spark.read.parquet(f"{root}/scored")
    recs = reports.recommendations(scored)
    results = {
        "processed": processed, "scored": scored, "recommendations": recs,
        "segment_analysis": aggregates.segment_analysis(scored),
        "status_crosstab": aggregates.status_crosstab(scored),
        "tenure_analysis": aggregates.tenure_analysis(scored),
        "score_histogram": aggregates.score_histogram(scored),
        "box_stats": aggregates.box_stats(scored),
    }
    if bundle.forest is not None:
        results["feature_importance"] = classify.feature_importance(spark, bundle.forest)
        test = stratified_split(scored).where("is_test")     # the split that training used
        results["test_report"] = classify.classification_report(test, bundle.labels)
    for name, table in results.items():
        csv_io.write_csv(table, f"{root}/csv/{name}")
    return PipelineResult(scored, aggregates.kpis(scored), recs, root)
