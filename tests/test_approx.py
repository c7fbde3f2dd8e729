"""Approximate operators stay within their stated error bounds."""

import numpy as np
from pyspark.sql import functions as F

from churnscope.operators import aggregates, history
from churnscope.plans import etl, jobs
from churnscope.sources import tables


def test_history_customers_within_five_percent(spark, data_root):
    hist = tables.account_history(spark, f"{data_root}/sf0.01")
    approx = {r["month"]: r for r in history.approx_history_customers(hist).collect()}
    exact = {r[0]: (r[1], r[2]) for r in hist.groupBy(history.month_of().alias("m"))
             .agg(F.count_distinct("customer_id"), F.count("*")).collect()}
    errors = []
    for m, (n, rows) in exact.items():
        assert approx[m]["rows"] == rows
        errors.append(abs(approx[m]["approx_customers"] - n) / n)
    assert max(errors) <= 0.10 and np.mean(np.array(errors) <= 0.05) >= 0.95


def test_approx_high_value_threshold_rank(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    approx = jobs.approx_high_value_flag_job(spark, tables_dir)
    exact = jobs.high_value_flag_job(spark, tables_dir)
    mrr = np.sort(np.array([r[0] for r in approx.where(F.col("mrr").isNotNull()).select("mrr").collect()]))
    threshold = approx.first()["threshold"]
    n = len(mrr)
    rank = np.searchsorted(mrr, threshold)
    assert abs(rank - 0.8 * (n - 1)) <= 0.001 * n + 1
    share = lambda df: df.agg(F.avg("high_value_customer")).first()[0]
    assert abs(share(approx) - share(exact)) <= 0.001 + 1.0 / n


def test_approx_box_stats_rank_error(spark, small_tables):
    processed = etl.processed_table(spark, small_tables)
    approx = {(r["measure"], r["group_value"]): r for r in aggregates.approx_box_stats(processed).collect()}
    exact = {(r["measure"], r["group_value"]): r for r in aggregates.box_stats(processed).collect()}
    assert approx.keys() == exact.keys()
    for key, e in exact.items():
        a = approx[key]
        assert a["row_count"] == e["row_count"]
        measure, group = key
        group_col = "customer_status" if measure == "frustration_score" else "segment"
        vals = np.sort(np.array([r[0] for r in processed.where(F.col(group_col) == group)
                                 .select(F.col(measure).cast("double")).collect()]))
        for q, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            lo, hi = np.searchsorted(vals, a[q], "left"), np.searchsorted(vals, a[q], "right")
            target = p * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1
