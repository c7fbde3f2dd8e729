"""The de-duplicated history table, written once and shared by the history reports.

History is the largest table; reducing it to one record per customer and day
is a full shuffle.  The first report that needs it writes the reduced table
below the session's checkpoint root, and later reports read that table.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import history
from churnscope.plans.etl import source_key
from churnscope.session import run_folder
from churnscope.sources import tables

_LATEST: dict[tuple[str, str, str], str] = {}
_LOCK = threading.Lock()


def register_latest_history(spark: SparkSession, tables_dir: str, path: str) -> None:
    with _LOCK:
        _LATEST[source_key(spark, tables_dir, "account_history")] = path


def latest_history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per customer and day for ``tables_dir``, built once for each state of the history."""
    key = source_key(spark, tables_dir, "account_history")
    with _LOCK:
        path = _LATEST.get(key)
        if path is None:
            path = f"{run_folder(spark, 'history_latest')}/latest"
            history.history_latest_snapshot(tables.account_history(spark, tables_dir)).write.parquet(path)
            _LATEST[key] = path
    return spark.read.parquet(path)
