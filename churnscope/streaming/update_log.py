"""A table that a stream keeps current: small updates per batch, compacted now and then.

Each micro-batch adds its newest rows per key in a folder of its own.  The
current table is, per key, the row with the greatest order columns.  Reading
passes the last compacted table and the few batches after it.  Writing a
batch again after a failure adds equal rows, which changes nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.sources.snapshot import complete_folders


@dataclass
class UpdateLog:
    spark: SparkSession
    root: str
    schema: T.StructType
    keys: list[str]
    order: list[str]             # the greatest values, compared in this order, win
    compact_every: int = 20

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch's rows; every ``compact_every`` batches, also write the current table as one."""
        rows.select(*self.schema.names).write.mode("append").parquet(f"{self.root}/batches/{batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            self.current().write.parquet(f"{self.root}/compacted/{batch_id}.{uuid.uuid4().hex}")

    def _paths(self) -> list[str]:
        compacted = {name: int(name.split(".")[0]) for name in complete_folders(self.spark, f"{self.root}/compacted")}
        last = max(compacted, key=compacted.get, default=None)
        after = -1 if last is None else compacted[last]
        batches = [n for n in complete_folders(self.spark, f"{self.root}/batches") if int(n) > after]
        return ([f"{self.root}/compacted/{last}"] if last else []) + [f"{self.root}/batches/{n}" for n in batches]

    def current(self, only: DataFrame | None = None) -> DataFrame:
        """The newest row of each key; ``only`` restricts to the keys of another table by its columns."""
        paths = self._paths()
        rows = (self.spark.read.schema(self.schema).parquet(*paths) if paths
                else self.spark.createDataFrame([], self.schema))
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
        rest = [c for c in self.schema.names if c not in self.keys and c not in self.order]
        newest = rows.groupBy(*self.keys).agg(F.max(F.struct(*self.order, *rest)).alias("_row"))
        return newest.select(*[c if c in self.keys else F.col(f"_row.{c}").alias(c) for c in self.schema.names])
