"""Joins against small per-group tables with a checked size bound.

Per-group statistics (brackets, fences, split cut-offs) are joined back to
every data row on a low-cardinality key.  Left to a shuffle join, all rows
of a hot group would meet in one task, so such tables are broadcast -- but
only after their size is checked: a table of at most ``max_rows`` rows is
gathered (the check itself reads at most ``max_rows + 1`` rows) and
broadcast as a local table; a larger one is joined normally and adaptive
execution handles skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_TABLE_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
