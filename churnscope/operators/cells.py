"""Result tables of different shapes as one table of cells, for charts and exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_cells(tables: dict[str, tuple[DataFrame, list[str]]], name_column: str) -> DataFrame:
    """One row per cell: the table's name, its key as text, the column and the value as double.

    ``tables`` maps a name to (table, key columns); several keys are joined by
    ``|``, and a table without a key has the empty label.
    """
    def cells(name: str, table: DataFrame, keys: list[str]) -> DataFrame:
        values = F.array(*[F.struct(F.lit(c).alias("column_label"), F.col(c).cast("double").alias("value"))
                           for c in table.columns if c not in keys])
        label = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
        return table.select(F.lit(name).alias(name_column), label.alias("row_label"), F.inline(values))

    return reduce(DataFrame.unionByName, (cells(name, *table) for name, table in tables.items()))
