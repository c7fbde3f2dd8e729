"""Lines of documents as rows, and texts without some of their lines.

A document row is known by its id together with the hash of its text, so
tables with repeated ids or repeated rows still get every row judged alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.texts import WHITE_SPACE

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """The lines of a text; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def stripped(text: Column) -> Column:
    """The text without ASCII white space at both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def text_id(text: Column) -> Column:
    return F.xxhash64(text)


def line_rows(docs: DataFrame, doc_col: str, text_col: str, key: Callable[[Column], Column],
              min_chars: int, *more: Column) -> DataFrame:
    """One row per line whose key has at least ``min_chars`` code points.

    Columns: doc, text_id, pos (from 0), key_hash (128 bits in two columns,
    h1 and h2), chars of the line, and any further columns asked for.
    """
    lines = docs.select(F.col(doc_col).alias("doc"), text_id(F.col(text_col)).alias("text_id"), *more,
                        F.posexplode(text_lines(F.col(text_col))).alias("pos", "line"))
    keyed = lines.withColumn("key", key(F.col("line"))).filter(F.char_length("key") >= min_chars)
    return keyed.withColumns({
        "h1": F.xxhash64("key"),
        "h2": F.xxhash64(F.lit(1), F.col("key")),
        "chars": F.char_length("line"),
    }).drop("key", "line")


def without_lines(text: Column, positions: Column) -> Column:
    """The text's lines joined again without those at ``positions`` (NULL: none)."""
    lines = text_lines(text)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
    return F.when(positions.isNull(), F.coalesce(text, F.lit(""))).otherwise(
        let(lines, lambda ls: F.array_join(F.transform(kept, lambda i: F.get(ls, i)), "\n")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]
