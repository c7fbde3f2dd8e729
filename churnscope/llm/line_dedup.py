"""Corpus-wide line deduplication with levelled sorted runs of line hashes.

Documents arrive in batches.  Each batch adds one run: its line hashes in
sorted order, with the number of documents that hold the line and the largest
document id among them.  When a level has ``fanout`` runs they are merged
into one run of the next level, so a corpus of n batches keeps about
log(n) runs.  A batch is cleaned by merging its lines with the runs: lines
found in at least ``min_docs`` documents go, except in the newest document
(largest id) that holds them.

Defined results: NULL and empty texts have one empty line; documents without
an id keep all lines and are not counted; repeated ids count as one document;
a text whose lines all go becomes empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.lines import LOWER, UPPER, line_rows, stripped, text_id, text_lines, without_lines
from churnscope.session import run_folder


def line_key(line: Column) -> Column:
    """What makes two lines equal: no white space at the ends, A-Z lower-cased."""
    return F.translate(stripped(line), UPPER, LOWER)


class LineRuns:
    """The runs of one corpus, held as Parquet tables in a folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 4, levels: list[list[str]] | None = None):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels = levels or [[]]    # save this list to go on in a later session
        self._written = sum(map(len, self.levels))

    def _write_run(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level={level}/run={self._written}"
        self._written += 1
        counts.sortWithinPartitions("h1", "h2").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def add(self, lines: DataFrame) -> None:
        """Add a batch's lines (doc, h1, h2); a document belongs to one batch only."""
        self._write_run(lines.filter("doc IS NOT NULL").groupBy("h1", "h2").agg(
            F.count_distinct("doc").alias("n_docs"), F.max("doc").alias("newest")), 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self._merged(self.levels[level])
            self._write_run(merged, level + 1)
            self.levels[level] = []
            level += 1

    def _merged(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths).groupBy("h1", "h2").agg(
            F.sum("n_docs").alias("n_docs"), F.max("newest").alias("newest"))

    def repeated(self, min_docs: int) -> DataFrame:
        """Lines of at least ``min_docs`` documents, with the newest document of each."""
        return self._merged([p for runs in self.levels for p in runs]).filter(F.col("n_docs") >= min_docs)


def dedup_lines(docs: DataFrame, doc_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                min_docs: int = 3, batches: int = 4) -> DataFrame:
    """All documents with ``text_col`` cleaned of repeated lines.

    Adds n_lines (before) and n_dropped; columns of these names are replaced.
    The corpus is fed to the runs in ``batches`` parts by document id, then
    every document's lines are merged with the finished runs.  Only hashes
    are shuffled for the search; texts move once, to meet their dropped lines.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "line_dedup")
    line_rows(docs, doc_col, text_col, line_key, min_chars).select(
        "doc", "text_id", "pos", "h1", "h2", F.pmod(F.xxhash64("doc"), F.lit(batches)).alias("batch")
    ).write.partitionBy("batch").parquet(f"{folder}/lines")
    schema = "doc {}, text_id long, pos int, h1 long, h2 long, batch int".format(
        docs.schema[doc_col].dataType.simpleString())
    lines = spark.read.schema(schema).parquet(f"{folder}/lines")
    runs = LineRuns(spark, f"{folder}/runs")
    for batch in range(batches):
        runs.add(lines.filter(F.col("batch") == batch))

    repeated = runs.repeated(min_docs).select("h1", "h2", "newest")
    dropped = (lines.join(repeated, ["h1", "h2"]).filter("doc < newest")
               .groupBy("doc", "text_id").agg(F.collect_set("pos").alias("dropped_lines")))
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("document"), F.col(doc_col).alias("id"),
                       F.col(text_col).alias("whole"))
    joined = rows.join(dropped, (F.col("id") == F.col("doc")) & (text_id(F.col("whole")) == F.col("text_id")), "left")
    cleaned = {text_col.lower(): without_lines(F.col("whole"), F.col("dropped_lines"))}
    return joined.select(
        *[cleaned.get(c.lower(), F.col("document")[c]).alias(c) for c in kept],
        F.size(text_lines(F.col("whole"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped_lines"), F.lit(0)).cast("long").alias("n_dropped"))
