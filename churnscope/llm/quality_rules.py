"""Quality rules: word statistics of each text and line frequency across a host.

Lines that many documents of one host share are boilerplate (menus, notices).
Each host's documents are counted per normalised line; lines above the limit
go everywhere but in the first document that holds them, and documents with
too little text left are rejected.

Defined results: NULL texts have no words and fail the base rules; exact
copies of a text count as one document, so copying a text does not make its
lines boilerplate; NULL is a host of its own; repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.lines import let, line_rows, stripped, text_id, without_lines
from churnscope.llm.texts import WHITE_SPACE, private_prefix

SYMBOLS = "#*$%&|<>"
SPACES = "[ \\t-\\r]+"


def count_of(text: Column, characters: str) -> Column:
    """How many of the given characters a text holds."""
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("long")


def repeated_window_words(words: Column, n_words: Column) -> Column:
    """Words lying in three-word windows that occur more than once in the text.

    Windows are sorted by their 64-bit hash, each with its place; equal
    neighbours are repeats.
    """
    def placed(ws: Column) -> Column:
        window = lambda i: F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2))
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(ws) - 3),
                                        lambda i: F.struct(window(i).alias("hash"), i.alias("place"))))

    def repeats(sorted_windows: Column) -> Column:
        again = F.filter(sorted_windows, lambda x, i: (
            F.coalesce(x["hash"] == F.get(sorted_windows, i + 1)["hash"], F.lit(False))
            | ((i > 0) & (x["hash"] == F.get(sorted_windows, i - 1)["hash"]))))
        return F.sort_array(F.transform(again, lambda x: x["place"]))

    def covered(places: Column) -> Column:
        own = F.transform(places, lambda x, i: F.coalesce(F.least(F.get(places, i + 1) - x, F.lit(3)), F.lit(3)))
        return F.aggregate(own, F.lit(0).cast("long"), lambda a, x: a + x)

    counted = let(let(words, placed), lambda s: let(repeats(s), covered))
    return F.when(n_words >= 3, counted).otherwise(F.lit(0).cast("long"))


def with_word_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: stripped(x) != "")
    raw = f"{private_prefix(docs)}words"
    return (docs
            .withColumn(raw, words)
            .withColumn("n_words", F.size(raw).cast("long"))
            .withColumns({
                "word_chars": F.char_length(F.translate(text, WHITE_SPACE, "")).cast("long"),
                "n_symbols": count_of(text, SYMBOLS),
                "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": repeated_window_words(F.col(raw), F.col("n_words")),
            })
            .drop(raw)
            .withColumn("base_failed", (F.col("n_words") < 50)
                        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))


def shared_lines(lines: DataFrame, min_docs: int, max_share: float) -> DataFrame:
    """Lines above their host's limit: host, h1, h2 and the first document of each.

    The limit is ``max_share`` of the host's documents, but at least
    ``min_docs``.  Documents are counted by distinct text.
    """
    hosts = lines.groupBy("host").agg(F.count_distinct("text_id").alias("host_docs")).withColumnRenamed("host", "h")
    counts = lines.groupBy("host", "h1", "h2").agg(
        F.count_distinct("text_id").alias("n_docs"), F.min("doc").alias("first_doc"))
    return (counts.filter(F.col("n_docs") >= min_docs).join(hosts, F.col("host").eqNullSafe(F.col("h")))
            .filter(F.col("n_docs") > max_share * F.col("host_docs")).select("host", "h1", "h2", "first_doc"))


def judge_quality(docs: DataFrame, doc_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                  min_docs: int = 20, max_share: float = 0.01, min_left: float = 0.3) -> DataFrame:
    """Word statistics, the cleaned text and a verdict for every document.

    Adds the word statistics, clean_text (without boilerplate lines), n_left
    (its characters) and kept: whether the base rules pass and at least
    ``min_left`` of the text is left.  Only hashes are shuffled unless the
    caller reads clean_text.
    """
    own = private_prefix(docs)
    key = lambda line: F.lower(stripped(line))
    lines = line_rows(docs, doc_col, text_col, key, 1, F.col(host_col).alias("host"))
    shared = shared_lines(lines, min_docs, max_share).withColumnsRenamed({"host": "h", "h1": "s1", "h2": "s2"})
    removed = (lines.join(shared, F.col("host").eqNullSafe(F.col("h")) & (F.col("h1") == F.col("s1"))
                          & (F.col("h2") == F.col("s2")))
               .filter(~F.col("doc").eqNullSafe(F.col("first_doc")))
               .groupBy(F.col("doc").alias(f"{own}removed_doc"), F.col("text_id").alias(f"{own}removed_text"))
               .agg(F.collect_set(F.struct("pos", "chars")).alias(f"{own}removed_lines")))
    n_chars = F.char_length(F.coalesce(F.col(text_col), F.lit("")))
    n_removed = F.coalesce(F.aggregate(f"{own}removed_lines", F.lit(0), lambda a, x: a + x["chars"]), F.lit(0))
    stats = with_word_statistics(docs, text_col).withColumns({f"{own}row_text_id": text_id(F.col(text_col)),
                                                              f"{own}row_chars": n_chars})
    return (stats.join(removed, F.col(doc_col).eqNullSafe(F.col(f"{own}removed_doc"))
                       & F.col(f"{own}row_text_id").eqNullSafe(F.col(f"{own}removed_text")), "left")
            .withColumn("n_left", (F.col(f"{own}row_chars") - n_removed).cast("long"))
            .withColumn("clean_text", without_lines(F.col(text_col), F.col(f"{own}removed_lines.pos")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_left") >= min_left * F.col(f"{own}row_chars")))
            .drop(f"{own}row_text_id", f"{own}row_chars", f"{own}removed_doc", f"{own}removed_text", f"{own}removed_lines"))
