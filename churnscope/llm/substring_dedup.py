"""Removal of long passages that an earlier document already holds.

Word suffixes are dealt by prefixes into groups that fit in memory, and each
group gets its own suffix tree.  A suffix belongs to the least ten-word run
within its first ``window`` words, so neighbouring suffixes mostly fall into one
group and travel together as one stretch of words.  Prefixes found in one
document alone are left out.  The tree's nodes at a depth of ``window`` words
that hold several documents are the repeats, and those that touch or overlap
make up the removed passages.

Equal stretches are one path of a tree, so only the smallest document of each
enters it; the others repeat that document and lose the whole stretch.  Copies
of a text, however many, thus add nothing to a tree.

A prefix with very many different stretches is lengthened to the whole
``window``.  Its tree is then a single leaf, the smallest document, found by a
partial aggregate; so a passage that a third of all documents hold fills no task.

Words are compared by 32-bit hashes below a 64-bit hash of the ten-word run,
stretches by 128 bits and whole prefixes by 80 bits.

Defined results: NULL texts have no words; texts shorter than the window keep
everything; documents without an id keep everything and do not count as
earlier; rows that share an id never count as earlier than each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, ShortType, StringType, StructField,
                               StructType)

from churnscope.llm.components import stored
from churnscope.llm.texts import map_texts, mix, raw_word_hashes, span_hashes, window_hashes
from churnscope.session import run_folder

CROWDED = 1000      # different stretches of a short prefix before it is lengthened to the whole window
RAW_WORD = re.compile(r"[^\x20\x09-\x0D]+")

CLEANED = StructType([
    StructField("n_words", LongType()),
    StructField("n_removed", LongType()),
    StructField("clean_text", StringType()),
])


def short_prefixes(words: np.ndarray, window: int, prefix: int) -> np.ndarray:
    """For each window of the text, the least hash among its runs of ``prefix`` words."""
    low = window_hashes(words, prefix)
    width, span = 1, window - prefix + 1
    if len(words) < window:
        return low[:0]
    while width * 2 <= span:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    rest = span - width
    return np.minimum(low[:-rest], low[rest:]) if rest else low


def words_of(text: str | None) -> np.ndarray:
    return raw_word_hashes((text or "").encode("utf-8", "replace"))


def stretches(words: np.ndarray, window: int, prefix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring suffixes with the same short prefix: prefix, hash of all words, first suffix and end of each."""
    low = short_prefixes(words, window, prefix)
    starts = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))[:len(low)]
    ends = np.append(starts[1:], len(low))[:len(starts)]
    return low[starts].view(np.int64), span_hashes(words, starts, ends + window - 1).view(np.int64), starts, ends


def deep_nodes(words: np.ndarray, depth: int) -> np.ndarray:
    """The suffix tree node that each suffix passes at ``depth`` words, as a number.

    The tree is built downwards: a node at twice the depth is a pair of nodes,
    so six steps reach a depth of 50 words.
    """
    nodes, level = words.astype(np.uint64), 1
    while level < depth:
        step = min(level, depth - level)
        if len(nodes) <= step:
            return np.zeros(0, np.int64)
        pairs = (nodes[:-step] << np.uint64(32)) | nodes[step:]
        nodes, level = np.unique(pairs, return_inverse=True)[1].astype(np.uint64), level + step
    return nodes.astype(np.int64)


def repeats_of_groups(rows: pa.Table, window: int) -> pa.Table:
    """Places, first to last, where a run starts that a smaller document of the same groups holds."""
    data = rows["words"].to_pylist()
    sizes = np.array([len(d) // 4 for d in data], np.int64)
    nodes = deep_nodes(np.frombuffer(b"".join(data), np.uint32), window)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    whole = owner[:len(nodes)] == owner[window - 1:]        # the run ends in the stretch where it starts
    owner = owner[:len(nodes)]
    rank = np.unique(rows["doc"].to_numpy(), return_inverse=True)[1][owner]
    lowest = np.full(len(nodes) + 1, len(sizes), np.int64)
    np.minimum.at(lowest, nodes[whole], rank[whole])
    edges = np.diff(np.concatenate(([0], (whole & (lowest[nodes] < rank)).astype(np.int8), [0])))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    held = owner[first]
    shift = rows["place"].to_numpy()[held] - (np.cumsum(sizes) - sizes)[held]
    found = rows.select(["doc", "text_id"]).take(pa.array(held))
    return found.append_column("first", pa.array((first + shift).astype(np.int32))).append_column(
        "last", pa.array((last + shift).astype(np.int32)))


def subtree_repeats(parts: DataFrame, window: int) -> DataFrame:
    """Repeats (doc, text_id, first, last) from one suffix tree per prefix."""
    result = StructType([parts.schema["doc"], parts.schema["text_id"],
                         StructField("first", IntegerType()), StructField("last", IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            groups = rows["prefix"].to_numpy()
            whole = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            if whole:       # the last group may go on in the next batch
                yield from repeats_of_groups(rows.slice(0, whole), window).to_batches()
            rest = rows.slice(whole)
        if rest is not None and rest.num_rows:
            yield from repeats_of_groups(rest, window).to_batches()

    return parts.select("prefix", "doc", "text_id", "place", "words").repartition("prefix").sortWithinPartitions(
        "prefix").mapInArrow(run, result)


def drop_repeated_passages(docs: DataFrame, doc_col: str = "doc_id", text_col: str = "text",
                           window: int = 50, prefix: int = 10, crowded: int = CROWDED) -> DataFrame:
    """All documents with ``text_col`` cleaned, and n_words (before) and n_removed.

    A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller id; the cleaned text joins the others by spaces.
    Short prefixes with more than ``crowded`` different stretches are lengthened; results stay the same.
    Columns named n_words, n_removed or clean_text are replaced.
    """
    folder = run_folder(docs.sparkSession, "substring_dedup")
    rows = docs.select(F.col(doc_col).alias("doc"), F.xxhash64(text_col).alias("text_id"), F.col(text_col).alias("t"))

    def start_stretches():
        def find(texts):
            columns = [], []
            for t in texts:
                prefixes, contents, _, _ = stretches(words_of(t), window, prefix)
                contents, at = np.unique(contents, return_index=True)
                columns[0].append(prefixes[at])
                columns[1].append(contents)
            return columns
        return find

    found = StructType([StructField("prefix", ArrayType(LongType())), StructField("content", ArrayType(LongType()))])
    every = stored(map_texts(rows.filter("doc IS NOT NULL"), "t", found, start_stretches, ["doc", "text_id"])
                   .filter(F.size("prefix") > 0), folder, "stretches").select(
        "doc", "text_id", F.inline(F.arrays_zip("prefix", "content")))
    shared = every.groupBy("prefix").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).filter("low < high")
    several = stored(every.join(shared.select("prefix"), "prefix"), folder, "shared-stretches")
    paths = stored(several.groupBy("prefix", "content").agg(F.min("doc").alias("holder")), folder, "paths")
    trees = paths.groupBy("prefix").agg(F.count(F.lit(1)).alias("size")).filter("size > 1").select(
        "prefix", (F.col("size") > crowded).alias("crowded"))
    copied = F.col("holder") < F.col("doc")
    growing = several.join(paths.join(trees, "prefix", "left"), ["prefix", "content"]).filter(
        copied | F.col("crowded").isNotNull()).groupBy("doc", "text_id").agg(
        F.collect_set(F.when(copied, F.col("content"))).alias("copied"),
        F.collect_set(F.when(~copied & ~F.col("crowded"), F.col("content"))).alias("short"),
        F.collect_set(F.when(~copied & F.col("crowded"), F.col("content"))).alias("long"))

    def start_growing():
        def grow(texts):
            columns = [[] for _ in range(8)]
            for t in texts:
                words = words_of(t["t"])
                prefixes, contents, starts, ends = stretches(words, window, prefix)
                copied, short, long = (np.isin(contents, np.array(t[k], np.int64)) for k in ("copied", "short", "long"))
                halves = (words >> np.uint64(32)).astype(np.uint32)
                parts = [halves[a:b + window - 1].tobytes() for a, b in zip(starts[short].tolist(), ends[short].tolist())]
                at = np.flatnonzero(np.repeat(long, ends - starts))
                runs = checks = at
                if len(at):
                    runs = window_hashes(words, window)[at].view(np.int64)
                    checks = (window_hashes(mix(words), window)[at] >> np.uint64(48)).astype(np.uint16).view(np.int16)
                for column, value in zip(columns, (prefixes[short], starts[short], parts, at, runs, checks,
                                                   starts[copied], ends[copied] - 1)):
                    column.append(value)
            return columns
        return grow

    grown = StructType([StructField(name, ArrayType(kind)) for name, kind in (
        ("prefix", LongType()), ("place", IntegerType()), ("words", BinaryType()),
        ("at", IntegerType()), ("run", LongType()), ("check", ShortType()),
        ("first", IntegerType()), ("last", IntegerType()))])
    wanted = rows.join(growing, ["doc", "text_id"]).select(
        "doc", "text_id", F.struct("t", "copied", "short", "long").alias("t"))
    suffixes = stored(map_texts(wanted, "t", grown, start_growing, ["doc", "text_id"]), folder, "suffixes")

    copies = suffixes.select("doc", "text_id", F.inline(F.arrays_zip("first", "last")))
    in_trees = subtree_repeats(
        suffixes.select("doc", "text_id", F.inline(F.arrays_zip("prefix", "place", "words"))), window)
    runs = suffixes.select("doc", "text_id", F.inline(F.arrays_zip("at", "run", "check")))
    leaves = stored(runs.groupBy("run", "check").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
                    .filter("first_doc < last_doc").drop("last_doc"), folder, "leaves")
    in_leaves = runs.join(leaves.hint("merge"), ["run", "check"]).filter("first_doc < doc").select(
        "doc", "text_id", F.col("at").alias("first"), F.col("at").alias("last"))
    repeats = stored(copies.union(in_trees).union(in_leaves).groupBy("doc", "text_id")
                     .agg(F.collect_set(F.struct("first", "last")).alias("repeats")), folder, "repeats")

    def start_cleaning():
        def clean(texts):
            out = []
            for t in texts:
                words = RAW_WORD.findall(t["t"] or "")
                steps = np.zeros(len(words) + window, np.int64)
                at = np.array(t["first"] or [], np.int64)
                np.add.at(steps, at, 1)
                np.add.at(steps, np.array(t["last"] or [], np.int64) + window, -1)
                gone = np.cumsum(steps)[:len(words)] > 0
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if len(at) else words
                out.append((len(words), len(words) - len(kept), " ".join(kept)))
            return list(zip(*out)) or [[], [], []]
        return clean

    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed", "clean_text")]
    known = repeats.withColumnsRenamed({"doc": "repeat_doc", "text_id": "repeat_text"})
    others = [F.col(f"`{c}`") for c in kept if c.lower() != text_col.lower()]    # the text moves only once
    joined = docs.select(F.struct(*others).alias("document"), F.col(doc_col).alias("doc"),
                         F.col(text_col).alias("t")).join(
        known, (F.col("doc") == F.col("repeat_doc")) & (F.xxhash64("t") == F.col("repeat_text")), "left").select(
        "document", F.struct("t", *[F.col("repeats")[edge].alias(edge) for edge in ("first", "last")]).alias("t"))
    return map_texts(joined, "t", CLEANED, start_cleaning, ["document"]).select(
        *[F.col("clean_text").alias(c) if c.lower() == text_col.lower() else F.col("document")[c].alias(c) for c in kept],
        "n_words", "n_removed")
