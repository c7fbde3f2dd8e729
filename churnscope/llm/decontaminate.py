"""Benchmark decontamination with one Aho-Corasick automaton.

Every benchmark text is cut into windows of ``window`` consecutive plain
words (a shorter text is one window).  One automaton over all windows scans
each document once; hits are mapped back to word numbers and, for the spans,
to character offsets of the original text.  A benchmark too large for one
automaton is dealt to several, which scan the documents in turn.

Defined results: NULL or wordless documents are clean; NULL or wordless
benchmark texts have no window; repeated item ids count once; items without
an id contaminate but are not listed; an empty benchmark finds nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType)

from churnscope.llm.components import stored
from churnscope.llm.texts import map_texts, plain_words
from churnscope.session import run_folder

HITS = StructType([
    StructField("n_words", LongType()),
    StructField("n_hit", LongType()),
    StructField("item_ids", ArrayType(StringType())),
    StructField("hit_spans", ArrayType(StructType([StructField("start", IntegerType()),
                                                   StructField("end", IntegerType())]))),
    StructField("contaminated", BooleanType()),
])

PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")    # in the text as written


WINDOWS = StructType([StructField("windows", ArrayType(StringType())), StructField("width", IntegerType())])
# What earlier automata found: word runs start:end, and items.
FOUND = StructType([StructField("starts", ArrayType(LongType())), StructField("ends", ArrayType(LongType())),
                    StructField("ids", ArrayType(StringType()))])


def benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """Each distinct window with its length in words (width) and the items that hold it (ids)."""
    def start():
        def cut(text: str | None):
            words = plain_words(text)
            width = min(window, len(words))
            runs = {b" ".join(words[i:i + width]).decode() for i in range(len(words) - width + 1)} if words else ()
            return list(runs), width
        return lambda texts: list(zip(*map(cut, texts))) or [[], []]

    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).distinct()
    return map_texts(items, "text", WINDOWS, start, ["item"]).select("item", "width", F.explode("windows").alias("window")).groupBy(
        "window", "width").agg(F.sort_array(F.collect_set("item")).alias("ids"))


def window_parts(windows: DataFrame, max_bytes: int) -> Iterator[tuple[bool, dict[str, tuple[int, list[str]]]]]:
    """The windows in parts of about ``max_bytes`` of text, at least one, each with whether it is the last."""
    size = windows.agg(F.sum(F.octet_length("window"))).first()[0] or 0
    parts = max(1, math.ceil(size / max_bytes))
    for part in range(parts):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part)
        yield part + 1 == parts, {r["window"]: (r["width"], r["ids"]) for r in own.toLocalIterator()}


def union_of_runs(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Mark which of ``size`` places lie in any of the runs ``start:end``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def original_spans(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Character offsets in the original text of each unbroken run of hit words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    first, last = set(edges[::2].tolist()), set((edges[1::2] - 1).tolist())
    spans, start = [], 0
    for i, m in enumerate(PLAIN_WORD.finditer(text)):
        if i in first:
            start = m.start()
        if i in last:
            spans.append((start, m.end()))
    return spans


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                        max_bytes: int = 16 << 20, carry: list[str] | None = None) -> DataFrame:
    """Add what each document shares with the benchmark: the columns of ``HITS``.

    ``hit_spans`` are [start, end) code-point offsets into the original text.
    ``max_bytes`` bounds the window text of one automaton, which takes some
    fifty times as much memory in every task.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "decontaminate")
    taken = {f.name for f in HITS}
    kept = [c for c in (docs.columns if carry is None else carry) if c.lower() not in taken]
    windows = stored(benchmark_windows(benchmark, item_col, item_text_col, window), folder, "windows")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("document"), F.struct(
        F.col(text_col).alias("text"), F.lit(None).cast(FOUND).alias("found")).alias("scanned"))
    for n, (is_last, part) in enumerate(window_parts(windows, max_bytes)):
        start = _scanner(spark.sparkContext.broadcast(part), is_last)
        if is_last:
            return map_texts(rows, "scanned", HITS, start, ["document"]).select("document.*", *HITS.names)
        found = map_texts(rows, "scanned", StructType([StructField("found", FOUND)]), start, ["document", "scanned"])
        rows = stored(found.select("document", F.struct("scanned.text", "found").alias("scanned")), folder, f"scanned-{n}")


def _scanner(windows: Broadcast, is_last: bool) -> Callable:
    """Start a scan with one automaton; the last one of a benchmark sums up what all have found."""
    def start():
        automaton = ahocorasick.Automaton()
        for key, value in windows.value.items():
            automaton.add_word(f" {key} ".encode().decode("latin-1"), value)
        if windows.value:
            automaton.make_automaton()

        def find(line: bytes, found: dict | None) -> tuple[np.ndarray, np.ndarray, list[str]]:
            """Word runs and items of the windows in a line of words, and those found before."""
            hits = list(automaton.iter(line.decode("latin-1"))) if windows.value and len(line) > 2 else []
            ends = np.searchsorted(np.flatnonzero(np.frombuffer(line, np.uint8) == 32), [at for at, _ in hits]) if hits else []
            ends = np.array(ends, np.int64)
            starts = ends - np.array([n for _, (n, _) in hits], np.int64)
            ids = {i for _, (_, own) in hits for i in own}
            if found:
                starts, ends = np.concatenate([starts, found["starts"]]), np.concatenate([ends, found["ends"]])
                ids.update(found["ids"])
            return starts.astype(np.int64), ends.astype(np.int64), sorted(ids)

        def scan(rows):
            out = []
            for row in rows:
                words = plain_words(row["text"])
                starts, ends, ids = find(b" " + b" ".join(words) + b" ", row["found"])
                if not is_last:
                    out.append(({"starts": starts.tolist(), "ends": ends.tolist(), "ids": ids},))
                elif not len(starts):
                    out.append((len(words), 0, [], [], False))
                else:
                    hit = union_of_runs(starts, ends, len(words))
                    spans = [{"start": a, "end": b} for a, b in original_spans(row["text"], hit)]
                    out.append((len(words), int(hit.sum()), ids, spans, True))
            return list(zip(*out)) or [[] for _ in (HITS if is_last else range(1))]

        return scan

    return start


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """Only the documents that share no window with the benchmark, columns unchanged."""
    rows = docs.select(F.struct("*").alias("document"), F.col(text_col).alias("document_text"))
    found = find_benchmark_text(rows, benchmark, text_col="document_text", carry=["document"], **options)
    return found.filter("NOT contaminated").select("document.*")
