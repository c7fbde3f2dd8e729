"""Personal data in texts: fixed patterns first, then contexts learnt from what they find.

Addresses, card and phone numbers of a fixed form are found by regular
expression.  They are the seeds of a bootstrap: the two words before a seed
are a lexical pattern, and every identifier-like token behind the same two
words is an instance of it.  Patterns and instances form a graph.  A pattern
is as good as the mean confidence of its instances, an instance as good as
its patterns together; a few rounds of joins let the two score each other.
Patterns that stay reliable mark the identifiers no fixed form describes,
such as a phone number without a country code.

Everything runs as DataFrame expressions.  Places are code points, the end
exclusive.  Defined results: NULL texts count as empty and hold nothing;
repeated rows are searched one by one but count once as evidence.  An input
column named ``base_spans`` or ``spans`` is replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.components import stored
from churnscope.session import run_folder

KINDS = ("email", "ip", "card", "phone")
# Expressions start only where a run of their characters starts (or the match before ended) and never give
# characters back, so each text is read once however long its runs are.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# A token with a digit or an at sign, and the groups of digits that go on after single spaces.
IDENTIFIER = (r"(?<![A-Za-z0-9@._%+-])(?=[A-Za-z._%+-]*+[0-9@])[A-Za-z0-9@._%+-]++"
              r"(?: [(]?[0-9][0-9().-]*+)*+")
CONTEXT_CHARS = 60


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def checks(value: Column) -> list[Column]:
    """For each kind, whether a match of its expression is one of its identifiers."""
    return [F.lit(True), value.rlike(rf"^(?:{IP_PART}\.){{3}}{IP_PART}$"), F.call_function("luhn_check", digits(value)),
            F.length(digits(value)).between(8, 15)]


def matches(text: Column, expression: str) -> Column:
    """All matches with their places and the end of the text before each: array of (start, end, value, before)."""
    row = "struct<start:int,end:int,value:string,before:string>"
    parts = F.arrays_zip(F.split(text, expression, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(expression), F.lit(0)).alias("value"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["value"])
        one = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"),
                       F.right(part["gap"], F.lit(CONTEXT_CHARS)).alias("before"))
        return F.struct(end.alias("at"), F.when(end.isNull(), done["found"]).otherwise(
            F.concat(done["found"], F.array(one))).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{row}>").alias("found"))
    return F.aggregate(parts, start, step, lambda done: done["found"])


def fixed_spans(text: Column) -> Column:
    """Places of all identifiers of a fixed form: array of (kind, start, end), by kind, then start."""
    def of_kind(kind: int, expression: str, sign: str) -> Column:
        valid = F.filter(matches(text, expression), lambda m: checks(m["value"])[kind])
        places = F.transform(valid, lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        return F.when(F.contains(text, F.lit(sign)), places).otherwise(
            F.array().cast("array<struct<kind:int,start:int,end:int>>"))

    return F.concat(of_kind(0, EMAIL, "@"), of_kind(1, IP, "."), of_kind(2, CARD, ""), of_kind(3, PHONE, "+"))


def mentions(text: Column) -> Column:
    """Identifier-like tokens behind two words: array of (start, end, item, pattern, kind if of a fixed form)."""
    def describe(m: Column) -> Column:
        value = F.rtrim(m["value"], F.lit(".()%_+-"))
        words = F.filter(F.split(F.lower(m["before"]), r"[^\p{L}]+"), lambda w: w != "")
        pattern = F.when(F.size(words) >= 2, F.array_join(F.slice(words, -2, 2), " "))
        kind = reduce(lambda rest, k: F.when(value.rlike(f"^(?:{(EMAIL, IP, CARD, PHONE)[k]})$") & checks(value)[k], k)
                      .otherwise(rest), reversed(range(len(KINDS))), F.lit(None).cast("int"))
        return F.struct(m["start"].alias("start"), (m["start"] + F.char_length(value)).alias("end"),
                        F.md5(F.lower(value).cast("binary")).alias("item"), pattern.alias("pattern"), kind.alias("kind"))

    return F.filter(F.transform(matches(text, IDENTIFIER), describe), lambda m: m["pattern"].isNotNull())


def reliable_patterns(edges: DataFrame, folder: str, rounds: int, min_confidence: float, min_instances: int) -> DataFrame:
    """Score patterns and instances by each other; returns (pattern, kind, score) of the reliable patterns.

    ``edges`` has one row per pattern and item, with the item's kind if a
    fixed form gives it.  A pattern is reliable if its instances' confidence in a kind averages
    ``min_confidence`` and adds up to ``min_instances``.
    """
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= min_instances)
    edges = stored(edges.join(sizes, "pattern"), folder, "edges")
    seeds = edges.where("kind IS NOT NULL").select("item", "kind", F.lit(1.0).alias("confidence")).distinct()
    items = seeds
    for turn in range(rounds):
        scored = (edges.drop("kind").join(items, "item").groupBy("pattern", "n", "kind")
                  .agg(F.sum("confidence").alias("held")))
        score = F.col("held") / F.col("n")
        patterns = stored(scored.where((score >= min_confidence) & (F.col("held") >= min_instances)).select(
            "pattern", "kind", F.least(score, F.lit(0.999)).alias("score")), folder, f"patterns-{turn}")
        if turn + 1 < rounds:
            doubt = F.exp(F.sum(F.log(1 - F.col("score"))))
            learnt = edges.select("pattern", "item").join(patterns, "pattern").groupBy("item", "kind").agg(
                (1 - doubt).alias("confidence"))
            items = stored(learnt.unionByName(seeds).groupBy("item", "kind").agg(F.max("confidence").alias("confidence")),
                           folder, f"items-{turn}")
    return patterns.groupBy("pattern").agg(F.max(F.struct("score", -F.col("kind"))).alias("best")).select(
        "pattern", (-F.col("best.col2")).alias("kind"), F.col("best.score").alias("score"))


def find_personal_data(docs: DataFrame, carry: list[str] | None = None, rounds: int = 3, min_confidence: float = 0.6,
                       min_instances: int = 3) -> DataFrame:
    """Add base_spans (fixed forms) and spans (those and what contexts reveal) to documents.

    Both are arrays of (kind, start, end), ordered by kind as in ``KINDS``,
    then start.  ``carry`` names the input columns to keep (all by default).
    """
    folder = run_folder(docs.sparkSession, "personal_data")
    kept = [c for c in (docs.columns if carry is None else carry) if c.lower() not in ("base_spans", "spans")]
    text = F.coalesce("text", F.lit(""))
    scanned = stored(docs.select(
        F.monotonically_increasing_id().alias("id"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        fixed_spans(text).alias("base"), mentions(text).alias("mentions")), folder, "scanned")
    mentioned = scanned.select("id", F.explode("mentions").alias("m")).select("id", "m.*")
    edges = mentioned.groupBy("pattern", "item").agg(F.max("kind").alias("kind"))
    patterns = reliable_patterns(edges, folder, rounds, min_confidence, min_instances)
    revealed = stored(mentioned.where("kind IS NULL").drop("kind").join(patterns, "pattern").groupBy("id").agg(
        F.collect_list(F.struct("kind", "start", "end")).alias("revealed")), folder, "revealed")

    apart = F.filter("revealed", lambda r: ~F.exists("base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    spans = F.when(F.col("revealed").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", apart)))
    named = lambda c: F.transform(c, lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return scanned.join(revealed, "id", "left").select(
        "row.*", named(F.col("base")).alias("base_spans"), named(spans).alias("spans"))
