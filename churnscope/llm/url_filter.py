"""URL filtering with a cascade of Bloom filters that answers exactly.

The keys of all pages are known before filtering.  The first filter encodes
the listed keys; the second encodes the unlisted keys that the first lets
through by mistake; the third the listed keys that the second lets through,
and so on until no mistake is left.  A key's answer is then exact for every
key of the corpus, from a few bits per listed key and without a join.

Listed are rules (a host with a path prefix, for the host and all its
subdomains) and single pages.  The longest fitting rule decides; without one,
listed pages are blocked and all others allowed.

Defined results: NULL addresses and those without ``://`` have an empty host
and path; they fit no rule and are allowed.  Repeated rows are judged alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.components import stored
from churnscope.llm.lines import LOWER, UPPER
from churnscope.llm.texts import private_prefix
from churnscope.session import run_folder

BITS_PER_KEY = 10
PROBES = 6


def host_of(url: Column) -> Column:
    """The host of an address, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def key_hashes(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))


def probes(h1: Column, h2: Column, level: int, bits: int) -> list[Column]:
    """The bit positions of a key in one level's filter."""
    start = F.xxhash64(h1, F.lit(level))
    step = F.xxhash64(h2, F.lit(level))
    return [F.pmod(F.xxhash64(start, step, F.lit(i)), F.lit(bits)) for i in range(PROBES)]


def filter_words(keys: DataFrame, level: int, bits: int) -> DataFrame:
    """One row with the filter's bits as an array of 64-bit words."""
    at = keys.select(F.explode(F.array(*probes(F.col("h1"), F.col("h2"), level, bits))).alias("at"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))
    words = at.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    blank = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    full = words.unionByName(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return full.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("words"))


class FilterCascade:
    """Exact membership of the listed keys among all keys of a universe.

    ``keys`` has h1, h2 and listed for every key, repeated keys allowed.  The
    filters are shipped to every task, so the size of each is checked before it
    is built; if one exceeds ``max_bytes``, ``fits`` is false, ``contains`` is not
    available and callers join instead.
    """

    def __init__(self, keys: DataFrame, folder: str, max_bytes: int = 128 << 20):
        keys = stored(keys.groupBy("h1", "h2").agg(F.bool_or("listed").alias("listed")), folder, "keys")
        self.keys = keys
        self.levels: list[tuple[DataFrame, int]] = []
        inside, outside = keys.filter("listed"), keys.filter("NOT listed")
        count = inside.count()
        self.fits = True
        while count:
            if count * BITS_PER_KEY / 8 > max_bytes:
                self.fits = False
                break
            bits = 64 * math.ceil(count * BITS_PER_KEY / 64)
            level = len(self.levels)
            self.levels.append((stored(filter_words(inside, level, bits), folder, f"filter-{level}"), bits))
            mistakes = stored(outside.filter(self._passes(F.col("h1"), F.col("h2"), level)), folder, f"mistakes-{level}")
            inside, outside, count = mistakes, inside, mistakes.count()

    def _passes(self, h1: Column, h2: Column, level: int) -> Column:
        filter_row, bits = self.levels[level]
        words = filter_row.scalar()
        passed = F.lit(True)
        for at in probes(h1, h2, level, bits):
            word = F.get(words, F.floor(at / 64).cast("int"))
            passed = passed & (F.call_function("shiftrightunsigned", word, (at % 64).cast("int")) % 2 != 0)
        return passed

    def contains(self, hashes: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(False)
        for level in reversed(range(len(self.levels))):
            answer = self._passes(hashes["h1"], hashes["h2"], level) & ~answer
        return answer


def filter_urls(pages: DataFrame, rules: dict[str, str], blocked_pages: DataFrame, url_col: str = "url",
                max_filter_bytes: int = 128 << 20) -> DataFrame:
    """Add host, path, rule and verdict to every page.

    ``rules`` maps ``host/path-prefix`` to allow or block.  ``blocked_pages``
    has a column url of single pages to block (by host and path).
    """
    folder = run_folder(pages.sparkSession, "url_filter")
    starts = sorted({len(r) - r.index("/") for r in rules})
    labels = max((r.split("/")[0].count(".") + 1 for r in rules), default=0)
    own = private_prefix(pages)
    address = pages.select("*", F.struct(host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
                           .alias(f"{own}address"))
    host, path = F.col(f"{own}address.host"), F.col(f"{own}address.path")

    # Keys of rules that could fit: the host's last labels with each length of path prefix.
    fitting = [F.when(F.char_length(path) >= n, F.concat(F.substring_index(host, ".", -m), F.substring(path, 1, n)))
               for m in range(1, labels + 1) for n in starts]
    rule_key = lambda k: F.concat(F.lit("rule "), k)
    # NULL for pages without an address, which would otherwise all share one key.
    page_key = lambda url, h, p: F.when(url.contains("://"), F.concat(F.lit("page "), h, p))
    own_key, listed_url = page_key(F.col(url_col), host, path), F.col("url")

    seen = address.select(F.explode(F.array(*map(rule_key, fitting), own_key)).alias("key"))
    listed_pages = blocked_pages.select(page_key(listed_url, host_of(listed_url), path_of(listed_url)).alias("key"))
    listed_rules = pages.sparkSession.createDataFrame([(f"rule {r}",) for r in rules], "key string")
    keys = seen.withColumn("listed", F.lit(False)).unionByName(
        listed_pages.unionByName(listed_rules).withColumn("listed", F.lit(True))).filter("key IS NOT NULL")
    cascade = FilterCascade(keys.select(key_hashes(F.col("key")).alias("h"), "listed").select("h.*", "listed"), folder, max_filter_bytes)

    action = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None).cast(
        "map<string,string>")
    page_hash = key_hashes(own_key)
    if cascade.fits:
        listed_rule = lambda k: k.isNotNull() & cascade.contains(key_hashes(rule_key(k)))
        page_blocked = own_key.isNotNull() & cascade.contains(page_hash)
        found = address
    else:
        listed = cascade.keys.filter("listed").select(F.struct("h1", "h2").alias(f"{own}listed"))
        listed_rule = lambda k: k.isin(*rules)
        page_blocked = F.col(f"{own}listed").isNotNull()
        found = address.join(listed, page_hash == F.col(f"{own}listed"), "left")
    none = F.lit(None).cast("struct<size:int,rule:string>")
    longest = F.array_max(F.array(none, *[F.when(listed_rule(k), F.struct(F.char_length(k).alias("size"), k.alias("rule")))
                                          for k in fitting]))
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return found.withColumns({f"{own}rule": longest["rule"], f"{own}blocked": page_blocked}).select(
        *[F.col(f"`{c}`") for c in kept], host.alias("host"), path.alias("path"), F.col(f"{own}rule").alias("rule"),
        F.coalesce(action[F.col(f"{own}rule")], F.when(F.col(f"{own}blocked"), "block").otherwise("allow")).alias("verdict"))
