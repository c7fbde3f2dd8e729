"""Near-duplicate documents by SuperMinHash, banding, exact checks and union-find.

A document's set holds the hashes of its distinct five-word shingles.
SuperMinHash gives every element a permutation of the signature's slots and
fills slots rank by rank, stopping once no later rank can win; the correlated
ranks make the similarity estimate less noisy than independent minima.
Documents that agree on a whole band of slots are candidates; every link is
confirmed on the full sets, and linked documents are grouped.

Candidates are compared without forming all pairs of a group of copies: equal
sets collapse to one node first, then each node is checked against the most
similar hub of its buckets, and only nodes that still lie in different groups
are compared with each other, in blocks.  There a sketch of each set rules out
near misses, and one link joins two groups, so the pairs to confirm do not
grow with the square of a group.

With the default 31 bands of 4 slots a pair at similarity 0.75 is no candidate
with a probability of 8 in a million, and the estimates that rule out near
misses drop it with 2 in a million at most: together 10 in a million, for more
similar pairs less.

Defined results: texts without words have an empty set and stay alone; texts
of fewer than five words have one shingle; rows that share an id are one
document; documents without an id group but are never marked as a group's
first.  ``first_of_each_group`` keeps one row of every group, ids or not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from churnscope.llm.components import group_roots, stored
from churnscope.llm.lines import stripped
from churnscope.llm.texts import LOWER_TABLE, map_texts, mix, private_prefix, raw_word_hashes, span_hashes, window_hashes
from churnscope.session import run_folder

SLOTS = 383     # a prime, so that multiples of any step visit every slot
BANDS, BAND_SLOTS = 31, 4   # the other slots only sharpen the similarity estimate
BROADCAST_IDS = 2_000_000   # text ids sent to every task; beyond it texts are shuffled to their ids
ESTIMATE_MARGIN = 0.11  # about five standard deviations of the similarity estimate at 0.75
SKETCH = 2048   # smallest shingle hashes kept of each set; sets up to this size are kept whole

SETS = StructType([
    StructField("n_shingles", LongType()),
    StructField("set_1", LongType()),
    StructField("set_2", LongType()),
    StructField("signature", BinaryType()),
    StructField("bands", ArrayType(LongType())),
    StructField("sketch", BinaryType()),
])


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles, A-Z lower-cased."""
    words = raw_word_hashes((text or "").encode("utf-8", "replace").translate(LOWER_TABLE))
    return np.unique(window_hashes(words, min(width, len(words)) or 1))


def super_minhash(elements: np.ndarray) -> np.ndarray:
    """Signature of a non-empty set: each slot's smallest (rank, random value) as one number.

    Element e meets slot (start + rank * step) mod SLOTS at each rank, with
    start and step drawn from e.
    """
    slots = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    begin = (elements % np.uint64(SLOTS)).astype(np.int64)
    step = (mix(elements) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    rank, at_once = 0, max(1, 1024 // len(elements))
    while rank < SLOTS:
        ranks = np.arange(rank, min(rank + at_once, SLOTS))[:, None]
        drawn = mix(elements[None, :] ^ (ranks.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))) >> np.uint64(16)
        value = (ranks.astype(np.uint64) << np.uint64(48)) | drawn
        np.minimum.at(slots, ((begin + ranks * step) % SLOTS).ravel(), value.ravel())
        rank = int(ranks[-1, 0]) + 1
        if slots.max() < (rank << 48):      # no later rank can win a slot
            break
    return slots


def describe_set(text: str | None):
    """The row of ``SETS`` for one text."""
    elements = shingle_set(text)
    if not len(elements):
        return 0, 0, 0, b"", [], b""
    ends = np.array([len(elements)])
    whole = [int(span_hashes(x, ends * 0, ends).view(np.int64)[0]) for x in (elements, mix(elements))]
    slots = super_minhash(elements)
    firsts = np.arange(BANDS) * BAND_SLOTS
    bands = span_hashes(slots, firsts, firsts + BAND_SLOTS).view(np.int64)
    sketch = np.unique((elements >> np.uint64(32)).astype(np.uint32))[:SKETCH]
    return (len(elements), *whole, (slots & np.uint64(255)).astype(np.uint8).tobytes(), bands.tolist(),
            sketch.tobytes())


def start_describing():
    return lambda texts: list(zip(*map(describe_set, texts))) or [[] for _ in SETS]


def small_ids(ids: DataFrame, at_most: int) -> DataFrame:
    """The ids, sent to every task where their number allows it."""
    return F.broadcast(ids) if at_most <= BROADCAST_IDS else ids


def similar_pairs(docs: DataFrame, pairs: DataFrame, text_col: str, similarity: float, folder: str,
                  name: str) -> DataFrame:
    """The pairs (a, b) of text hashes whose full shingle sets reach the similarity."""
    pairs = stored(pairs, folder, f"{name}-pairs")
    wanted = small_ids(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), 2 * pairs.count())
    texts = docs.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_id"))
    texts = stored(texts.join(wanted, F.col("text_id") == F.col("node"), "left_semi").groupBy("text_id")
                   .agg(F.any_value("text").alias("text")), folder, f"{name}-texts")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}    # of the nodes seen last, 32 MB at most and one set

        def set_of(node: int, text: pa.StringScalar) -> np.ndarray:
            if node not in sets:
                if sum(map(len, sets.values())) > 4 << 20:
                    sets.clear()
                sets[node] = shingle_set(text.as_py())
            return sets[node]

        for batch in batches:
            a, b, text_a, text_b = (batch.column(i) for i in range(4))
            good = []
            for i, (node, hub) in enumerate(zip(a.to_pylist(), b.to_pylist())):
                own, hub_set = set_of(node, text_a[i]), set_of(hub, text_b[i])
                if min(len(own), len(hub_set)) < similarity * max(len(own), len(hub_set)):
                    continue
                both = len(np.intersect1d(own, hub_set, assume_unique=True))
                if both >= similarity * (len(own) + len(hub_set) - both):
                    good.append(i)
            at = pa.array(good, pa.int32())
            yield pa.RecordBatch.from_arrays([a.take(at), b.take(at)], ["a", "b"])

    left = texts.select(F.col("text_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("text_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return stored(both.mapInArrow(confirm, "a long, b long"), folder, f"{name}-links")


class Sketches:
    """The sketches of one block, compared one with many.

    Two sketches are compared up to the smaller of their largest hashes: below
    it both sets are complete, so sets kept whole are compared exactly.
    """

    def __init__(self, sketches: list[bytes]):
        lengths = np.array([len(s) // 4 for s in sketches])
        values, places = np.unique(np.frombuffer(b"".join(sketches), np.uint32), return_inverse=True)
        self.none = len(values)     # stands after the end of a row
        self.table = np.full((len(sketches), lengths.max()), self.none, np.int32)
        self.table[np.arange(lengths.max()) < lengths[:, None]] = places
        self.limits = np.where(lengths < SKETCH, self.none - 1, self.table[:, -1])
        self.marks = np.zeros(self.none + 1, bool)

    def compare(self, one: int, others: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """For each other set, whether it may reach the similarity and whether it surely does."""
        own, rows = self.table[one], self.table[others]
        limits = np.minimum(self.limits[one], self.limits[others])
        inside = rows <= limits[:, None]
        self.marks[own] = True
        both = (self.marks[rows] & inside).sum(axis=1)
        self.marks[own] = False
        union = np.searchsorted(own, limits, "right") + inside.sum(axis=1) - both
        # One shingle for equal short hashes, and five standard deviations where sets are cut.
        slack = 1 + np.where(limits < self.none - 1, 5 * np.sqrt(similarity * (1 - similarity) * union), 0)
        return both + slack >= similarity * union, both - slack >= similarity * union


def pairs_across_groups(members: list[dict], similarity: float) -> list[tuple[int, int]]:
    """Pairs of one block of a bucket that lie in different groups and may be similar enough.

    A sure pair joins its groups here, so no second pair of them is returned.
    """
    members = list({m["node"]: m for m in members}.values())
    roots = np.array([m["root"] for m in members])
    sizes = np.array([m["n_shingles"] for m in members])
    own = np.frombuffer(b"".join(m["signature"] for m in members), np.uint8).reshape(-1, SLOTS)
    sketches = Sketches([m["sketch"] for m in members])
    found = []
    for i in range(1, len(members)):
        at = np.flatnonzero((roots[:i] != roots[i]) & (np.minimum(sizes[:i], sizes[i])
                                                       >= similarity * np.maximum(sizes[:i], sizes[i])))
        at = at[(own[at] == own[i]).mean(axis=1) >= similarity - ESTIMATE_MARGIN] if len(at) else at
        if not len(at):
            continue
        possible, sure = sketches.compare(i, at, similarity)
        chosen = []
        for root, first in zip(*np.unique(roots[at[sure]], return_index=True)):
            chosen.append(at[sure][first])
            roots[roots == root] = roots[i]
        chosen.extend(j for j in at[possible & ~sure] if roots[j] != roots[i])
        found.extend((max(a, b), min(a, b)) for a, b in ((members[i]["node"], members[j]["node"]) for j in chosen))
    return found


def grouped_sets(docs: DataFrame, doc_col: str, text_col: str, similarity: float, block: int,
                 folder: str) -> tuple[DataFrame, DataFrame]:
    """The shingle set of every row, and the group (root) of every distinct set that is not empty.

    ``first`` is the smallest (no_id, doc, text_id) of a set's rows, so rows
    without an id come last.
    """
    rows = docs.select(F.col(doc_col).alias("doc"), F.xxhash64(text_col).alias("text_id"), F.col(text_col).alias("t"))
    sets = stored(map_texts(rows, "t", SETS, start_describing, ["doc", "text_id"]), folder, "sets")
    nodes = stored(sets.filter("n_shingles > 0").groupBy("set_1", "set_2").agg(
        F.min("text_id").alias("node"), F.min(F.struct(F.isnull("doc").alias("no_id"), "doc", "text_id")).alias("first"),
        F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("signature").alias("signature"), F.any_value("bands").alias("bands")), folder, "nodes")

    # Star links: every node with the hub of each of its buckets.  The hub is
    # the node with most company over all its bands: of a text and its altered
    # copies that is the text itself, which is closer to each copy than they
    # are to one another.
    slots = nodes.select("node", F.explode("bands").alias("value"))
    shared_slots = slots.groupBy("value").agg(F.count("*").alias("size")).filter("size > 1")
    crowded = stored(slots.join(shared_slots, "value"), folder, "crowded")
    company = crowded.groupBy("node").agg(F.sum("size").alias("company"))
    hubs = crowded.join(company, "node").groupBy("value").agg(
        F.max(F.struct("company", "node"))["node"].alias("hub"))
    buckets = stored(crowded.join(hubs, "value"), folder, "buckets")
    stars = buckets.filter("node != hub").groupBy("node", "hub").agg(F.count("*").alias("shared")).filter("shared > 2")
    best = stars.groupBy("node").agg(F.max(F.struct("shared", "hub")).alias("top"))
    links = similar_pairs(docs, best.select(F.col("node").alias("a"), F.col("top.hub").alias("b")), text_col,
                          similarity, folder, "hub")
    roots = group_roots(links, f"{folder}/hub-groups")

    def root_of(df: DataFrame, column: str, groups: DataFrame) -> DataFrame:
        known = groups.select(F.col("node").alias("known"), F.col("root").alias("known_root"))
        return df.join(known, F.col(column) == F.col("known"), "left").withColumn(
            "root", F.coalesce("known_root", column)).drop("known", "known_root")

    # What is left: buckets whose nodes still lie in several groups.
    members = stored(root_of(buckets.select("value", "size", "node"), "node", roots), folder, "members")
    # Of buckets with the same nodes, as similar texts share several, one is enough.
    mixed = members.groupBy("value", "size", "root").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("nodes")).groupBy("value", "size").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.bit_xor("nodes").alias("nodes"),
        F.max(F.struct("n", "root")).alias("largest")).filter("low != high").groupBy("size", "nodes").agg(
        F.min(F.struct("value", "largest")).alias("bucket")).select("bucket.*")
    unsettled = stored(members.join(mixed, "value"), folder, "unsettled")
    described = sets.select(F.col("text_id").alias("node"), "n_shingles", "signature", "sketch").join(
        small_ids(unsettled.select("node").distinct(), unsettled.count()), "node", "left_semi").dropDuplicates(["node"])
    # Members of a bucket's largest group need no comparison with each other: they
    # fill the last parts, which meet only the parts of all other members.
    inner = F.col("root") == F.col("largest.root")
    others, inners = (F.ceil(n / block).cast("int") for n in (F.col("size") - F.col("largest.n"), F.col("largest.n")))
    own_part = F.when(inner, others + F.pmod(F.xxhash64("node"), inners)).otherwise(F.pmod(F.xxhash64("node"), others))
    met = F.sequence(F.lit(0), F.when(inner, others).otherwise(others + inners) - 1)
    open_members = (unsettled.withColumns({"part": own_part, "met": met}).join(described, "node")
                    .withColumn("other", F.explode("met")).filter("part != other")
                    .withColumns({"x": F.least("part", "other"), "y": F.greatest("part", "other")}))
    blocks = open_members.groupBy("value", "x", "y").agg(F.collect_list(
        F.struct("node", "root", "n_shingles", "signature", "sketch")).alias("members")).select("members")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = {p for members in batch.column(0) for p in pairs_across_groups(members.as_py(), similarity)}
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

    across = blocks.mapInArrow(compare, "a long, b long").distinct()
    more = similar_pairs(docs, across, text_col, similarity, folder, "rest")
    between = root_of(root_of(more, "a", roots).select(F.col("root").alias("ra"), "b"), "b", roots).select(
        F.col("ra").alias("a"), F.col("root").alias("b"))
    tops = group_roots(between, f"{folder}/all-groups")

    return sets, root_of(root_of(nodes.select("node", "set_1", "set_2", "first"), "node", roots)
                         .withColumnRenamed("root", "top"), "top", tops)


def near_duplicate_groups(docs: DataFrame, doc_col: str = "doc_id", text_col: str = "text",
                          similarity: float = 0.75, block: int = 2000) -> DataFrame:
    """Every document row with n_shingles, component_id and kept, other columns unchanged.

    component_id is the smallest document id of the group; kept marks it.
    """
    folder = run_folder(docs.sparkSession, "near_dedup")
    sets, grouped = grouped_sets(docs, doc_col, text_col, similarity, block, folder)
    firsts = grouped.groupBy("root").agg(F.min("first.doc").alias("component_id"))
    found = stored(grouped.join(firsts, "root").select("set_1", "set_2", "component_id"), folder, "groups")
    judged = sets.select("doc", "text_id", "n_shingles", "set_1", "set_2").distinct().join(
        found, ["set_1", "set_2"], "left").select(
        "doc", "text_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc"))
        .alias("component_id"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_shingles", "component_id", "kept")]
    own = private_prefix(docs)
    judged = judged.select(F.col("doc").alias(f"{own}doc"), F.col("text_id").alias(f"{own}text"), "n_shingles", "component_id")
    return (docs.select(*kept, F.xxhash64(text_col).alias(f"{own}row_text"))
            .join(judged, F.col(doc_col).eqNullSafe(F.col(f"{own}doc")) & (F.col(f"{own}row_text") == F.col(f"{own}text")))
            .select(*kept, "n_shingles", "component_id",
                    F.coalesce(F.col("component_id") == F.col(f"{own}doc"), F.lit(False)).alias("kept")))


def first_of_each_group(docs: DataFrame, doc_col: str = "doc_id", text_col: str = "text",
                        similarity: float = 0.75, block: int = 2000) -> DataFrame:
    """One row of each group of near copies, columns unchanged.

    The smallest id stays, rows without an id coming last; then the smallest
    text hash and, of rows equal in both, the smallest row.  Texts without
    words have no copies: they stay, once per id.
    """
    folder = run_folder(docs.sparkSession, "near_dedup")
    sets, grouped = grouped_sets(docs, doc_col, text_col, similarity, block, folder)
    firsts = grouped.groupBy("root").agg(F.min("first").alias("first")).select("first.doc", "first.text_id")
    wordless = sets.filter("n_shingles = 0 AND doc IS NOT NULL").groupBy("doc").agg(F.min("text_id").alias("text_id"))
    chosen = stored(firsts.unionByName(wordless).select(F.xxhash64("doc").alias("id_hash"), "text_id"), folder, "chosen")

    # Repeated rows merge before the shuffle, and the join uses the same partitions.
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    once = docs.groupBy(F.xxhash64(doc_col).alias("id_hash"), F.xxhash64(text_col).alias("text_id")).agg(
        F.min(document).alias("document"))
    nameless = docs.filter(F.col(doc_col).isNull() & (stripped(F.coalesce(F.col(text_col), F.lit(""))) == ""))
    return once.join(chosen, ["id_hash", "text_id"], "left_semi").select("document.*").unionByName(nameless)
