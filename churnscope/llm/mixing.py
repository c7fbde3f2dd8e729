"""Mix sources to target weights by budgets that flow down a tree.

Documents are leaves of a tree, for example domain, language, source.  The
token budget flows from the root to the leaves by the weights of the nodes.
A node that holds fewer tokens than its share (times ``max_epochs``) leaves a
shortage, which goes to its siblings first and reaches the siblings of its
parent only when the whole family is used up.  Each leaf then reads its
documents in a seeded order: whole epochs, and of the last epoch the prefix
that fills its budget.

Defined results: NULL in a level is the value ``unknown``; documents without
words take no budget and follow their leaf; a budget beyond the corpus times
``max_epochs`` is used as far as it goes; equal rows are drawn together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.components import stored
from churnscope.session import run_folder

BINS = 1024


def token_count(text: Column) -> Column:
    """Words of a text as the measure of its tokens."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), lambda w: w != "")).cast("long")


def fill_shares(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children; adds ``given``.

    Children in order of capacity per weight: one is full if its capacity is
    below its share of what the fuller ones left; the rest share by weight.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "name")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    family = Window.partitionBy(*parent)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    full = F.col("capacity") * F.sum("weight").over(after) <= F.col("weight") * left
    nodes = nodes.withColumn("full", full)
    spent = F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(family), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(family)
    return nodes.withColumn("given", F.when(F.col("full"), F.col("capacity")).otherwise(
        F.col("weight") * (F.col("budget") - spent) / open_weight)).drop("full")


def weight_map(weights: dict[tuple[str, ...], float]) -> Column:
    """Weights by path as a map column."""
    return F.create_map(*[x for path, w in weights.items() for x in (F.lit("\x1f".join(path)), F.lit(float(w)))]) \
        if weights else F.lit(None).cast("map<string,double>")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], budget: float,
                 max_epochs: int, others: dict[tuple[str, ...], float] | None = None) -> DataFrame:
    """The budget of each leaf (levels, tokens): adds ``given`` tokens.

    ``weights`` maps a path from the root to its weight among its siblings.
    ``others`` maps a parent's path to the weight that all its children not
    named in ``weights`` share alike; without it each of them weighs 1.
    Weights of 0 keep a branch out.
    """
    named, shared = weight_map(weights), weight_map(others or {})
    path = lambda depth: F.concat_ws("\x1f", *levels[:depth])
    usable = leaves
    for depth in range(1, len(levels) + 1):
        usable = usable.filter(F.coalesce(named[path(depth)], shared[path(depth - 1)], F.lit(1.0)) > 0)
    given = usable.select(F.lit(float(budget)).alias("budget")).distinct()
    for depth in range(1, len(levels) + 1):
        nodes = usable.groupBy(*levels[:depth]).agg((F.sum("tokens") * float(max_epochs)).alias("capacity"))
        unnamed = F.count(F.when(named[path(depth)].isNull(), 1)).over(Window.partitionBy(*levels[:depth - 1]))
        nodes = nodes.withColumns({
            "weight": F.coalesce(named[path(depth)], shared[path(depth - 1)] / unnamed, F.lit(1.0)), "name": path(depth)})
        nodes = nodes.join(given, levels[:depth - 1]) if depth > 1 else nodes.withColumn("budget", F.lit(float(budget)))
        given = fill_shares(nodes, levels[:depth - 1]).select(*levels[:depth], F.col("given").alias("budget"))
    return usable.join(given.withColumnRenamed("budget", "given"), levels)


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[tuple[str, ...], float],
                share: float = 0.5, max_epochs: int = 3, seed: int = 0, text_col: str = "text",
                doc_col: str = "doc_id", others: dict[tuple[str, ...], float] | None = None) -> DataFrame:
    """The chosen documents with ``copies``, how often training reads each of them.

    ``levels`` names the tree's levels from the root with a column for each;
    the budget is ``share`` of the corpus's tokens; ``weights`` and ``others``
    are those of ``leaf_budgets``.  Adds leaf (the path) and
    copies; input columns of these names are replaced.
    """
    folder = run_folder(docs.sparkSession, "mixing")
    names = [f"level_{i}" for i in range(len(levels))]
    place = {n: F.coalesce(c.cast("string"), F.lit("unknown")) for n, c in zip(names, levels.values())}
    draw = F.xxhash64(F.lit(seed), F.col(doc_col), F.col(text_col))
    lot = stored(docs.select(*[c.alias(n) for n, c in place.items()], draw.alias("draw"),
                             token_count(F.col(text_col)).alias("tokens")), folder, "lots")

    bins = lot.withColumn("bin", F.shiftright("draw", 54)).groupBy(*names, "bin").agg(F.sum("tokens").alias("tokens"))
    bins = stored(bins, folder, "bins")
    leaves = bins.groupBy(*names).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(leaves, names, weights, share * total, max_epochs, others)
    plan = stored(plan.withColumn("epochs", F.floor(F.col("given") / F.col("tokens")).cast("int"))
                  .withColumn("rest", F.col("given") - F.col("epochs") * F.col("tokens"))
                  .select(*names, "epochs", "rest"), folder, "plan")

    # The last epoch's prefix ends in one bin of each leaf; only that bin is put in order.
    running = Window.partitionBy(*names).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    ends = (bins.withColumn("before", F.coalesce(F.sum("tokens").over(running), F.lit(0))).join(plan, names)
            .filter("before < rest AND rest <= before + tokens").select(*names, "bin", "before", "rest"))
    inside = Window.partitionBy(*names).orderBy("draw").rangeBetween(Window.unboundedPreceding, -1)
    cuts = (lot.withColumn("bin", F.shiftright("draw", 54)).join(ends, [*names, "bin"])
            .withColumn("start", F.col("before") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
            .filter("start < rest").groupBy(*names).agg(F.max("draw").alias("last")))
    plan = stored(plan.join(cuts, names, "left"), folder, "cuts")
    if plan.count() <= 100_000:
        plan = F.broadcast(plan)

    kept = [c for c in docs.columns if c.lower() not in ("leaf", "copies")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("document"),
                       *[c.alias(n) for n, c in place.items()], draw.alias("draw"))
    copies = F.col("epochs") + F.when(F.col("draw") <= F.col("last"), 1).otherwise(0)
    return rows.join(plan, names).withColumn("copies", copies).filter("copies > 0").select(
        "document.*", F.concat_ws("/", *names).alias("leaf"), "copies")
