"""Training conversations from reply trees.

Messages name the message they answer.  Iterated self-joins double the reach
of every message's link to its ancestors, so a tree of depth d takes log2(d)
joins to know each branch's length and score, and as many to list the
messages of the chosen branches.  The best branches of each tree, from the
root to a leaf, are formatted as one conversation each.

Template: ``### role: text</turn>`` and a line break per message.  Inside roles
and texts the characters that control strings start with are escaped, so no
text can open or close a turn, and reading back restores it exactly.

Defined results: NULL texts, roles and scores count as empty or 0; a message
whose parent is missing is a root; messages in a reply loop have no root and
are left out; of messages that share an id the smallest row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.components import stored
from churnscope.session import run_folder

# Escapes of the characters that carry structure; the backslash comes first.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), ("#", "\\h"), (":", "\\c"))
END = "</turn>\n"


def escape(text: Column) -> Column:
    for plain, safe in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in reversed(ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def reply_branches(messages: DataFrame, folder: str, branches: int = 1) -> DataFrame:
    """Messages of the best branches of each tree: tree, leaf, depth (root 0), id, and the message.

    ``messages`` has tree, id, parent, score and message; a branch scores the
    mean of its messages, ties go to the longer branch, then the smaller leaf id.
    """
    rows = stored(messages.groupBy("tree", "id").agg(F.min(F.struct("parent", "score", "message")).alias("m"))
                  .select("tree", "id", "m.*"), folder, "messages")
    known = rows.select("tree", F.col("id").alias("parent"), F.lit(True).alias("exists"))
    reach = [stored(rows.join(known, ["tree", "parent"], "left").select(
        "tree", "id", F.when(F.col("exists"), F.col("parent")).alias("up"),
        F.coalesce("score", F.lit(0.0)).cast("double").alias("total"), F.lit(1).cast("long").alias("size")),
        folder, "reach-0")]
    # Each round takes up only the messages that have not reached their root yet.
    rooted, on_way = reach[0].filter("up IS NULL"), reach[0].filter("up IS NOT NULL")
    before, left = None, on_way.count()
    while left and left != before:    # a count that stays the same leaves only loops
        above = rooted.unionByName(on_way).select("tree", F.col("id").alias("up"), F.col("up").alias("next"),
                                                  F.col("total").alias("more"), F.col("size").alias("further"))
        reach.append(stored(on_way.join(above, ["tree", "up"]).select(
            "tree", "id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("size") + F.col("further")).alias("size")), folder, f"reach-{len(reach)}"))
        rooted, on_way = rooted.unionByName(reach[-1].filter("up IS NULL")), reach[-1].filter("up IS NOT NULL")
        before, left = left, on_way.count()
    rooted = stored(rooted, folder, "rooted")

    answered = rows.select("tree", F.col("parent").alias("id")).filter("id IS NOT NULL").distinct()
    leaves = rooted.join(answered, ["tree", "id"], "left_anti")
    rank = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("size")), F.desc("size"), "id")
    chosen = leaves.withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= branches)
    path = stored(chosen.select("tree", F.col("id").alias("leaf"), "id"), folder, "path-0")
    for n, jump in enumerate(reach[:-1], 1):    # nothing is left to jump to in the last table
        ahead = path.join(jump.filter("up IS NOT NULL").select("tree", "id", "up"), ["tree", "id"])
        path = stored(path.unionByName(ahead.select("tree", "leaf", F.col("up").alias("id"))), folder, f"path-{n}")
    return path.join(rooted.select("tree", "id", (F.col("size") - 1).alias("depth")), ["tree", "id"]).join(
        rows.select("tree", "id", "message"), ["tree", "id"])


def format_conversations(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One formatted conversation per chosen branch: tree, leaf, formatted, loss_spans.

    ``messages`` has the columns tree, id, parent, score, role and text.
    ``loss_spans`` are the [start, end) code points of ``formatted`` that the
    model learns to write: the texts of ``trained_role``.
    """
    folder = run_folder(messages.sparkSession, "chat_format")
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    path = reply_branches(messages.select(F.struct("tree").alias("tree"), "id", "parent", "score", F.struct(
        text("role").alias("role"), text("text").alias("text")).alias("message")), folder, branches)
    turns = path.select("tree", "leaf", "depth", F.col("message.role").alias("role"), F.concat(
        F.lit("### "), escape(F.col("message.role")), F.lit(": ")).alias("head"),
        escape(F.col("message.text")).alias("body"))
    until = Window.partitionBy("tree", "leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(END)))
    start = F.coalesce(F.sum(F.char_length("turn")).over(until), F.lit(0)) + F.char_length("head")
    placed = turns.withColumn("start", start).withColumn("end", F.col("start") + F.char_length("body"))
    whole = placed.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(F.struct(
        "depth", "turn", "start", "end", (F.col("role") == trained_role).alias("trained")))).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"], t["end"]))
    return whole.select("tree.tree", "leaf", F.array_join("turns.turn", "").alias("formatted"),
                        spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    parts = F.split(formatted, END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(5)), ": ", 1)).alias("role"),
        unescape(F.substr(t, F.locate(": ", t) + 2)).alias("text")))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask as it was written."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def as_reply_chain(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees with one branch, ordered by turn."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.withColumn("id", F.row_number().over(order).cast("long")).select(
        F.col("conv_id").alias("tree"), "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"),
        F.lit(0.0).alias("score"), "role", "text")


def conversation_report(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what reading the output back gives."""
    turns = read_turns(F.col("formatted"))
    done = format_conversations(as_reply_chain(conversations)).withColumns({
        "turns": turns, "trained": trained_text(F.col("formatted"), F.col("loss_spans"))})
    digest = lambda c: F.sha2(F.encode(c, "UTF-8"), 256)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), digest(said).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), digest(F.col("trained")).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
