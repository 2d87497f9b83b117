"""Turn reply trees into training conversations.

Each reply names the one it answers. Self-joins that double their reach every round
(parent, grandparent, fourth ancestor, ...) give every root-to-leaf path its score
and then its members, so a thread of a thousand replies takes ten rounds. The best
paths of a tree are written out with marked turns and a mask of the text to learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.tables import staged

#: Marks around a turn: START role, line feed, text END.
START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Put one more backslash between every "<" and "|", so no mark is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def _ancestors(replies: DataFrame) -> list[DataFrame]:
    """Tables of (tree, node, up, score): in table k, `up` is the ancestor 2**k steps
    away, or null beyond the root, and `score` sums the replies passed on the way. In
    the last table `up` is null everywhere but below a cycle of replies."""
    parents = replies.select("tree", F.col("node").alias("parent"), F.lit(1).alias("known")).distinct()
    first = replies.join(parents, ["tree", "parent"], "left")
    first = first.select("tree", "node", F.when(F.col("known") == 1, F.col("parent")).alias("up"), "score")
    tables = [staged(first, "ancestors")]
    longest = replies.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while 2 ** (len(tables) - 1) <= longest and not tables[-1].where("up is not null").isEmpty():
        last = tables[-1]
        further = last.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"))
        reached = last.join(further, ["tree", "up"], "left")
        tables.append(staged(reached.select("tree", "node", F.col("next").alias("up"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score")), "ancestors"))
    return tables


def best_paths(replies: DataFrame, paths: int = 1) -> DataFrame:
    """The replies of the `paths` best-scored root-to-leaf paths of each tree, as rows
    (tree, leaf, path_score, back, role, text); `back` counts steps from the leaf.

    `replies` has the columns tree, node, parent, role, text, score; others are
    ignored. A path's score is the sum over its replies, null counting as 0; ties go to
    the smaller leaf. A reply whose parent is missing begins a path. Replies without
    tree or node, and those below a cycle, are left out. Of rows that repeat a node,
    one stays."""
    replies = replies.where("tree is not null and node is not null").dropDuplicates(["tree", "node"])
    replies = staged(replies.select("tree", "node", "parent", "role", "text", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")), "replies")
    tables = _ancestors(replies.select("tree", "node", "parent", "score"))
    answered = tables[0].where("up is not null").select("tree", F.col("up").alias("node"))
    leaves = tables[-1].where("up is null").join(answered, ["tree", "node"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "node"))
    members = leaves.withColumn("rank", rank).where(F.col("rank") <= paths)
    members = members.select("tree", F.col("node").alias("leaf"), F.col("score").alias("path_score"), "node", F.lit(0).alias("back"))
    for k, table in enumerate(tables[:-1]):
        step = table.where("up is not null").select("tree", "node", "up")
        here = F.struct("node", "back")
        there = F.struct(F.col("up").alias("node"), (F.col("back") + 2**k).alias("back"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))
        members = members.join(step, ["tree", "node"], "left").select("tree", "leaf", "path_score", F.explode(both).alias("at"))
        members = members.select("tree", "leaf", "path_score", "at.node", "at.back")
    return members.join(replies.select("tree", "node", "role", "text"), ["tree", "node"]).drop("node")


def format_paths(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per path: `formatted` and `loss_spans`, the places (start, end in code
    points) of the texts whose role is `learn`. Marks inside roles and texts are
    escaped and can be restored. Null roles and texts count as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.select(
        "tree", "leaf", "path_score", "back", (role == learn).alias("learnt"),
        F.concat(F.lit(START), _escape_role(role), F.lit("\n")).alias("head"), escape(text).alias("body"),
    )
    piece = F.concat("head", "body", F.lit(END))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, 0)
    end = (F.sum(F.length(piece)).over(before) - len(END)).cast("long")
    turns = turns.select("tree", "leaf", "path_score", "back", "learnt", piece.alias("piece"), F.length("body").alias("length"), end.alias("end"))
    row = F.struct((-F.col("back")).alias("place"), "piece", "learnt", (F.col("end") - F.col("length")).alias("start"), "end")
    paths = turns.groupBy("tree", "leaf", "path_score").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    learnt = F.filter("turns", lambda t: t["learnt"])
    return paths.select(
        "tree", "leaf", "path_score",
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(learnt, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of structs of role and text."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    role = lambda p: F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)
    text = lambda p: F.regexp_replace(p, r"\A[^\n]*\n", "")
    return F.transform(pieces, lambda p: F.struct(_unescape_role(role(p)).alias("role"), unescape(text(p)).alias("text")))


def read_learnt(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, restored and joined."""
    part = lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    return F.array_join(F.transform(loss_spans, part), "")


def thread_replies(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees with one path
    each: every turn answers the one before. Rows that share a turn follow one another
    by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text")
    return rows.select("tree", "node", (F.col("node") - 1).alias("parent"), "role", "text", F.lit(1.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations and report what can be read back from the result:
    turns, learnt text and length, for checking a chat export."""
    paths = format_paths(best_paths(thread_replies(conversations)))
    turns, learnt = read_turns(F.col("formatted")), read_learnt(F.col("formatted"), F.col("loss_spans"))
    paths = paths.select("tree", "formatted", turns.alias("turns"), learnt.alias("learnt"))
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return paths.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(flat, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
