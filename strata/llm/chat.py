"""Format reply trees as training conversations, with DataFrame functions only.

Messages point at the message they answer.  Self-joins double the distance each message can look
up its tree, so root-to-leaf paths of length n take about log2(n) joins.  Branches are ranked by
score, and each chosen path becomes one conversation with a loss mask over the assistant's texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROLE_MARK, TEXT_MARK, END_MARK = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this and other chat templates: the first character, then the rest.
_CONTROL = r"(?=\|[A-Za-z0-9_]+\|>|/?s>|</?SYS>>|/?INST\])"
_PLAIN = r"([<\[])(\\*)" + _CONTROL
_ESCAPED = r"([<\[])\\(\\*)" + _CONTROL


def escape(text: Column) -> Column:
    """Text in which no control string of a chat template is left: a backslash follows the first
    character of each.  ``unescape`` restores any text exactly.  Null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _PLAIN, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def reply_paths(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf_id, message_id, above_leaf) for every message on every root-to-leaf path.

    ``messages`` has unique (tree_id, message_id) and a ``parent_id``.  A message whose parent is
    null or missing is a root.  Messages that answer each other in a circle have no root and are on
    no path, nor is what hangs below them.
    """
    links = messages.select("tree_id", "message_id", "parent_id")
    parents = links.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    jumps = links.join(parents, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.array(F.when(F.col("known"), F.col("parent_id"))).alias("up")).checkpoint()
    most, reach = jumps.count(), 1
    # up[k] is the message 2 ** k places above.
    while jumps.where(F.element_at("up", -1).isNotNull()).limit(1).count() and reach <= most:
        above = jumps.select("tree_id", F.col("message_id").alias("at"), F.element_at("up", -1).alias("further"))
        jumps = jumps.withColumn("at", F.element_at("up", -1)).join(above, ["tree_id", "at"], "left").select(
            "tree_id", "message_id", F.array_append("up", F.col("further")).alias("up")).checkpoint()
        reach *= 2
    answered = jumps.select("tree_id", F.col("up")[0].alias("message_id")).where("message_id is not null").distinct()
    paths = jumps.where(F.element_at("up", -1).isNull()).join(answered, ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("bigint").alias("above_leaf"))
    while reach > 1:
        reach //= 2
        step = reach.bit_length() - 1
        ups = jumps.select("tree_id", "message_id", F.col("up")[step].alias("further")).where("further is not null")
        paths = paths.union(paths.join(ups, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("further").alias("message_id"), F.col("above_leaf") + reach)).checkpoint()
    return paths


def format_conversations(messages: DataFrame, branches: int | None = None, trained_role: str = "assistant") -> DataFrame:
    """One formatted conversation per chosen root-to-leaf path of the reply trees in ``messages``
    (tree_id, message_id, parent_id, role, text, score): ``tree_id``, ``leaf_id``, the branch's
    ``rank`` and ``score``, ``formatted`` text, and ``loss_spans``, the [start, end) code points of
    the texts of ``trained_role``.

    Paths are ranked within their tree by mean score, best first (without any score: last), then by
    leaf id; ``branches`` keeps the best so many, None all.  A null role or text is empty.  Rows
    with a null tree or message id are left out.  Of several messages with one id, the one with the
    smallest parent, role and text counts; repeated rows count once.  Other columns are ignored.
    """
    rows = messages.where("tree_id is not null and message_id is not null").groupBy("tree_id", "message_id").agg(
        F.min(F.struct("parent_id", "role", "text", "score")).alias("m")).select("tree_id", "message_id", "m.*")
    steps = reply_paths(rows).join(rows.drop("parent_id"), ["tree_id", "message_id"])
    path = ["tree_id", "leaf_id"]
    opening = F.concat(F.lit(ROLE_MARK), escape(F.col("role")), F.lit(TEXT_MARK))
    steps = steps.select(*path, "above_leaf", "score", opening.alias("opening"), escape(F.col("text")).alias("body"),
                         F.coalesce(F.col("role") == trained_role, F.lit(False)).alias("trained"))
    length = F.length("opening") + F.length("body") + len(END_MARK)
    so_far = Window.partitionBy(*path).orderBy(F.desc("above_leaf"))
    steps = steps.withColumn("end", F.sum(length).over(so_far) - len(END_MARK))
    turn = F.struct((-F.col("above_leaf")).alias("place"), F.concat("opening", "body", F.lit(END_MARK)).alias("piece"),
                    "trained", (F.col("end") - F.length("body")).alias("start"), "end")
    paths = steps.groupBy(*path).agg(F.avg("score").alias("score"), F.array_sort(F.collect_list(turn)).alias("turns"))
    ranked = Window.partitionBy("tree_id").orderBy(F.desc_nulls_last("score"), "leaf_id")
    paths = paths.withColumn("rank", F.row_number().over(ranked))
    if branches is not None:
        paths = paths.where(F.col("rank") <= branches)
    return paths.select(
        *path, "rank", "score", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
        .alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), exactly as they were."""
    pieces = F.split(formatted, rf"\Q{END_MARK}\E")
    parts = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.split(piece, rf"\Q{TEXT_MARK}\E"))
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring(part[0], len(ROLE_MARK) + 1, 1 << 30)).alias("role"), unescape(part[1]).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, joined in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def as_reply_chain(conversations: DataFrame) -> DataFrame:
    """Conversations without branches (conv_id, turn, role, text) as messages that each answer the
    one before.  Rows follow each other by turn, then role and text; repeated rows all stay."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    return conversations.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), (place - 1).alias("parent_id"),
                                "role", "text", F.lit(None).cast("double").alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format unbranched conversations and check what comes back: per conversation the number of
    turns, digests of all turns and of the text under the loss mask, read from the formatted text."""
    done = format_conversations(as_reply_chain(conversations)).select(
        F.col("tree_id").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss_text"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
