"""Reply trees formatted as training conversations with a loss mask.

Everything here is made of built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: What texts must not contain as it is: this template's marks and those of other common templates.
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>|/?start_of_turn>|/?end_of_turn>)"


def escape(text: Column) -> Column:
    """Text in which no control string is left: each gets a backslash after its first character.

    Strings that look escaped already get one more, so :func:`unescape` restores every text exactly.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every message on the way from each leaf to its root: ``conv_id``, ``leaf``, ``id``, ``up``.

    ``up`` counts the steps from the leaf.  Each round joins the paths with the links to ancestors twice
    as far as before, so a thread of any length takes as many rounds as its length has binary digits.
    Messages on a cycle of parents have no leaf below a root and are in no path.
    """
    nodes = messages.select("conv_id", "id", "parent").distinct()
    inner = nodes.where("parent is not null").select("conv_id", F.col("parent").alias("id"))
    links = cut_lineage(nodes.where("parent is not null")
                        .join(nodes.select("conv_id", F.col("id").alias("parent")), ["conv_id", "parent"])
                        .select("conv_id", "id", F.col("parent").alias("above")))
    paths = nodes.join(inner, ["conv_id", "id"], "left_anti").select(
        "conv_id", F.col("id").alias("leaf"), "id", F.lit(0).cast("bigint").alias("up"))
    step, most = 1, nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    while step < most and not links.isEmpty():
        further = (paths.join(links, ["conv_id", "id"])
                   .select("conv_id", "leaf", F.col("above").alias("id"), (F.col("up") + step).alias("up")))
        paths = cut_lineage(paths.union(further))
        next_links = links.select("conv_id", F.col("id").alias("above"), F.col("above").alias("top"))
        links = cut_lineage(links.join(next_links, ["conv_id", "above"]).select("conv_id", "id", F.col("top").alias("above")))
        step *= 2
    return paths


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` reply paths of each conversation, each as one marked-up text.

    ``messages`` has ``conv_id``, ``id`` (unique in its conversation), ``parent`` (null at a root), ``role``,
    ``text`` and ``score``.  A path's score is the mean of its messages'; ties go to the smaller leaf.

    Returns ``conv_id``, ``leaf``, ``score``, ``n_turns``, ``formatted`` and ``loss``: for each assistant
    text its first character (from 0) and its length in ``formatted``.  Null texts and roles are empty, null
    scores 0.  A message whose parent is missing starts a path of its own.  Messages without ``conv_id`` are
    one conversation.  Other columns are ignored.
    """
    # Joined on a struct, which is never null, so messages without conv_id form a conversation too.
    messages = messages.withColumn("conv_id", F.struct("conv_id"))
    own = messages.select("conv_id", "id", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    paths = reply_paths(messages)
    scored = (paths.join(own.select("conv_id", "id", "score"), ["conv_id", "id"])
              .groupBy("conv_id", "leaf").agg(F.avg("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf"))
    chosen = scored.withColumn("rank", rank).where(F.col("rank") <= branches).drop("rank")
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE))
    turns = (paths.join(chosen, ["conv_id", "leaf"]).join(own.drop("score"), ["conv_id", "id"])
             .select("conv_id", "leaf", "score", (-F.col("up")).alias("turn"), "role", head.alias("head"),
                     escape(F.col("text")).alias("body")))
    length = F.length("head") + F.length("body") + len(END)
    path = Window.partitionBy("conv_id", "leaf").orderBy("turn")
    placed = turns.withColumn("first", F.sum(length).over(path) - len(END) - F.length("body"))
    spoken = F.when(F.col("role") == "assistant", F.struct(
        F.col("first").cast("int").alias("start"), F.length("body").alias("length")))
    done = placed.groupBy("conv_id", "leaf", "score").agg(
        F.count("*").alias("n_turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("turn", F.concat("head", "body", F.lit(END)).alias("part")))),
                                 lambda x: x["part"]), "").alias("formatted"),
        F.array_sort(F.collect_list(spoken)).alias("loss"))
    return done.withColumn("conv_id", F.col("conv_id.conv_id"))


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, r"<\|start\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, MESSAGE, 1)).alias("role"),
        unescape(F.substring_index(F.split(p, r"<\|message\|>")[1], END, 1)).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id``, ``turn``, ``role``, ``text``) formatted, and digests read back.

    Rows follow each other by turn, a null turn first; rows of one turn by role and text.  Each row
    replies to the one before.  Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (roles and texts, each
    with a line feed), ``loss_chars`` and ``loss_sha256`` (assistant texts under the loss mask) and
    ``formatted_chars``.
    """
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    thread = conversations.select("conv_id", number.alias("id"), "role", "text").withColumns({
        "parent": F.when(F.col("id") > 1, F.col("id") - 1), "score": F.lit(0.0)})
    done = format_conversations(cut_lineage(thread))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (done.withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("said", F.array_join(F.transform("loss", lambda s: unescape(
                F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), ""))
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length("said").cast("bigint").alias("loss_chars"), F.sha2("said", 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))
