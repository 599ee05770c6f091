"""Reply trees of chat messages as training conversations, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.tables import settle

OPEN, CLOSE = "<turn ", "\n</turn>\n"
CONTROL = r"(\\*</?turn)"
GUARDED = r"\\(\\*</?turn)"
BLOCK_BITS = 14


def escaped(text: Column) -> Column:
    """Text in which no turn mark can be read: a backslash stands before each one."""
    return F.regexp_replace(text, CONTROL, r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, GUARDED, "$1")


def _role_mark(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")),
                     F.lit("<"), F.lit("\\l"))


def _role_of(mark: Column) -> Column:
    return F.replace(F.replace(F.replace(mark, F.lit("\\l"), F.lit("<")), F.lit("\\n"), F.lit("\n")),
                     F.lit("\\s"), F.lit("\\"))


def replies_in_order(turns: DataFrame) -> DataFrame:
    """Linear conversations ``(conv_id, turn, role, text)`` as reply trees.

    Each turn replies to the one before it. Turns that share a number or lack
    one are put in order of role and text, those without a number first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", F.row_number().over(order).cast("long").alias("message_id"),
                            "role", "text")
    return numbered.withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)
                               ).withColumn("score", F.lit(0.0))


def _keyed(rows: DataFrame) -> DataFrame:
    """``conv_id`` in a struct, which unlike a bare null equals itself in joins."""
    return rows.withColumn("conv_id", F.struct("conv_id"))


def _doubled(jumps: DataFrame) -> list[DataFrame]:
    """Jumps over 1, 2, 4, 8 ... replies; the last are none, unless replies run in a circle.

    ``least`` is the smallest id that a jump starts from or passes, ``gained``
    the score of the messages that it passes or ends at.
    """
    longest = jumps.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    found = [jumps]
    while 2 ** (len(found) - 1) <= longest and not jumps.isEmpty():
        second = jumps.select(F.col("conv_id").alias("conv"), F.col("from").alias("via"),
                              F.col("to").alias("end"), F.col("least").alias("later"), F.col("gained").alias("more"))
        jumps = settle(jumps.join(second, (F.col("conv_id") == F.col("conv")) & (F.col("to") == F.col("via")))
                       .select("conv_id", "from", F.col("end").alias("to"), F.least("least", "later").alias("least"),
                               (F.col("gained") + F.col("more")).alias("gained")), "reply-jumps")
        found.append(jumps)
    return found


def _reply_jumps(messages: DataFrame) -> list[DataFrame]:
    """Jumps from each message 1, 2, 4, 8 ... replies back, as far as its tree reaches.

    Self-joins double the reach each time, so a thread of n replies takes
    log2(n) rounds of at most one row per message. Only ids and scores are
    joined, and each round's jumps are written before the next. A reply to a
    missing message or to itself starts a tree. So does the message with the
    smallest id where replies run in a circle.
    """
    links = messages.where("parent_id != message_id").select("conv_id", "message_id", "parent_id")
    parents = messages.select("conv_id", F.col("message_id").alias("parent_id"), F.col("score").alias("gained"))
    jumps = settle(links.join(parents, ["conv_id", "parent_id"]).select(
        "conv_id", F.col("message_id").alias("from"), F.col("parent_id").alias("to"),
        F.col("message_id").alias("least"), "gained"), "reply-jumps")
    doubled = _doubled(jumps)
    endless = doubled[-1]
    if not endless.isEmpty():
        # Jumps longer than any thread all end in a circle, and reach each of its messages.
        circles = endless.select("conv_id", F.col("to").alias("from")).distinct()
        roots = endless.where(F.col("least") == F.col("from")).join(circles, ["conv_id", "from"], "left_semi")
        jumps = settle(jumps.join(roots.select("conv_id", "from"), ["conv_id", "from"], "left_anti")
                       .select(jumps.columns), "reply-jumps")
        doubled = _doubled(jumps)
    return doubled[:-1] or doubled


def _leaves(messages: DataFrame, doubled: list[DataFrame]) -> DataFrame:
    """``(conv_id, leaf, score)``: messages without a reply, with the score of their whole branch.

    The longest jumps come first: each is taken once where it fits, and
    together they reach the root. Branches are not listed for this.
    """
    parents = doubled[0].select("conv_id", F.col("to").alias("message_id")).distinct()
    leaves = messages.join(parents, ["conv_id", "message_id"], "left_anti").select(
        "conv_id", F.col("message_id").alias("leaf"), F.col("message_id").alias("at"), "score")
    for jumps in reversed(doubled):
        leaves = leaves.join(jumps.select("conv_id", F.col("from").alias("at"), "to", "gained"),
                             ["conv_id", "at"], "left").select(
            "conv_id", "leaf", F.coalesce("to", "at").alias("at"),
            (F.col("score") + F.coalesce("gained", F.lit(0.0))).alias("score"))
    return leaves.drop("at")


def _branches(leaves: DataFrame, doubled: list[DataFrame]) -> DataFrame:
    """``(conv_id, leaf, message_id, back)``: the messages from each of ``leaves`` back to its root."""
    reach = leaves.select("conv_id", "leaf", F.col("leaf").alias("message_id"), F.lit(0).cast("long").alias("back"))
    for k, jumps in enumerate(doubled):
        further = reach.join(jumps, (reach.conv_id == jumps.conv_id) & (reach.message_id == jumps["from"])
                             ).select(reach.conv_id, "leaf", F.col("to").alias("message_id"),
                                      (F.col("back") + 2 ** k).alias("back"))
        reach = settle(reach.unionByName(further), "reply-branches")
    return reach


def format_branches(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """One formatted conversation per chosen branch of each reply tree.

    ``messages`` holds ``conv_id, message_id, parent_id, role, text, score``
    with one row per message. Branches rank by the sum of their messages'
    scores, ties by the smaller leaf id; ``best`` of them stay per
    conversation, None keeps all. Null text or role counts as empty, a null
    score as 0. Messages with a null ``conv_id`` form one conversation. An
    empty table gives no rows.

    Returns ``conv_id, leaf, rank, score, formatted, loss``. ``loss`` lists
    ``(start, length)`` in characters of each assistant text inside
    ``formatted``. A turn reads ``<turn ROLE>``, newline, text, newline,
    ``</turn>``, newline.
    """
    messages = settle(_keyed(messages).select(
        "conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")), "messages")
    doubled = _reply_jumps(messages)
    ranked = _leaves(messages, doubled).withColumn("rank", F.row_number().over(
        Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf")))
    chosen = settle(ranked.where(F.col("rank") <= best) if best else ranked, "chosen-branches")
    head = F.concat(F.lit(OPEN), _role_mark(F.col("role")), F.lit(">\n"))
    turns = messages.select("conv_id", "message_id", head.alias("head"), escaped(F.col("text")).alias("body"),
                            (F.col("role") == "assistant").alias("learned")).select(
        "conv_id", "message_id", F.concat("head", "body", F.lit(CLOSE)).alias("turn"), "learned",
        F.length("head").alias("skipped"), F.length("body").alias("length"))
    so_far = Window.partitionBy("conv_id", "leaf").orderBy(F.desc("back"))
    placed = _branches(chosen, doubled).join(turns, ["conv_id", "message_id"]).withColumn(
        "start", (F.sum(F.length("turn")).over(so_far) - F.length("turn") + F.col("skipped")).cast("int"))
    threads = placed.groupBy("conv_id", "leaf").agg(
        F.sort_array(F.collect_list(F.struct("start", "turn"))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("learned"), F.struct("start", "length")))).alias("loss"))
    return threads.join(chosen, ["conv_id", "leaf"]).select(
        "conv_id.conv_id", "leaf", "rank", "score",
        F.array_join(F.transform("turns", lambda t: t.turn), "").alias("formatted"), "loss")


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` list of a formatted conversation, escapes undone."""
    parts = F.filter(F.split(formatted, r"\n</turn>\n"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        _role_of(F.substring_index(p.substr(F.lit(len(OPEN) + 1), F.length(p)), ">\n", 1)).alias("role"),
        unescaped(p.substr(F.locate(">\n", p) + 2, F.length(p))).alias("text")))


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, escapes undone, with nothing between.

    Finding a character means counting from the start of a text, so the text
    is first cut into blocks, and each span is looked up in its own blocks.
    """
    def of_span(blocks: Column, span: Column) -> Column:
        first = F.shiftright(span.start, BLOCK_BITS)
        last = F.shiftright(span.start + span.length, BLOCK_BITS)
        near = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return unescaped(near.substr(span.start - F.shiftleft(first, BLOCK_BITS) + 1, span.length))

    blocks = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{1 << BLOCK_BITS}}}+"), F.lit(0))
    return F.element_at(F.transform(F.array(blocks), lambda known: F.array_join(
        F.transform(loss, lambda span: of_span(known, span)), "")), 1)
