"""Rebuild conversations from messages that quote each other.

Mail and forum replies repeat what they answer, marked by ">" once for each
level.  Quoted passages are matched by hash with what messages of the same
conversation wrote themselves, which gives each message the one it answers.
The result has every message once, without quotes, in order of replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.sources.store import materialize

MARKS = r"^(?:>[ \t]?)+"
BLOCK = 256
STRETCH = 4096


def _same(text: Column) -> Column:
    """Hash of a passage that survives new line breaks, spacing and case."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")))


def _passages(messages: DataFrame) -> DataFrame:
    """Consecutive lines of one quote level, as one row with the hash of the whole and of its longest line."""
    lines = messages.select("message", "conv_id", "turn", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    marks = F.regexp_extract("text", MARKS, 0)
    lines = lines.withColumns({"level": F.length(F.regexp_replace(marks, "[^>]", "")), "text": F.trim(F.substring(F.col("text"), F.length(marks) + 1, F.length("text")))})
    in_order = Window.partitionBy("message").orderBy("line")
    begins = F.coalesce(F.lag("level").over(in_order) != F.col("level"), F.lit(True))
    lines = lines.withColumn("begins", begins.cast("int")).withColumn("passage", F.sum("begins").over(in_order))
    return (lines.where("text <> ''").groupBy("message", "conv_id", "turn", "passage", "level")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "text"))), lambda x: x["text"]), "\n").alias("text"),
                 F.max_by("text", F.struct(F.length("text"), F.col("text"))).alias("longest")))


def _threads(messages: DataFrame) -> DataFrame:
    """First message (root) and depth of every message, from conv_id, turn and reply_to.

    Most messages answer the one right before them.  Such runs are followed at
    once, within blocks of BLOCK turns so that long conversations spread over
    tasks.  Only the heads of runs then look up their threads, and each round
    doubles how far they see.
    """
    block = Window.partitionBy("conv_id", F.floor(F.col("turn") / BLOCK)).orderBy("turn")
    row = F.row_number().over(block)
    heads_run = ~F.coalesce(F.col("reply_to") == F.lag("turn").over(block), F.lit(False))
    runs = messages.withColumns({"row": row, "heads_run": heads_run})
    head = F.max(F.when(F.col("heads_run"), F.struct("row", "turn"))).over(block)
    runs = materialize(runs.withColumn("head", head).select(
        "conv_id", "turn", "reply_to", F.col("head.turn").alias("head"), (F.col("row") - F.col("head.row")).alias("steps")), "runs")

    heads = runs.where("turn = head")
    first = heads.where("reply_to IS NULL").select("conv_id", "turn", F.col("turn").alias("root"), F.lit(0).alias("depth"), F.lit(True).alias("done"))
    answered = runs.select("conv_id", F.col("turn").alias("reply_to"), F.col("head").alias("root"), (F.col("steps") + 1).alias("depth"))
    climbing = materialize(heads.where("reply_to IS NOT NULL").select("conv_id", "turn", "reply_to").join(answered, ["conv_id", "reply_to"])
                           .select("conv_id", "turn", "root", "depth", F.lit(False).alias("done")), "threads")
    found = first
    while not climbing.isEmpty():  # heads that have found their first message leave
        above = found.unionByName(climbing).select("conv_id", F.col("turn").alias("root"), F.col("root").alias("next"),
                                                F.col("depth").alias("more"), F.col("done").alias("last"))
        moved = materialize(climbing.drop("done").join(above, ["conv_id", "root"]).select(
            "conv_id", "turn", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), F.col("last").alias("done")), "threads")
        found, climbing = found.unionByName(moved.where("done")), moved.where("NOT done")
    found = found.select("conv_id", F.col("turn").alias("head"), "root", "depth")
    return runs.join(found, ["conv_id", "head"]).select("conv_id", "turn", "root", (F.col("steps") + F.col("depth")).alias("depth"))


def _latest_writers(written: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each quoted text, the latest earlier turn of the conversation that wrote it.

    Texts such as "yes" may be written very often, so they are compared within
    stretches of turns, and one row for each stretch tells what came before.
    """
    writer = F.when(F.col("conv_id").isNotNull(), F.col("turn"))
    texts = written.select("conv_id", "turn", "same").distinct().withColumn("writer", writer).unionByName(quotes, allowMissingColumns=True)
    texts = texts.withColumn("stretch", F.floor(F.col("turn") / STRETCH))
    key = ["conv_id", "same", "stretch"]
    earlier = Window.partitionBy(*key).orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("conv_id", "same").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = texts.groupBy(*key).agg(F.max("writer").alias("last")).withColumn("before", F.max("last").over(before))
    found = texts.withColumn("near", F.max("writer").over(earlier)).where("message IS NOT NULL")
    return found.join(stretches.where("before IS NOT NULL"), key, "left").withColumn("origin", F.coalesce("near", "before"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Order the messages of every conversation by who answers whom, without quotes.

    `messages` has conv_id, turn, role and text.  A quoted passage belongs
    to the latest earlier message of the conversation that wrote it; where a
    quote was cut, its longest line decides.  A message answers the latest message it quotes
    at the lowest level.  Returns one row per message: conv_id, root_turn (the
    first message of its thread), depth, turn, reply_to, role, text, n_quotes
    and n_linked.  Sorting by conv_id, root_turn, turn gives the conversations.

    Messages without text, turn or conversation are kept and answer nothing.
    Repeated rows are kept and linked alike.
    """
    messages = materialize(messages.select("conv_id", "turn", "role", "text").withColumn("message", F.monotonically_increasing_id()), "messages")
    passages = materialize(_passages(messages), "passages")
    written = passages.where("level = 0")
    lines = written.select("conv_id", "turn", F.explode(F.split("text", "\n")).alias("text"))
    written = written.select("conv_id", "turn", "text").unionByName(lines).withColumn("same", _same(F.col("text")))
    hashed = lambda whole, text: F.struct(F.lit(whole).alias("whole"), _same(F.col(text)).alias("same"))
    quotes = passages.where("level > 0").select("message", "passage", "level", "conv_id", "turn",
                                                  F.inline(F.array(hashed(True, "text"), hashed(False, "longest"))))
    origin = F.coalesce(F.max(F.when(F.col("whole"), F.col("origin"))), F.max("origin"))
    found = _latest_writers(written, quotes).groupBy("message", "passage", "level").agg(origin.alias("origin"))
    best = F.max(F.when(F.col("origin").isNotNull(), F.struct(-F.col("level"), "origin")))
    replies = found.groupBy("message").agg(best.alias("best"), F.count("*").alias("n_quotes"), F.count("origin").alias("n_linked"))
    linked = materialize(messages.join(replies, "message", "left").select(
        "conv_id", "turn", "role", "text", F.col("best.origin").alias("reply_to"),
        F.coalesce("n_quotes", F.lit(0)).alias("n_quotes"), F.coalesce("n_linked", F.lit(0)).alias("n_linked")), "linked-messages")

    up = _threads(linked.where("turn IS NOT NULL").groupBy("conv_id", "turn").agg(F.max("reply_to").alias("reply_to")))
    own_text = F.btrim(F.regexp_replace("text", r"(?m)^>.*(?:\n|\z)", ""), F.lit(" \t\r\n"))
    return linked.join(up, ["conv_id", "turn"], "left").select(
        "conv_id", F.coalesce("root", "turn").alias("root_turn"), F.coalesce("depth", F.lit(0)).alias("depth"), "turn", "reply_to",
        "role", own_text.alias("text"), "n_quotes", "n_linked")
