"""Rebuilds conversations from messages that quote each other.

A mail reply repeats what it answers behind ``>`` signs, one more for every
level. Each quoted line is a passage: it is normalised, hashed and traced to the
latest message before the quotation that wrote it. The message that most of the outermost quotation
comes from is the one replied to. Following these links up gives each message
its conversation; quotations and the lines that announce them are then dropped.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefare.sources.workspace import stored

QUOTE_SIGNS = r"^\s*((?:>\s?)+)"
_BREAK = r"(?:\r\n|\r|\n)"
#: A line that announces a quotation, which follows after two empty lines at most.
ANNOUNCEMENT = (
    r"(?i)(?:^|(?<=[\r\n]))[ \t]*(?:on|am|le|el)\b[^\r\n]{0,200}\b(?:wrote|schrieb|écrit|escribió)\b[^\r\n]{0,80}:"
    rf"[ \t]*{_BREAK}(?=(?:[ \t]*{_BREAK}){{0,2}}[ \t]*>)"
)


def quoted_lines(text: Column) -> Column:
    """The lines of ``text`` as structs: level (number of quote signs), line and passage.

    Lines that announce a quotation are left out.
    ``passage`` is the hash of the line's letters and digits in lower case, null if it has none.
    """

    def line(x: Column) -> Column:
        plain = F.regexp_replace(x, QUOTE_SIGNS, "")
        words = F.trim(F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}]+", " "))
        signs = F.regexp_replace(F.regexp_extract(x, QUOTE_SIGNS, 1), r"\s", "")
        return F.struct(
            F.length(signs).alias("level"),
            plain.alias("line"),
            F.when(words != "", F.xxhash64(words)).alias("passage"),
            F.length(words).alias("size"),
        )

    return F.transform(F.split(F.regexp_replace(text, ANNOUNCEMENT, ""), _BREAK), line)


def _traced(lines: DataFrame) -> DataFrame:
    """The quotations among ``lines`` with their ``writer``: at and message_id, null if unknown.

    ``lines`` have passage, at, writes, message_id, level and size. Sorted by passage
    and time they are cut into blocks of like size, so a common line is spread over
    many tasks. Writers are looked up within a block; what a passage brings along from
    earlier blocks matters only for the few passages that reach across a border.
    """
    # At equal times quotations come first, so that they meet earlier writers alone.
    ranged = lines.repartitionByRange("passage", "at", "writes", "message_id")
    lines = stored(ranged.withColumn("block", F.spark_partition_id()), "passages")
    writer = F.when(F.col("writes"), F.struct("at", "message_id"))
    start = Window.unboundedPreceding

    across = lines.groupBy("block").agg(F.max("passage").alias("passage")).select("passage").distinct()
    latest = lines.join(F.broadcast(across), "passage", "left_semi").groupBy("passage", "block")
    blocks = Window.partitionBy("passage").orderBy("block").rowsBetween(start, -1)
    brought = latest.agg(F.max(writer).alias("latest")).select(
        "passage", "block", F.max("latest").over(blocks).alias("brought")
    )

    before = Window.partitionBy("block", "passage").orderBy("at", "writes", "message_id").rowsBetween(start, -1)
    found = lines.withColumn("writer", F.last(writer, ignorenulls=True).over(before)).where("not writes")
    return found.join(F.broadcast(brought), ["passage", "block"], "left").select(
        "message_id", "level", "size", F.coalesce("writer", "brought").alias("writer")
    )


def _climbed(replies: DataFrame) -> DataFrame:
    """Each message's topmost ancestor and its distance, doubling the distance every round."""
    reach = replies.checkpoint()
    while True:
        top = reach.select(
            F.col("message_id").alias("top"), F.col("up").alias("next"), F.col("depth").alias("more")
        )
        joined = reach.join(top, reach["up"] == top["top"], "left")
        if joined.where("next is not null").isEmpty():
            return reach
        depth = F.col("depth") + F.coalesce("more", F.lit(0))
        reach = joined.select("message_id", F.coalesce("next", "up").alias("up"), depth.alias("depth"))
        reach = reach.checkpoint()


def conversations(messages: DataFrame) -> DataFrame:
    """One row per row of ``messages`` (thread, message_id, sent_at, text), in reply order.

    Returns conversation_id, message_id, reply_to, depth, sent_at and ``text``
    without quotations. Quotations are looked for within a ``thread``, which may be
    the same for all. A conversation is named after its first message; a message
    comes after the one it replies to. Messages that quote nothing known, or have
    no id, text or time, start a conversation of their own. Of several messages
    that wrote a quoted line, the latest before the quotation counts. ``message_id``
    is of any orderable type; rows that share one are parts of one message, sent at
    the time of the first.
    """
    messages = messages.select("thread", "message_id", "sent_at", "text")
    timed = messages.where("message_id is not null and sent_at is not null")
    parts = timed.groupBy("message_id").agg(F.min("sent_at").alias("first"), F.count(F.lit(1)).alias("parts"))
    # Stored, so that Spark knows how few they are.
    parts = stored(parts.where("parts > 1").select("message_id", "first"), "message-parts")
    lines = timed.select(
        "thread", "message_id", "sent_at", F.explode(quoted_lines(F.col("text"))).alias("part")
    )
    lines = lines.select("thread", "message_id", "sent_at", "part.*").where("passage is not null")
    lines = lines.select(
        F.xxhash64("thread", "passage").alias("passage"),
        "message_id",
        "sent_at",
        (F.col("level") == 0).alias("writes"),
        "level",
        "size",
    )
    lines = lines.join(parts, "message_id", "left").withColumn("at", F.coalesce("first", "sent_at"))
    origins = (
        _traced(lines.drop("first", "sent_at"))
        .where("writer is not null")
        .groupBy("message_id", "writer")
        .agg(F.min("level").alias("level"), F.sum("size").alias("size"))
    )
    nearest = F.max(F.struct(-F.col("level"), "size", "writer")).alias("best")
    replies = origins.groupBy("message_id").agg(nearest).select(
        "message_id", F.col("best.writer.message_id").alias("reply_to")
    )
    replies = replies.checkpoint()
    tops = _climbed(replies.select("message_id", F.col("reply_to").alias("up"), F.lit(1).alias("depth")))

    own = F.filter(quoted_lines(F.col("text")), lambda x: x["level"] == 0)
    said = F.array_join(F.transform(own, lambda x: x["line"]), "\n")
    return (
        messages.join(replies, "message_id", "left")
        .join(tops, "message_id", "left")
        .select(
            F.coalesce("up", "message_id").alias("conversation_id"),
            "message_id",
            "reply_to",
            F.coalesce("depth", F.lit(0)).alias("depth"),
            "sent_at",
            F.regexp_replace(said, r"^\s+|\s+$", "").alias("text"),
        )
        .orderBy("conversation_id", "sent_at", "message_id")
    )
