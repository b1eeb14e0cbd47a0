"""Conversations from messages that quote each other, without the quotes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moradia.llm.components import connected_components
from moradia.session import new_run_dir

# Without a repeated group, which Java matches by recursion: long runs of marks would overflow its stack.
_MARKS = r"^[ \t>]*>"


# Messages are ordered within this many spans of time and then across them, so
# a passage that very many wrote or quoted is many tasks' work.
SPANS = 1000


def with_units(messages: DataFrame) -> DataFrame:
    """``messages`` with ``own``, ``quote_levels`` and ``units`` in place of ``text``.

    A line's level is the number of '>' before its text; level 0 is the
    author's own text, which ``own`` holds. Units are what a quote can repeat:
    passages (runs of lines of one level), their paragraphs and their lines,
    and each passage together with the one that it answers. Each is a struct of
    ``level``, ``hash`` and ``size``. Empty lines never split a passage, as mail
    programs often drop their marks.

    Lines and run starts are columns of their own, so that each is computed
    once per message.
    """
    lines = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\r\n|\r|\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", "")).alias("level"),
            F.regexp_replace(line, _MARKS + " ?", "").alias("body"),
        ),
    )
    # Lower case with single spaces, as quoting often wraps lines anew.
    plain = F.transform("lines", lambda line: F.trim(F.regexp_replace(F.lower(line["body"]), r"[\s\p{Z}]+", " ")))
    filled = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("plain", i) != "")

    def heads(new: Callable[[Column], Column]) -> Column:
        """The places in ``levels`` where a run begins, and the end."""
        return F.filter(F.sequence(F.lit(0), F.size("levels")), lambda i: (i == 0) | (i == F.size("levels")) | new(i))

    def runs(starts: str) -> Column:
        return F.transform(
            F.slice(starts, 1, F.size(starts) - 1),
            lambda head, k: F.struct(
                F.get("levels", head).alias("level"),
                F.array_join(F.slice("bodies", head + 1, F.get(starts, k + 1) - head), " ").alias("body"),
            ),
        )

    def turned(i: Column) -> Column:
        return F.get("levels", i) != F.get("levels", i - 1)

    answers = F.transform(
        "passages",
        lambda part, k: F.when(
            (k > 0) & (F.get("passages", k - 1)["level"] == part["level"] + 1),
            F.struct(part["level"].alias("level"), F.concat(F.get("passages", k - 1)["body"], F.lit("\n"), part["body"]).alias("body")),
        ),
    )
    single = F.transform("levels", lambda level, i: F.struct(level.alias("level"), F.get("bodies", i).alias("body")))
    units = F.array_distinct(F.concat("passages", runs("paragraph_heads"), single, F.filter(answers, lambda part: part.isNotNull())))
    return (
        messages.withColumn("lines", lines)
        .withColumn("plain", plain)
        .withColumn("filled", filled)
        .withColumns(
            {
                "levels": F.transform("filled", lambda i: F.get("lines", i)["level"]),
                "bodies": F.transform("filled", lambda i: F.get("plain", i)),
                "own": F.array_join(F.transform(F.filter("lines", lambda line: (line["level"] == 0) & (F.trim(line["body"]) != "")), lambda line: line["body"]), "\n"),
            }
        )
        .withColumn("passage_heads", heads(turned))
        .withColumn("paragraph_heads", heads(lambda i: turned(i) | (F.get("filled", i) != F.get("filled", i - 1) + 1)))
        .withColumn("passages", runs("passage_heads"))
        .withColumn("units", F.transform(units, lambda unit: F.struct(unit["level"], F.unhex(F.md5(unit["body"])).alias("hash"), F.length(unit["body"]).cast("long").alias("size"))))
        .withColumn("quote_levels", F.coalesce(F.array_max("levels"), F.lit(0)))
        .select(*[c for c in messages.columns if c != "text"], "own", "quote_levels", "units")
    )


def latest_writers(units: DataFrame) -> DataFrame:
    """The quoted ``units`` with ``origin``: when and by which message of the channel the unit was last written before."""
    first, last = units.agg(F.min("sent"), F.max("sent")).first()
    width = ((last or 0) - (first or 0)) // SPANS + 1
    units = units.withColumn("span", F.floor((F.col("sent") - F.lit(first or 0)) / F.lit(width)))
    writer = F.when((F.col("level") == 0) & F.col("message_id").isNotNull(), F.struct("sent", "message_id"))
    units = units.withColumn("writer", writer)
    key = ["channel", "hash"]
    within = Window.partitionBy(*key, "span").orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = units.groupBy(*key, "span").agg(F.max("writer").alias("latest")).withColumn("before", F.max("latest").over(across)).drop("latest")
    near = units.withColumn("near", F.max("writer").over(within)).where("level > 0")
    return near.join(spans, [*key, "span"]).withColumn("origin", F.coalesce("near", "before")).where("origin is not null")


def link_quotes(messages: DataFrame) -> DataFrame:
    """One row per message, in reply order: ``conversation_id``, ``message_id``, ``reply_to``, ``quote_levels``, ``sent``, ``role`` and ``text``.

    ``messages`` has ``message_id`` (unique), ``channel``, ``sent`` (a number
    that orders a channel's messages), ``role`` and ``text``; other columns are
    not read. A quoted passage, paragraph or line belongs to the latest earlier
    message of the channel that wrote it as its own text. A message replies to
    one that it quotes at the shallowest level: to the one of which it quotes
    most, and of equals to the latest. A passage quoted together with what it
    answers counts for the message that gave this answer, so a short text that
    many wrote finds its place.
    ``conversation_id`` is the smallest id that replies lead to; in it, every
    message follows the one that it replies to. ``text`` is what the author
    wrote, without quotes. Messages that quote nothing known begin a
    conversation; a null channel is one of its own, and null or empty texts
    have no passages.
    """
    texts = messages.select(
        F.col("message_id").cast("long"),
        # A null channel is not the empty one.
        F.coalesce(F.concat(F.lit("="), F.col("channel").cast("string")), F.lit("")).alias("channel"),
        F.coalesce(F.col("sent").cast("long"), F.lit(0)).alias("sent"),
        F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text"),
    )
    # Parsed once: filters on parsed columns would otherwise repeat the parsing.
    path = new_run_dir(messages.sparkSession, "quotes")
    with_units(texts).write.parquet(path)
    read = messages.sparkSession.read.parquet(path)
    units = read.select("message_id", "channel", "sent", F.explode("units").alias("unit")).select("message_id", "channel", "sent", "unit.*")
    replies = (
        latest_writers(units)
        .groupBy("message_id", "level", "origin")
        .agg(F.sum("size").alias("size"))
        .groupBy("message_id")
        .agg(F.min(F.struct("level", (-F.col("size")).alias("most"), (-F.col("origin.sent")).alias("order"), "origin.message_id")).alias("nearest"))
        .select("message_id", F.col("nearest.message_id").alias("reply_to"))
    )
    edges = replies.select(F.col("message_id").alias("a"), F.col("reply_to").alias("b"))
    conversations = connected_components(edges).select(F.col("node").alias("message_id"), F.col("component").alias("conversation_id"))
    return (
        read.join(replies, "message_id", "left")
        .join(conversations, "message_id", "left")
        .select(
            F.coalesce("conversation_id", "message_id").alias("conversation_id"),
            "message_id",
            "reply_to",
            "quote_levels",
            "sent",
            "role",
            F.col("own").alias("text"),
        )
        .orderBy("conversation_id", "sent", "message_id")
    )
