"""Conversations from mail-like messages that quote what they answer.

Lines that start with `>` quote an earlier message; each further `>` is one level deeper. Quoted lines are normalised and
hashed, and matched with the latest earlier message of the same conversation that has the line as its own text. The
message that most of the outermost quoted lines come from is the one answered. Quotes are then taken out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARKS = r"^[\x20\t]*+(?:>[\x20\t]*+)++"


def quote_level(line: Column) -> Column:
    """How many quote marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))


def passage_hash(line: Column) -> Column:
    """Hash of a line without quote marks, letter case and differences in white space."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"\s+", " "))))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Find what each message answers: conv_id, turn, reply_to (a turn, or null if it quotes nothing known).

    A line counts once per message. If two messages gave equally many quoted lines, the later one is answered.
    """
    lines = messages.select("conv_id", "turn", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("conv_id", "turn", quote_level(F.col("line")).alias("level"), passage_hash(F.col("line")).alias("passage"))
    lines = lines.where((F.col("level") < 2) & (F.col("passage") != F.xxhash64(F.lit("")))).distinct()
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    source = F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier)
    quoted = lines.withColumn("source", source).where("level = 1 and source is not null")
    counted = quoted.groupBy("conv_id", "turn", "source").agg(F.count("*").alias("n"))
    return counted.groupBy("conv_id", "turn").agg(F.max_by("source", F.struct("n", "source")).alias("reply_to"))


def threads(links: DataFrame) -> DataFrame:
    """Follow reply_to to each message's first ancestor: conv_id, turn, thread, depth.

    Steps double on each pass, and messages that have arrived take no further part.
    """
    first = F.col("reply_to").isNull()
    paths = links.select("conv_id", "turn", F.coalesce("reply_to", "turn").alias("thread"), F.when(first, 0).otherwise(1).alias("depth"), first.alias("arrived"))
    paths = paths.checkpoint()
    done, moving = paths.where("arrived"), paths.where("not arrived")
    while not moving.isEmpty():
        above = done.unionByName(moving).select(
            "conv_id", F.col("turn").alias("thread"), F.col("thread").alias("up"), F.col("depth").alias("more"), F.col("arrived").alias("ends")
        )
        moved = moving.join(above, ["conv_id", "thread"]).select(
            "conv_id", "turn", F.col("up").alias("thread"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("arrived")
        ).checkpoint()
        done, moving = done.unionByName(moved.where("arrived")), moved.where("not arrived")
    return done.drop("arrived")


def reply_conversations(messages: DataFrame) -> DataFrame:
    """Turn quoting messages (conv_id, turn, role, text; other columns are ignored) into conversations without quotes.

    Returns one row per message: conv_id, thread (the turn that opened it), position (from 0; every message stands after
    the one it answers), turn, reply_to, depth, role, text (own lines only). Rows without conv_id or turn cannot be placed
    and are left out; of rows that repeat a conv_id and turn the first by role and text counts. A null text counts as
    empty.
    """
    messages = messages.where("conv_id is not null and turn is not null").groupBy("conv_id", F.col("turn").cast("long").alias("turn"))
    messages = messages.agg(F.min(F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))).alias("m"))
    messages = messages.select("conv_id", "turn", F.nullif("m.role", F.lit("")).alias("role"), "m.text").checkpoint()
    links = messages.select("conv_id", "turn").join(link_quotes(messages), ["conv_id", "turn"], "left").checkpoint()
    own = F.filter(F.split("text", "\n"), lambda line: quote_level(line) == 0)
    placed = messages.join(links, ["conv_id", "turn"]).join(threads(links), ["conv_id", "turn"])
    position = F.row_number().over(Window.partitionBy("conv_id", "thread").orderBy("turn")) - 1
    return placed.select("conv_id", "thread", position.alias("position"), "turn", "reply_to", "depth", "role", F.trim(F.array_join(own, "\n")).alias("text"))
