"""Conversations rebuilt from messages that quote each other.

Quoted passages are parsed with their levels, normalised and hashed, and joined to the messages that last
said them. Each message then answers the one it quotes, loses its quotes and is put below what it answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.llm.texts import ascii_lower
from cuvee.session import checkpoint_root

#: A quoted line: marks, each perhaps after a blank, then what is quoted.
_QUOTE = r"^((?:[ \t]?>)++)[ \t]?(.*)$"
#: Turns of a conversation that are searched together for who said a line.
PART_TURNS = 1024


def quoted_lines(text: Column) -> Column:
    """A message's lines as (level, line): level 0 is its own text, 1 what it quotes, 2 a quote within that."""
    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, _QUOTE, 1)
        level = F.length(F.regexp_replace(marks, "[^>]", ""))
        return F.struct(level.alias("level"), F.when(level > 0, F.regexp_extract(line, _QUOTE, 2)).otherwise(line).alias("line"))

    return F.transform(F.split(F.regexp_replace(text, "\r", ""), "\n", -1), parse)


def passage_key(line: Column) -> Column:
    """A hash of a line that ignores case and white space; null for a line without letters or digits."""
    plain = F.regexp_replace(ascii_lower(line), r"\s+", "")
    return F.when(plain.rlike(r"[\p{L}\p{N}]"), F.xxhash64(plain))


def latest_speakers(lines: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``level`` and ``said_in``, the last earlier turn that said the line, per quoted line.

    ``lines`` has ``conv_id``, ``turn``, ``level`` and ``key``. Turns are searched in parts, and each part starts from
    what the parts before it said last, so a line repeated all through a long conversation is not one task's work.
    """
    marks = lines.groupBy("conv_id", "key", F.floor(F.col("turn") / PART_TURNS).alias("part"), "turn").agg(
        F.max(F.when(F.col("level") == 0, F.col("turn"))).alias("said"),
        F.collect_set(F.when(F.col("level") > 0, F.col("level"))).alias("levels"))
    inside = Window.partitionBy("conv_id", "key", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("conv_id", "key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = marks.groupBy("conv_id", "key", "part").agg(F.max("said").alias("said")).select(
        "conv_id", "key", "part", F.max("said").over(before).alias("said_before"))
    return (marks.withColumn("said", F.max("said").over(inside)).where(F.size("levels") > 0)
            .join(parts, ["conv_id", "key", "part"])
            .select("conv_id", "turn", F.explode("levels").alias("level"), F.coalesce("said", "said_before").alias("said_in"))
            .where("said_in is not null"))


#: Larger than the length of any line of replies.
_BEYOND = 1 << 40


def _climb(nodes: DataFrame, merge: dict[str, Column]) -> DataFrame:
    """Follow ``up`` from every message of a conversation to where it ends, doubling the distance each round.

    ``merge`` says how a column goes on from its value at the message reached, named ``above_...``.
    """
    nodes = nodes.checkpoint()
    while not nodes.where("up is not null").isEmpty():
        above = nodes.select("conv_id", F.col("turn").alias("up"), F.col("up").alias("next"),
                             *(F.col(c).alias(f"above_{c}") for c in merge))
        going, done = nodes.where("up is not null"), nodes.where("up is null")
        going = going.join(above, ["conv_id", "up"]).select(
            "conv_id", "turn", F.col("next").alias("up"), *(value.alias(c) for c, value in merge.items()))
        nodes = done.unionByName(going).checkpoint()
    return nodes.drop("up")


def reply_paths(replies: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``thread`` (the turn that began it) and ``reply_path``, which sorts replies under their message.

    ``replies`` has one row per ``conv_id`` and ``turn``, and ``reply_to``, an earlier turn or null. In the order of paths a
    message is followed by its first reply and all that hangs on it, then by the next reply. A message's first replies in a
    row form a line, and a path only names the lines it passes, so long conversations keep short paths.
    """
    first = replies.where("reply_to is not null").groupBy("conv_id", "reply_to").agg(F.min("turn").alias("first"))
    marked = replies.join(first, ["conv_id", "reply_to"], "left").withColumn("goes_on", F.coalesce(F.col("turn") == F.col("first"), F.lit(False)))
    # where each message stands in its line
    lines = _climb(marked.select(
        "conv_id", "turn", F.when(F.col("goes_on"), F.col("reply_to")).alias("up"),
        F.when(~F.col("goes_on"), F.col("turn")).alias("line"), F.col("goes_on").cast("long").alias("place")),
        {"line": F.col("above_line"), "place": F.col("place") + F.col("above_place")}).checkpoint()
    # lines branch off others: those that leave further down come first
    left = lines.select("conv_id", F.col("turn").alias("reply_to"), F.col("line").alias("up"), F.col("place").alias("left_at"))
    branches = marked.where("not goes_on").select("conv_id", "turn", "reply_to").join(left, ["conv_id", "reply_to"], "left").select(
        "conv_id", "turn", "up", F.when(F.col("up").isNull(), F.array(F.col("turn").cast("long"))).otherwise(
            F.array(_BEYOND - F.col("left_at"), F.col("turn").cast("long"))).alias("path"))
    paths = _climb(branches, {"path": F.concat("above_path", "path")}).select("conv_id", F.col("turn").alias("line"), "path")
    return lines.join(paths, ["conv_id", "line"]).select(
        "conv_id", "turn", F.col("path")[0].alias("thread"), F.concat("path", F.array("place")).alias("reply_path"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """One row per message, each conversation in the order of its replies: ``conv_id``, ``turn``, ``role``, ``reply_to``,
    ``links``, ``depth``, ``text``, ``formatted``, ``thread`` and ``reply_path``.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. ``text`` is what the message itself says
    and ``links`` the turns it quotes, each with its level: for every quoted line, the last earlier turn that said it.
    ``reply_to`` is the turn it answers, the latest of those quoted at the lowest known level; ``depth`` is the deepest
    level quoted. A message that quotes nothing known answers nobody and begins a ``thread``; replies follow what they answer
    (see ``reply_paths``). Quotes are looked up in their own conversation, as turns of others tell no order in time. Null
    texts count as empty; exact repeats of a row are kept and linked alike. Messages without a ``conv_id`` or ``turn`` come
    first and have no links, thread or path.

    Lines are matched by conversation, hash and part of the conversation, so neither a common line nor a very long
    conversation gathers in one task.
    """
    checkpoint_root(messages.sparkSession)
    parsed = messages.select("conv_id", "turn", "role", quoted_lines(F.coalesce(F.col("text"), F.lit(""))).alias("lines"))
    lines = parsed.select("conv_id", "turn", F.explode("lines").alias("x")).select(
        "conv_id", "turn", "x.level", passage_key(F.col("x.line")).alias("key")).where("key is not null")
    links = latest_speakers(lines).groupBy("conv_id", "turn").agg(
        F.array_sort(F.collect_set(F.struct("level", "said_in"))).alias("links"),
        F.max_by("said_in", F.struct(-F.col("level"), "said_in")).alias("reply_to"))
    own = F.trim(F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n"))
    depth = F.array_max(F.transform("lines", lambda x: x["level"]))
    plain = parsed.select("conv_id", "turn", "role", depth.alias("depth"), own.alias("text"))
    known = messages.where("conv_id is not null and turn is not null").select("conv_id", "turn").distinct()
    replies = known.join(links, ["conv_id", "turn"], "left").checkpoint()
    placed = replies.join(reply_paths(replies.select("conv_id", "turn", "reply_to")), ["conv_id", "turn"])
    return plain.join(placed, ["conv_id", "turn"], "left").orderBy("conv_id", "reply_path").select(
        "conv_id", "turn", "role", "reply_to", "links", "depth", "text", "thread", "reply_path",
        F.concat(F.lit("<|"), F.coalesce("role", F.lit("user")), F.lit("|>\n"), "text", F.lit("\n<|end|>\n")).alias("formatted"))
