"""Conversations from messages that quote each other.

Replies in mail and forums repeat what they answer, line by line behind ``>``, and quotes nest.
Each message is cut into passages of equal quote depth.  A passage is normalised and hashed whole, by
paragraph and by line, so a reply may quote all of a message, wrap it anew, pick one line or answer
between the lines.  Each quoted piece is joined to the latest earlier message that wrote it, and the
message that wrote at least half of a passage is its source.  The source of the shallowest quote
is the message replied to.  Following these links to their start gives the conversation and the
reply depth; the text is returned without its quotes.

All steps are DataFrame operations.  Pieces are sorted over all tasks in ranges of equal size, so one
that very many messages share is spread too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berthwatch.llm.tables import delete, saved, written
from berthwatch.operators.sequence import dense_sequence

MARKS = r"^(?:[ \t]?>)+[ \t]?"
WHOLE = 1000  # share of a passage that is all of it


def passages(text: str | Column) -> Column:
    """Runs of lines with the same quote depth, in order: array<struct<depth, text>>."""
    text = F.col(text) if isinstance(text, str) else text
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), r"\r\n|\r|\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"[ \t]", "")).alias("depth"),
            F.regexp_replace(line, MARKS, "").alias("text"),
        ),
    )
    # Arrays are bound by transforms over one element, so that each is computed once.
    return F.flatten(F.transform(F.array(lines), _runs))


def _runs(lines: Column) -> Column:
    starts = F.filter(
        F.sequence(F.lit(0), F.size(lines) - 1),
        lambda i: (i == 0) | (F.get(lines, i)["depth"] != F.get(lines, i - 1)["depth"]),
    )

    def cut(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: F.struct(
                F.get(lines, start)["depth"].alias("depth"),
                F.array_join(
                    F.transform(
                        F.slice(lines, start + 1, F.coalesce(F.get(starts, i + 1), F.size(lines)) - start),
                        lambda line: line["text"],
                    ),
                    "\n",
                ).alias("text"),
            ),
        )

    return F.flatten(F.transform(F.array(starts), cut))


def normalised(text: Column) -> Column:
    """Lower case, white space and line breaks made one blank: what re-wrapping a quote leaves alone."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _pieces(messages: DataFrame) -> DataFrame:
    """(id, depth, digest, share): every passage, paragraph and line, with its share of the passage."""
    runs = messages.select("id", F.explode("passages").alias("run")).select("id", "run.depth", "run.text")
    text = F.col("text")
    cut = F.flatten(F.array(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, "\n")))

    def sized(pieces: Column) -> Column:
        # The first piece is the whole passage.
        return F.transform(pieces, lambda p: F.struct(p.alias("text"), F.length(F.get(pieces, 0)).alias("size")))

    every = F.flatten(F.transform(F.array(F.transform(F.array_distinct(cut), normalised)), sized))
    pieces = runs.select("id", "depth", F.explode(every).alias("piece")).where("piece.text != ''")
    share = F.floor(F.length("piece.text") * WHOLE / F.col("piece.size"))
    return pieces.groupBy("id", "depth", F.xxhash64("piece.text").alias("digest")).agg(F.max(share).alias("share"))


def _sources(pieces: DataFrame) -> DataFrame:
    """Quoted ``pieces`` (id, depth, share) with ``source``: the latest earlier id that wrote the same."""
    wrote = F.when(F.col("depth") == 0, F.col("id"))
    # Partitions follow digest and id, so their numbers cut a common digest into ranges of ids.
    spread = pieces.withColumn("wrote", wrote).repartitionByRange("digest", "id")
    both = saved(spread.withColumn("range", F.spark_partition_id()), "pieces")
    within = Window.partitionBy("digest", "range").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    near = both.withColumn("near", F.max("wrote").over(within)).where("depth > 0")
    ranges = both.groupBy("digest", "range").agg(F.max("wrote").alias("wrote"))
    before = Window.partitionBy("digest").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ranges.select("digest", "range", F.max("wrote").over(before).alias("earlier"))
    return near.join(earlier, ["digest", "range"]).select(
        "id", "depth", "share", F.coalesce("near", "earlier").alias("source")
    )


def reply_links(messages: DataFrame) -> DataFrame:
    """(id, parent) of each message (id, passages) that quotes an earlier one.

    Where several messages wrote what is quoted at one depth, the one that wrote most of it is the
    parent, and of equals the latest.  A source that wrote less than half of a passage, such as
    only its greeting, does not count.
    """
    found = _sources(_pieces(messages)).where(F.col("source").isNotNull())
    shares = found.groupBy("id", "depth", "source").agg(F.sum("share").alias("share"))
    best = F.max_by("source", F.struct(-F.col("depth"), F.col("share"), F.col("source")))
    return shares.where(F.col("share") >= WHOLE // 2).groupBy("id").agg(best.alias("parent"))


def _roots(links: DataFrame) -> DataFrame:
    """(id, root, depth) of every message with a parent, by doubling the steps taken each time."""
    # Parents have smaller ids, so every chain ends, at a message without a parent.
    first = links.select("id", F.col("parent").alias("root"), F.lit(1).alias("depth"), F.lit(True).alias("open"))
    steps, folder = written(first, "replies")
    while steps.where("open").limit(1).count():
        onward = steps.select(
            F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more")
        )
        moved = steps.where("open").join(onward, "root", "left").select(
            "id",
            F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("open"),
        )
        done = folder
        steps, folder = written(moved.unionByName(steps.where("not open")), "replies")
        delete(links.sparkSession, done)
    return steps.drop("open")


def conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """``messages`` in reply order, with their quotes removed.

    Adds conversation_id (the id of the first message), position (from 0, by id), parent_id (NULL
    where nothing earlier is quoted) and depth (replies since the first message); columns of
    these names are replaced.  Ids are integers that grow with time.  Of rows with the same id one
    is kept, the one with the smallest text; rows without an id are left out.  A NULL or
    empty text starts a conversation of its own.
    """
    ours = ("conversation_id", "position", "parent_id", "depth")
    row = F.struct(*[c for c in messages.columns if c not in ours])
    one = (
        messages.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), row.alias("row"))
        .groupBy("id")
        .agg(F.min_by("row", F.coalesce("text", F.lit(""))).alias("row"))
    )
    parsed = saved(one.withColumn("passages", passages(F.col(f"row.`{text_col}`"))), "messages")
    links = saved(reply_links(parsed), "reply-links")
    placed = parsed.join(links, "id", "left").join(_roots(links), "id", "left")
    own = F.transform(F.filter("passages", lambda p: p["depth"] == 0), lambda p: p["text"])
    clean = F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")
    numbered = dense_sequence(
        placed.select(
            "id",
            F.coalesce("root", "id").alias("conversation_id"),
            F.col("parent").alias("parent_id"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            F.col("row").withField(text_col, clean).alias("row"),
        ),
        "conversation_id",
        "id",
        "position",
    )
    return numbered.select("conversation_id", "position", "parent_id", "depth", "row.*")
