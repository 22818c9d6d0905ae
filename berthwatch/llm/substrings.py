"""Repeated passages by content-defined chunking.

A gear rolling hash runs over a text's bytes, and a word end where the hash is small is a cut.
Cuts depend on the last bytes only, so the same passage is cut alike in every text, and an
insertion moves no cut but those beside it.  Start and end of a text are cuts too, and where no cut
comes for ``MAX_GAP`` words, as in lists that repeat one line, cuts are made at that distance.

A chunk starts at a cut and ends at the first cut at least ``min_words`` words on; its length varies
with the content.  One more chunk ends with the text.  Chunks with the same digest are the same
passage: all but the first occurrence (smallest id, then position) are repeats.

Whole copies are found from ``min_words`` words on.  A passage inside other text is found if it
holds a chunk whole, which with the defaults is nearly certain from 50 words on.  Texts that share
fewer than ``min_words`` words in a row are never touched.  In scripts without spaces, and in other
runs of over ``LONG`` bytes, every ``PER_WORD`` bytes count as a word and any character may end in a cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from berthwatch.llm.tables import arrow_pass, saved, texts

WINDOW = 16  # bytes that the hash remembers; a power of two
GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)
MAX_GAP = 32  # words without a cut
LONG = 30  # bytes from which on a word is taken for unspaced text
PER_WORD = 6
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte: sum of GEAR[byte] << age over the last WINDOW bytes."""
    found, span = GEAR[data], 1
    while span < WINDOW:
        older = np.zeros_like(found)
        older[span:] = found[:-span] << np.uint32(span)
        found = found + older
        span *= 2
    return found


def _ends(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes that may end a chunk, the length up to each (PER_WORD a word) and which lie within a word."""
    blank = SPACE[data]
    last = np.flatnonzero(~blank & np.append(blank[1:], True))
    first = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    beyond = np.maximum(last - first + 1 - LONG, 0)
    length = np.cumsum(beyond + PER_WORD)
    if not beyond.any():
        return last, length, np.zeros(len(last), bool)
    # Every byte beyond the LONG-th of its word, less the word's last one and those inside a character.
    word = np.repeat(np.arange(len(last)), beyond)
    deep = np.arange(len(word)) - (np.cumsum(beyond) - beyond)[word] + 1
    at = first[word] + LONG - 1 + deep
    able = at < last[word]
    able[able] = data[at[able] + 1] & 0xC0 != 0x80
    word, deep, at = word[able], deep[able], at[able]
    ends = np.concatenate([last, at])
    order = np.argsort(ends, kind="stable")
    every = np.concatenate([length, length[word] - beyond[word] + deep])
    return ends[order], every[order], order >= len(last)


def chunks(text: bytes | None, min_words: int, one_in: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Start byte, end byte and digest of each chunk of a text."""
    data = np.frombuffer(text or b"", np.uint8)
    filled = np.flatnonzero(~SPACE[data])
    if not len(filled):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), []
    ends, length, inside = _ends(data)
    small = (1 << 32) // one_in
    cut = np.flatnonzero(gear_hashes(data)[ends] < np.where(inside, small // 4, small))
    cut = np.unique(np.append(cut, len(ends) - 1))
    # Lengths up to each cut, the text's start included, and further cuts where they lie far apart.
    up_to, gap = np.append(0, length[cut]), MAX_GAP * PER_WORD
    wide = np.flatnonzero(np.diff(up_to) > gap)
    if len(wide):
        goals = np.concatenate([np.arange(up_to[i] + gap, up_to[i + 1], gap) for i in wide])
        cut = np.unique(np.append(cut, np.searchsorted(length, goals)))
        up_to = np.append(0, length[cut])
    goal = np.searchsorted(up_to, up_to + min_words * PER_WORD)
    opens = np.flatnonzero(goal < len(up_to))
    closes = goal[opens]
    if len(opens) and closes[-1] < len(up_to) - 1:
        opens, closes = np.append(opens, opens[-1]), np.append(closes, len(up_to) - 1)
    begin = np.append(-1, ends[cut])[opens] + 1
    start, end = filled[np.searchsorted(filled, begin)], ends[cut[closes - 1]] + 1
    return start, end, [xxhash.xxh64_intdigest(text[s:e]) for s, e in zip(start.tolist(), end.tolist())]


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 25, one_in: int = 4
) -> DataFrame:
    """(id, start, end, first_id) for each passage that an earlier text, or the same one, holds.

    ``start`` and ``end`` are byte positions in the UTF-8 text; passages of a row are apart.
    ``first_id`` is the smallest id among the first occurrences.  Rows with a NULL id take no
    part.  NULL, empty and short texts have no passage.  Of whole copies the smallest id stays;
    repeated rows of one id and text are one occurrence.  An id should stand for one text: spans do
    not say which of several texts they lie in.
    """

    def run(batches):
        for b in batches:
            found = [chunks(t, min_words, one_in) for t in b.column(1).to_pylist()]
            yield {
                id_col: b.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f[2]) for f in found]))),
                "start": np.concatenate([f[0] for f in found]),
                "end": np.concatenate([f[1] for f in found]),
                "digest": np.array([d for f in found for d in f[2]], np.uint64).view(np.int64),
                "again": [a for f in found for a in _seen_before(*f)],
            }

    schema = StructType(
        [
            docs.schema[id_col],
            StructField("start", IntegerType()),
            StructField("end", IntegerType()),
            StructField("digest", LongType()),
            StructField("again", BooleanType()),
        ]
    )
    rows = texts(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    every = saved(arrow_pass(rows, run, schema), "chunks")
    shared = (
        every.groupBy("digest")
        .agg(F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    again = every.join(shared, "digest").where(F.col("again") | (F.col(id_col) != F.col("first_id")))
    return _joined(again.select(id_col, "start", "end", "first_id"), id_col)


def _seen_before(starts: np.ndarray, ends: np.ndarray, digests: list[int]) -> list[bool]:
    """Whether the same chunk ended earlier in the text; one that overlaps its first occurrence is part of it."""
    first: dict[int, int] = {}
    return [first.setdefault(d, e) <= s for s, e, d in zip(starts.tolist(), ends.tolist(), digests)]


def _joined(spans: DataFrame, id_col: str) -> DataFrame:
    """Spans of an id that overlap or have one blank between them made one; a text has few enough to sort in one task."""
    order = Window.partitionBy(id_col).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = (F.col("start") > F.coalesce(before + 1, F.lit(-1))).cast("int")
    return (
        spans.withColumn("opens", opens)
        .withColumn("passage", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(id_col, "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_id").alias("first_id"))
        .drop("passage")
    )


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """``docs`` with every repeated passage cut out of the text; other texts stay as they are.

    Texts are told apart by id and content, so rows that share an id, or have none, each get their
    own cuts.  Of several copies the one with the smallest id stays, one without an id before all.
    """
    own = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    named = docs.select(own.alias("_own"), F.col(text_col).alias("_whole"))
    passages = repeated_passages(named, "_own", "_whole", **options)
    cuts = passages.groupBy(F.col("_own").alias("_cut_own")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts")
    )
    whole = F.col(text_col).cast("binary")
    kept = F.aggregate(
        "_cuts",
        F.struct(F.lit(0).alias("at"), F.lit("").cast("binary").alias("text")),
        lambda done, cut: F.struct(
            cut["end"].alias("at"),
            F.concat(done["text"], F.substring(whole, done["at"] + 1, cut["start"] - done["at"])).alias("text"),
        ),
        lambda done: F.concat(done["text"], F.substring(whole, done["at"] + 1, F.length(whole))).cast("string"),
    )
    return (
        docs.join(cuts, own == F.col("_cut_own"), "left")
        .withColumn(text_col, F.when(F.col("_cuts").isNull(), F.col(text_col)).otherwise(kept))
        .select(*docs.columns)
    )
