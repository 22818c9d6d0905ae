"""Language-model scores from a hashed maximum-entropy model.

The model gives every token a probability from what stands before it:

    P(word | before) = P(class of word | before) * P(word | class, before)

The first factor is a softmax over few classes whose weights are looked up by features of the
context: the previous word, the one before it (a skip feature) and both together (a bigram),
hashed into a fixed number of rows.  The second leads through a binary tree of the class's words
and is the product of one logistic choice a node.  Each choice starts from the counts below the
node and is moved by weights of the same features, hashed together with the node.

The ``head`` most frequent words are put into classes by their letters.  All rarer words form one
more class, whose tree ends at families of words with the same ending; within a family a word has
its smoothed share, and so has a word never seen.  All words known and one unknown a family add up
to a probability of 1.

Training is spread over the cluster.  In every round each task follows the gradient over its own
documents from the common weights; the changes, weighted by how often each feature occurred, are
averaged and sent out again.  The weights have a fixed size; word counts cover all
training documents and stay distributed, and only the head is ever sent to tasks.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field, replace
from heapq import heapify, heappop, heappush
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from berthwatch.llm.tables import arrow_pass, saved, texts

END = b""  # stands for the end of a text; words are never empty
HEAD = 16_384
CLASSES = 24
ROWS = 1 << 14  # of the hashed bigram feature
ROUNDS = 2
CHUNK = 1 << 15  # tokens handled at once
RATE = 0.5  # of learning the choices within classes
CELLS = 1 << 19  # weights of the choices within classes
FAMILIES = 251  # of rarer words, at most
FAMILY_WORDS = 1_000  # that a family has on average, at least
SLAB = 2_048  # rows of class weights that travel together
CELL_SLAB = 1 << 16  # weights of choices that travel together
COUNTED_WORDS = 1_000_000
FAN_IN = 128  # changes added up in one go; three times over, that serves two million tasks


def digest(word: bytes) -> int:
    """A word's key in the tables of rarer words."""
    return xxhash.xxh64_intdigest(word)


def family(word: bytes, families: int) -> int:
    """The family of a rarer word, by its last two bytes; ``_family`` is the same as a column."""
    return crc32(word[-2:]) % families


def _family(word: str, families: int) -> Column:
    return F.crc32(F.substring(word, -2, 2)) % families


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word binary, n) over all texts, lower-cased in ASCII; the empty word counts the texts' ends."""

    def run(batches):
        found: Counter[bytes] = Counter()
        for b in batches:
            for text in b.column(0).to_pylist():
                found.update((text or b"").lower().split())
                found[END] += 1
            if len(found) > COUNTED_WORDS:
                yield {"word": list(found), "n": list(found.values())}
                found.clear()
        yield {"word": list(found), "n": list(found.values())}

    rows = docs.select(F.col(text_col).cast("binary"))
    counted = arrow_pass(rows, run, StructType.fromDDL("word binary, n long"))
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def letter_classes(words: list[bytes], weights: np.ndarray, classes: int) -> np.ndarray:
    """A class below ``classes`` for each word: k-means over its hashed letter pairs."""
    shape = np.zeros((len(words), 256), np.float32)
    for i, word in enumerate(words):
        padded = b"^" + word + b"$"
        for pair in zip(padded, padded[1:]):
            shape[i, (pair[0] * 31 + pair[1] * 7) % 256] += 1
    shape /= np.linalg.norm(shape, axis=1, keepdims=True)
    centres = shape[np.linspace(0, len(words) - 1, min(classes, len(words))).astype(int)]
    near, pull = np.zeros(len(words), np.int64), np.sqrt(weights).astype(np.float32)
    for _ in range(12):
        near = (shape @ centres.T).argmax(axis=1)
        sums = np.where(near == np.arange(len(centres))[:, None], pull, np.float32(0)) @ shape
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-9), centres)
    return near


@dataclass
class Paths:
    """Each leaf's way through the tree of its class: the nodes and the log odds of the side taken."""

    starts: np.ndarray  # of each leaf in the other arrays, and their length
    nodes: np.ndarray
    sides: np.ndarray  # 1 or -1
    odds: np.ndarray


def class_trees(sizes: np.ndarray, classes: np.ndarray) -> Paths:
    """A Huffman tree for each class, so that frequent leaves take few choices."""
    above, joint = {}, count(len(sizes))
    for own in range(int(classes.max()) + 1):
        heap = [(float(sizes[i]), int(i)) for i in np.flatnonzero(classes == own)]
        heapify(heap)
        while len(heap) > 1:
            (small, one), (large, other), node = heappop(heap), heappop(heap), next(joint)
            above[one] = (node, 1, np.log(small / large))
            above[other] = (node, -1, np.log(large / small))
            heappush(heap, (small + large, node))
    starts, steps = [0], []
    for at in range(len(sizes)):
        while at in above:
            steps.append(above[at])
            at = steps[-1][0]
        starts.append(len(steps))
    nodes, sides, odds = np.array(steps, float).reshape(-1, 3).T
    return Paths(np.array(starts), nodes.astype(np.uint32), sides.astype(np.float32), odds.astype(np.float32))


@dataclass
class Model:
    """What tasks need: the head's words, all classes and their trees, and the weights.

    Leaves of the trees are the head's words, then the families of rarer words.
    """

    words: list[bytes]
    counts: np.ndarray
    rooms: np.ndarray  # of each family: its tokens, one more for each word, and one unknown
    classes: np.ndarray  # of each leaf; the last one is the rarer words'
    paths: Paths
    tokens: int  # in training
    known: int  # distinct tokens in training
    weights: np.ndarray  # of classes
    cells: np.ndarray  # weights of the choices within classes
    index: dict[bytes, int] = field(default_factory=dict)

    @classmethod
    def untrained(cls, words: list[bytes], counts: np.ndarray, rooms: np.ndarray, tokens: int, known: int) -> Model:
        """A model that knows the counts and nothing of the context."""
        near = letter_classes(words, counts, CLASSES) if words else np.zeros(0, np.int64)
        own = int(near.max(initial=-1)) + 1
        sizes, classes = np.append(counts + 1, rooms), np.append(near, np.full(len(rooms), own))
        weights = np.zeros((2 * (len(words) + 2) + ROWS + 1, own + 1), np.float32)
        share = np.bincount(near, counts, minlength=own + 1)
        share[own] = tokens - counts.sum()
        weights[-1] = np.log((share + 1) / (share + 1).sum())
        paths = class_trees(sizes, classes)
        return cls(words, counts, rooms, classes, paths, tokens, known, weights, np.zeros(CELLS, np.float32))

    @property
    def rare(self) -> int:
        """The id of the first family of words outside the head."""
        return len(self.words)

    def shares(self) -> np.ndarray:
        """log10 of what a rarer word's smoothed count is divided by, negative; 0 for head words."""
        return np.append(np.zeros(len(self.words)), -np.log10(self.rooms))

    def read(self, batch: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, list[list[bytes]]]:
        """Token ids of all texts in a row, each text's number of tokens, and its rarer words."""
        if not self.index:
            self.index.update(zip(self.words, count()))
        get, rare = self.index.get, self.rare
        ids, sizes, outside = [], [], []
        for text in batch:
            words = (text or b"").lower().split()
            words.append(END)
            own = [get(w, rare) for w in words]
            ids.append(np.array(own, np.int32))
            sizes.append(len(own))
            outside.append([w for w, i in zip(words, own) if i == rare])
        every = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        every[every == rare] += np.array([family(w, len(self.rooms)) for own in outside for w in own], np.int32)
        return every, np.array(sizes, np.int64), outside

    def features(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What stands before each token, one row a feature.

        The first four are rows of the class weights: previous, skip, bigram and constant, in which all
        rarer words look alike.  The last three are the contexts of choices within classes: previous,
        skip and bigram, with rarer words told apart by family.
        """
        before = len(self.classes)  # stands before a text's first word
        starts = np.cumsum(sizes) - sizes
        one = np.append(before, ids[:-1]).astype(np.int64)[: len(ids)]
        one[starts] = before
        two = np.append(before, one[:-1])[: len(ids)]
        two[starts] = before
        rough = np.append(np.minimum(np.arange(before), self.rare), self.rare + 1)
        last, skip, width = rough[one], rough[two], self.rare + 2
        mixed = ((last * 0x9E3779B1 + skip * 0x85EBCA77) >> 7) % ROWS
        classes = last, width + skip, 2 * width + mixed, np.full_like(one, 2 * width + ROWS)
        return np.stack([*classes, one, before + 1 + two, (before + 1) * (2 + one) + two])

    def class_chances(self, active: np.ndarray) -> np.ndarray:
        logits = self.weights[active[0]]
        for rows in active[1:4]:
            logits += self.weights[rows]
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def choices(self, ids: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All choices that lead to the tokens within their classes.

        Returns each token's number of choices and, per choice, the place in ``paths``, the log odds
        of the side taken in this context, and the cells that had a say, one row a feature.
        """
        first = self.paths.starts[ids]
        sizes = self.paths.starts[ids + 1] - first
        at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        nodes = self.paths.nodes[at] * np.uint32(0x85EBCA6B)
        cells = np.empty((3, len(at)), np.uint32)
        for found, rows in zip(cells, active[4:]):
            np.bitwise_xor(np.repeat(rows.astype(np.uint32) * np.uint32(0x9E3779B1), sizes), nodes, out=found)
            found ^= found >> np.uint32(15)
            found *= np.uint32(0x2C1B3C6D)
            found >>= np.uint32(13)  # leaves a number below CELLS
        moved = self.cells[cells[0]] + self.cells[cells[1]] + self.cells[cells[2]]
        return sizes, at, self.paths.odds[at] + self.paths.sides[at] * moved, cells

    def word_chances(self, ids: np.ndarray, active: np.ndarray) -> np.ndarray:
        """log10 P(leaf | its class, context) of each token."""
        sizes, _, odds, _ = self.choices(ids, active)
        total = np.append(0.0, np.cumsum(np.log1p(np.exp(-odds)), dtype=float))
        ends = np.cumsum(sizes)
        return (total[ends - sizes] - total[ends]) / np.log(10)

    def learn_choices(self, ids: np.ndarray, active: np.ndarray, seen: np.ndarray) -> None:
        """One gradient step of the choices within classes; ``seen`` counts how often each cell had a say."""
        _, at, odds, cells = self.choices(ids, active)
        error = self.paths.sides[at] / (1 + np.exp(odds))
        times = np.bincount(cells.ravel(), minlength=CELLS)
        self.cells += RATE * np.bincount(cells.ravel(), np.tile(error, 3), CELLS) / (times + 8)
        seen += times

    def learn(self, ids: np.ndarray, active: np.ndarray, seen: np.ndarray) -> None:
        """One gradient step of the classes; ``seen`` counts how often each row was active."""
        error = self.class_chances(active)
        error[np.arange(len(ids)), self.classes[ids]] -= 1
        for rows in active[:4]:
            short = rows - rows.min()
            order = np.argsort(short.astype(np.min_scalar_type(short.max())), kind="stable")  # radix sort up to 16 bits
            in_order = rows[order]
            first = np.flatnonzero(np.append(True, in_order[1:] != in_order[:-1]))
            own, times = in_order[first], np.diff(first, append=len(rows)).astype(np.float32)
            self.weights[own] -= np.add.reduceat(error[order], first, axis=0) / (times + 8)[:, None]
            seen[own] += times


def _slabs(model: Model) -> list[tuple[str, slice]]:
    """The parts in which the weights travel: the table and its rows."""
    heights = {"weights": SLAB, "cells": CELL_SLAB}
    return [(name, slice(s, s + n)) for name, n in heights.items() for s in range(0, len(getattr(model, name)), n)]


def _add_averages(changes: DataFrame, model: Model) -> None:
    """Add the weighted mean of all tasks' changes (slab, part, seen, change), summed as a tree."""
    kind = "slab long, part long, seen binary, change binary"

    def add(table: pa.Table) -> pa.Table:
        seen = sum(np.frombuffer(x, np.float32) for x in table["seen"].to_pylist())
        change = sum(np.frombuffer(x, np.float32) for x in table["change"].to_pylist())
        return pa.table(
            {"slab": table["slab"][:1], "part": table["part"][:1], "seen": [seen.tobytes()], "change": [change.tobytes()]}
        )

    summed = changes
    for _ in range(3):
        up = summed.withColumn("part", F.floor(F.col("part") / FAN_IN))
        summed = up.groupBy("slab", "part").applyInArrow(add, kind)
    slabs = _slabs(model)
    for row in summed.toLocalIterator():
        name, at = slabs[row["slab"]]
        own = getattr(model, name)[at]
        seen = np.frombuffer(row["seen"], np.float32).reshape(-1, *[1] * (own.ndim - 1))
        own += np.frombuffer(row["change"], np.float32).reshape(own.shape) / np.maximum(seen, 1)


def _most_frequent(counts: DataFrame, head: int) -> list[Row]:
    """The ``head`` most frequent words; tasks send little more than those to be ranked."""
    level = F.floor(F.log2("n") * 16)
    least, words = 0, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        least, words = row["level"], words + row["count"]
        if words >= head:
            break
    return counts.where(level >= least).orderBy(F.desc("n"), "word").limit(head).collect()


def train(
    docs: DataFrame, counts: DataFrame, text_col: str = "text", head: int = HEAD, rounds: int = ROUNDS
) -> Model:
    """A model of the texts of ``docs``, whose ``counts`` come from ``word_counts``.

    Each round covers its own share of the documents, so all of them are learnt from once.  With
    no documents the model knows only the unknown word.
    """
    families = min(max((counts.count() - head) // FAMILY_WORDS, 1), FAMILIES)
    totals = counts.groupBy(_family("word", families).alias("family")).agg(F.sum("n").alias("n"), F.count("n").alias("known")).collect()
    top = _most_frequent(counts, head)
    words, sizes = [bytes(r["word"]) for r in top], np.array([r["n"] for r in top], float)
    rooms = np.ones(families)
    for row in totals:
        rooms[row["family"]] += row["n"] + row["known"]
    np.subtract.at(rooms, np.array([family(w, families) for w in words], int), sizes + 1)
    model = Model.untrained(words, sizes, rooms, sum(r["n"] for r in totals), sum(r["known"] for r in totals))

    context = docs.sparkSession.sparkContext
    for turn in range(rounds):
        sent = context.broadcast(model)

        def run(batches, sent=sent):
            common = sent.value
            mine = replace(common, weights=common.weights.copy(), cells=common.cells.copy())
            seen = {"weights": np.zeros(len(mine.weights), np.float32), "cells": np.zeros(CELLS, np.float32)}
            for b in batches:
                texts_ = b.column(0).to_pylist()
                for at in range(0, len(texts_), 256):
                    ids, lengths, _ = mine.read(texts_[at : at + 256])
                    active = mine.features(ids, lengths)
                    for start in range(0, len(ids), CHUNK):
                        some = ids[start : start + CHUNK], active[:, start : start + CHUNK]
                        mine.learn(*some, seen["weights"])
                        mine.learn_choices(*some, seen["cells"])
            change = {
                "weights": (mine.weights - common.weights) * seen["weights"][:, None],
                "cells": (mine.cells - common.cells) * seen["cells"],
            }
            slabs = _slabs(mine) if seen["weights"].any() else []
            yield {
                "slab": list(range(len(slabs))),
                "part": [TaskContext.get().partitionId()] * len(slabs),
                "seen": [seen[name][at].tobytes() for name, at in slabs],
                "change": [change[name][at].tobytes() for name, at in slabs],
            }

        text = F.col(text_col).cast("binary")
        own_docs = docs.where(F.pmod(F.xxhash64(text_col), F.lit(rounds)) == turn).select(text)
        changes = arrow_pass(own_docs, run, StructType.fromDDL("slab long, part long, seen binary, change binary"))
        _add_averages(changes, model)
        sent.unpersist()
    return model


def score(
    docs: DataFrame, model: Model, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: id, n_tokens, n_known, base_score and score (log10 probabilities).

    ``base_score`` is the text's probability by add-one smoothed word counts alone, ``score`` the
    model's.  A NULL text counts as empty and has one token, its end.  Ids may repeat or be NULL.

    Head words are scored where the text is read.  Each rarer word meets its count in a join, in
    which no word is frequent.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = sent.value
        shares = model.shares()
        known = np.append(np.log10(model.counts + 1.0), np.zeros(len(model.rooms)))
        number = count(TaskContext.get().partitionId() << 40)
        for b in batches:
            every = b.column(1).to_pylist()
            for at in range(0, len(every), 256):
                ids, sizes, outside = model.read(every[at : at + 256])
                active = model.features(ids, sizes)
                chance = np.concatenate(
                    [
                        np.log10(
                            model.class_chances(active[:, s : s + CHUNK])[
                                np.arange(len(ids[s : s + CHUNK])), model.classes[ids[s : s + CHUNK]]
                            ]
                        )
                        + model.word_chances(ids[s : s + CHUNK], active[:, s : s + CHUNK])
                        for s in range(0, len(ids), CHUNK)
                    ]
                )
                starts = np.cumsum(sizes) - sizes
                rows = [next(number) for _ in sizes]
                rare = np.array([len(w) for w in outside])
                yield {
                    "row": rows,
                    id_col: b.column(0).slice(at, len(rows)),
                    "rare": [None] * len(rows),
                    "n_tokens": sizes,
                    "n_head": sizes - rare,
                    "base": np.add.reduceat(known[ids], starts),
                    "model": np.add.reduceat(chance + shares[ids], starts),
                }
                words = [digest(w) for own in outside for w in own]
                nothing = [None] * len(words)
                yield {
                    "row": np.repeat(rows, rare),
                    id_col: pa.nulls(len(words), b.column(0).type),
                    "rare": np.array(words, np.uint64).view(np.int64),
                    "n_tokens": nothing, "n_head": nothing, "base": nothing, "model": nothing,
                }

    fields = StructType.fromDDL("row long, rare long, n_tokens long, n_head long, base double, model double")
    schema = StructType([docs.schema[id_col], *fields.fields])
    found = saved(arrow_pass(texts(docs, id_col, text_col), run, schema), "scored-texts")
    rare = (
        found.where(F.col("rare").isNotNull())
        .select("row", "rare")
        .join(counts.select(F.col("digest").alias("rare"), "n"), "rare")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gained"))
    )
    more, gained = F.coalesce("more", F.lit(0)), F.coalesce("gained", F.lit(0.0))
    room = float(np.log10(model.tokens + model.known + 1))
    return (
        found.where(F.col("rare").isNull())
        .join(rare, "row", "left")
        .select(
            id_col,
            "n_tokens",
            (F.col("n_head") + more).alias("n_known"),
            (F.col("base") + gained - F.col("n_tokens") * room).alias("base_score"),
            (F.col("model") + gained).alias("score"),
        )
    )


def train_and_score(
    docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", head: int = HEAD
) -> DataFrame:
    """``score`` of all ``docs`` by a model of those where ``learn_from`` holds, with ``train_tokens``."""
    training = docs.where(learn_from)
    keyed = arrow_pass(word_counts(training, text_col), _with_digest, StructType.fromDDL("word binary, n long, digest long"))
    counts = saved(keyed, "word-counts")
    model = train(training, counts, text_col, head)
    return score(docs, model, counts, id_col, text_col).withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def _with_digest(batches):
    for b in batches:
        keys = np.array([digest(w) for w in b.column(0).to_pylist()], np.uint64).view(np.int64)
        yield {"word": b.column(0), "n": b.column(1), "digest": keys}
