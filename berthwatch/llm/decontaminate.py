"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every word sequence that occurs in any benchmark item.  A document's words
are streamed through it once; after each word it knows the longest sequence ending there that
some item contains.  Where that reaches a whole window (``window`` words of an item, or all of a
shorter item) the window's words are hit.  The work per document is linear in its length,
however many items there are and however often a passage recurs.

Items are taken in blocks of bounded size, each with its own automaton, so that memory does not
grow with the benchmark.  Documents pass through the blocks one after another in the same task,
without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from berthwatch.llm.tables import arrow_pass

BLOCK_WORDS = 200_000
# Digits, ASCII letters (lower-cased) and all other characters' bytes make words; the rest parts them.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
WORD_TEXT = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"  # the same for strings
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
NEVER = 1 << 62


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class SuffixAutomaton:
    """All word sequences of some items, with the windows that count as a hit."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int):
        self.go: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        windows: dict[int, set[tuple[int, str | None]]] = {}
        items = [(name, w) for name, w in items if w]
        for _, sequence in items:
            state = 0
            for word in sequence:
                state = self._extend(state, word)
        for name, sequence in items:
            size, state = min(window, len(sequence)), 0
            for i, word in enumerate(sequence):
                state = self.go[state][word]
                if i + 1 >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    windows.setdefault(at, set()).add((size, name))
        # Per state: the shortest window among the suffixes it stands for, and all of those windows.
        self.least = [NEVER] * len(self.go)
        self.windows: list[tuple] = [()] * len(self.go)
        self.above = [0] * len(self.go)
        for at in sorted(range(1, len(self.go)), key=self.length.__getitem__):
            up = self.link[at]
            own = windows.get(at)
            self.windows[at] = tuple(own) if own else ()
            self.above[at] = up if self.windows[up] else self.above[up]
            self.least[at] = min([self.least[up], *(size for size, _ in own or ())])

    def _state(self, go: dict[bytes, int], link: int, length: int) -> int:
        self.go.append(go)
        self.link.append(link)
        self.length.append(length)
        return len(self.go) - 1

    def _target(self, state: int, word: bytes) -> int:
        """Where ``word`` leads from ``state``, split off if it also stands for longer sequences."""
        to = self.go[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        twin = self._state(dict(self.go[to]), self.link[to], self.length[state] + 1)
        self.link[to] = twin
        while state != -1 and self.go[state].get(word) == to:
            self.go[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.go[last]:
            return self._target(last, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last != -1 and word not in self.go[last]:
            self.go[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._target(last, word)
        return new

    def match(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Hit spans (first word, word after the last), in order and apart, and the items hit."""
        go, link, length, least = self.go, self.link, self.length, self.least
        spans: list[tuple[int, int]] = []
        names: set[str | None] = set()
        state = matched = 0
        for i, word in enumerate(text):
            to = go[state].get(word)
            if to is None:
                while state and word not in go[state]:
                    state = link[state]
                to, matched = go[state].get(word, 0), length[state]
                matched = matched + 1 if to else 0
            else:
                matched += 1
            state = to
            if matched >= least[state]:
                longest, at = 0, state
                while at:
                    for size, name in self.windows[at]:
                        if size <= matched:
                            names.add(name)
                            longest = max(longest, size)
                    at = self.above[at]
                spans.append((i + 1 - longest, i + 1))
        return merged(spans), names


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` less the spans of words, with what stands between the words of a span."""
    places = [m.span() for m in WORD.finditer(text)]
    keep, at = [], 0
    for start, end in spans:
        keep.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*keep, text[at:]])


def automata(items: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[SuffixAutomaton]:
    """One automaton for each run of items with up to BLOCK_WORDS words, and one at least."""
    block, size = [], 0
    rows = items.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary"))
    for name, text in rows.toLocalIterator():
        found = words(bytes(text) if text is not None else None)
        if block and size + len(found) > BLOCK_WORDS:
            yield SuffixAutomaton(block, window)
            block, size = [], 0
        block.append((name, found))
        size += len(found)
    yield SuffixAutomaton(block, window)


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """``docs`` with a struct column ``overlap``, which replaces one of the same name.

    Its fields: ``n_words``; ``spans``, the hit words as (first, after_last) word positions, in
    order and apart; ``items``, the ids (as text, in order) of items with an occurring window;
    ``rest``, the text without its hit spans, NULL where nothing was hit.  A NULL text has no
    words.  Repeated items count once by id; items without an id are matched but not named.
    """
    others = [c for c in docs.columns if c != "overlap"]
    overlap = StructType.fromDDL(
        "n_words long, spans array<struct<first: int, after_last: int>>, items array<string>, rest binary"
    )
    packed = docs.select(
        F.struct(*others).alias("row"),
        F.col(text_col).cast("binary").alias("text"),
        F.lit(None).cast(overlap).alias("overlap"),
    )
    schema = StructType([*packed.schema.fields[:2], StructField("overlap", overlap)])
    context = docs.sparkSession.sparkContext
    for automaton in automata(items, item_id_col, item_text_col, window):
        packed = arrow_pass(packed, _block_pass(context.broadcast(automaton)), schema)
    return packed.select("row.*", "overlap")


def _block_pass(automaton):
    def run(batches):
        for b in batches:
            found = []
            for text, before in zip(b.column(1).to_pylist(), b.column(2).to_pylist()):
                own = words(text)
                spans, names = automaton.value.match(own)
                names.discard(None)
                if before:
                    spans = merged([*spans, *((s["first"], s["after_last"]) for s in before["spans"])])
                    names.update(before["items"])
                found.append(
                    {
                        "n_words": len(own),
                        "spans": [{"first": s, "after_last": e} for s, e in spans],
                        "items": sorted(names),
                        "rest": without(text, spans) if spans else None,
                    }
                )
            yield {"row": b.column(0), "text": b.column(1), "overlap": found}

    return run


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    max_coverage: float = 0.5,
    window: int = 10,
    item_text_col: str = "text",
    **options,
) -> DataFrame:
    """``docs`` without benchmark text.

    Documents of whose words more than the share ``max_coverage`` is hit are dropped; in others
    the hit spans are cut out of the text.  Documents without a hit stay exactly as they are.
    Items shorter than ``window`` words may be everyday phrases: they count towards a document's
    share, but are not cut out of it.
    """
    options |= {"window": window, "item_text_col": item_text_col}
    found = find_overlaps(docs, items, text_col, **options)
    hit = F.aggregate(
        "overlap.spans", F.lit(0).cast("long"), lambda n, s: n + (s["after_last"] - s["first"])
    )
    kept = found.where(hit <= F.col("overlap.n_words") * max_coverage).select(*docs.columns)
    long_items = items.where(F.regexp_count(F.col(item_text_col).cast("string"), F.lit(WORD_TEXT)) >= window)
    text = F.coalesce(F.col("overlap.rest").cast("string"), F.col(text_col))
    return find_overlaps(kept, long_items, text_col, **options).withColumn(text_col, text).select(*docs.columns)
