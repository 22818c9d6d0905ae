"""Token counts by greedy longest match, in one pass over each word's characters.

Word-piece segmentation takes the longest vocabulary piece at the start of a word, then the
longest continuing piece, and so on.  The automaton here is a trie of all pieces with failure
links: where a character cannot extend the current match, the link leads to the rest that the
pieces so far leave over, and the number of pieces completed on the way was computed beforehand.
So a word costs time linear in its length, and no piece is ever built.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from berthwatch.llm.tables import arrow_pass

REMEMBERED_WORDS = 500_000
WORD_START = "▁"


def read_pieces(path: str) -> tuple[list[str], list[str]]:
    """Pieces that start a word and pieces that continue one, from a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    ]
    starts = [p[1:] for p in pieces if p.startswith(WORD_START) and WORD_START not in p[1:] and len(p) > 1]
    return starts, [p for p in pieces if WORD_START not in p]


def read_fallbacks(path: str) -> dict[str, bool]:
    """Which of ``PieceCounter``'s fallbacks a SentencePiece model file has pieces for."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    return {
        "lone_start": any(model.id_to_piece(i) == WORD_START for i in range(size)),
        "byte_pieces": sum(model.is_byte(i) for i in range(size)) == 256,
    }


class PieceCounter:
    """Counts greedy longest-match pieces of words.

    With ``lone_start`` a word that no starting piece fits begins with the bare word-start piece,
    and continuing pieces follow.  With ``byte_pieces`` a character that no piece fits counts as
    one piece for each of its UTF-8 bytes.
    """

    START, INSIDE = 0, 1  # roots: at the start of a word, and after a piece

    def __init__(
        self,
        starts: Iterable[str],
        continuing: Iterable[str],
        lone_start: bool = False,
        byte_pieces: bool = False,
    ):
        self.byte_pieces = byte_pieces
        self.go: list[dict[str, int]] = [{}, {}]
        whole = set()
        for root, pieces in ((self.START, starts), (self.INSIDE, continuing)):
            for piece in pieces:
                node = root
                for c in piece:
                    if c not in self.go[node]:
                        self.go.append({})
                        self.go[node][c] = len(self.go) - 1
                    node = self.go[node][c]
                whole.add(node)
        if byte_pieces:  # every character can then follow a piece
            for c in {c for follow in self.go for c in follow}.difference(self.go[self.INSIDE]):
                self.go.append({})
                self.go[self.INSIDE][c] = len(self.go) - 1
        self.fail: list[int | None] = [None] * len(self.go)
        self.popped = [0] * len(self.go)
        if lone_start:
            self.fail[self.START], self.popped[self.START] = self.INSIDE, 1
        level = [self.START, self.INSIDE]
        while level:  # breadth first, as links lead to shorter matches
            below = []
            for parent in level:
                for c, node in self.go[parent].items():
                    below.append(node)
                    if node in whole:
                        self.fail[node], self.popped[node] = self.INSIDE, 1
                        continue
                    if byte_pieces and parent == self.INSIDE:
                        self.fail[node], self.popped[node] = self.INSIDE, len(c.encode())
                        continue
                    count, at = self.popped[parent], self.fail[parent]
                    while at is not None and c not in self.go[at]:
                        count += self.popped[at]
                        at = self.fail[at]
                    if at is not None:
                        self.fail[node], self.popped[node] = self.go[at][c], count
            level = below

    def count(self, word: str) -> int | None:
        """Pieces of ``word``; None if the vocabulary cannot spell it."""
        node, count = self.START, 0
        for c in word:
            while c not in self.go[node] and self.fail[node] is not None:
                count += self.popped[node]
                node = self.fail[node]
            if c in self.go[node]:
                node = self.go[node][c]
            elif self.byte_pieces and node == self.INSIDE:
                count += len(c.encode())
            else:
                return None
        while node > self.INSIDE:
            if self.fail[node] is None:
                return None
            count += self.popped[node]
            node = self.fail[node]
        return count


def count_tokens(
    docs: DataFrame,
    starts: Iterable[str],
    continuing: Iterable[str],
    text_col: str = "text",
    **fallbacks: bool,
) -> DataFrame:
    """``docs`` with a struct column ``tokens``: n_words, n_tokens, n_unknown.

    Words stand between white space; ``fallbacks`` are those of ``PieceCounter``.  A word that the vocabulary cannot spell counts as one
    token and as unknown.  NULL and empty texts have zero of each.  The column replaces one of
    the same name.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(starts, continuing, **fallbacks))

    def run(batches):
        known: dict[str, int | None] = {}
        for b in batches:
            found = []
            for text in b.column(1).to_pylist():
                words = text.split() if text else []
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                for word in set(words).difference(known):
                    known[word] = counter.value.count(word)
                counts = [known[w] for w in words]
                unknown = counts.count(None)
                total = sum(c for c in counts if c) + unknown
                found.append({"n_words": len(words), "n_tokens": total, "n_unknown": unknown})
            yield {"row": b.column(0), "tokens": found}

    others = [c for c in docs.columns if c != "tokens"]
    packed = docs.select(F.struct(*others).alias("row"), F.col(text_col).cast("string").alias("text"))
    counts = StructType([StructField(n, LongType()) for n in ("n_words", "n_tokens", "n_unknown")])
    schema = StructType([packed.schema["row"], StructField("tokens", counts)])
    return arrow_pass(packed, run, schema).select("row.*", "tokens")
