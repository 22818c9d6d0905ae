"""Hash trees of documents: equality, places of edits and likeness."""

import random
from collections import Counter
import re

from pyspark.sql import functions as F

from berthwatch.llm import merkle


def compared(spark, pairs):
    rows = [(i, a, b) for i, (a, b) in enumerate(pairs)]
    trees = spark.createDataFrame(rows, "id int, a string, b string").select(
        "id", merkle.tree("a").alias("a"), merkle.tree("b").alias("b")
    )
    found = trees.select(
        "id", (F.col("a.root") == F.col("b.root")).alias("same"), merkle.changes("a", "b").alias("changes"),
        merkle.likeness("a", "b").alias("likeness"),
    )
    return [(r.same, [tuple(c) for c in r.changes], r.likeness) for r in found.orderBy("id").collect()]


def test_roots_tell_texts_apart_and_branches_locate_edits(spark):
    text = "One. Two.\nThree.\n\nFour.\nFive.\n\n\nSix."
    pairs = [
        (text, text), (None, ""), (text.replace("Five", "5"), text), (text, text.replace("\n\n\n", "\n\n")),
        ("New.\n\n" + text, text), (text, text + "\n"), ("a\n\nb", "a\nb"), ("a\r\n\r\nb", "a\n\nb"), ("", "x"), ("é", "É"),
    ]
    found = compared(spark, pairs)
    assert [same for same, _, _ in found] == [True, True] + [False] * 8
    assert [c for _, c, _ in found] == [
        [], [], [(2, 2)], [(2, 2)], [(1, 1)], [(3, 1)], [(1, 1)], [(1, 1)], [(1, 1)], [(1, 1)]
    ]
    assert found[0][2] == found[1][2] == 1.0 and found[8][2] == 0.0


def pieces(text):
    return Counter(p for line in re.findall(r"[^\n]*\n+|[^\n]+", text) for p in re.findall(r"[^.!?]{1,32}[.!?]{0,31}|[.!?]{1,63}", line))


def test_likeness_counts_equal_pieces(spark):
    rng = random.Random(5)
    words = ["sea", "harbour", "crane", "lock", "été", "naïve", "mast.", "keel!", "tide\n"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    pairs = []
    for _ in range(40):
        a, b = text(rng.randint(1, 80)), text(rng.randint(1, 80))
        pairs += [(a, b), (a, a[: len(a) // 2] + b), (a * 3, a)]
    pairs.append(("word " * 20_000, "word " * 15_000 + "x" * 25_000))
    for (a, b), (_, _, likeness) in zip(pairs, compared(spark, pairs)):
        one, two = pieces(a), pieces(b)
        longer = max(sum(map(len, a.split("\0"))), sum(map(len, b.split("\0"))))
        expected = 1.0 if a == b else sum(len(p) * n for p, n in (one & two).items()) / longer
        assert abs(likeness - expected) < 1e-9
