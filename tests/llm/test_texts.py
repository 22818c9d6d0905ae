"""Decontamination, language identification, token counts and language-model scores."""

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from berthwatch.llm import decontaminate, language, maxent, wordpiece

DOCS = "doc_id long, text string, overlap string, tokens string, language string"


def brute_force_overlap(text, items, window):
    split = lambda t: [  # only ASCII letters are lower-cased
        w.encode().lower() for w in re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", t or "")
    ]
    own = split(text)
    hit, names = set(), set()
    for name, item in items:
        words = split(item)
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            for i in range(len(own) - size + 1):
                if own[i : i + size] == words[at : at + size]:
                    hit.update(range(i, i + size))
                    names.add(str(name))
    return len(own), sorted(hit), sorted(names)


def test_overlap_equals_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    draw = lambda n: " ".join(rng.choices(["a", "b", "c", "é", "7"], k=n))  # few words, many repeats
    items = [(i, draw(rng.randint(1, 14))) for i in range(25)] + [(90, None), (91, "..."), (3, "C, b; A")]
    items = [(i, t) for i, t in items if t is None or len(t.split()) > 3 or i in (3, 91)]
    docs = [(i, draw(rng.randint(0, 60)).upper().replace(" ", rng.choice([" ", "-", "\n"]))) for i in range(40)]
    docs += [(100, None), (101, ""), (102, docs[0][1])]
    frame = spark.createDataFrame([(*d, None, None, None) for d in docs], DOCS)
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: brute_force_overlap(t, items, 6) for i, t in docs}
    for block_words in (decontaminate.BLOCK_WORDS, 20):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
        for r in decontaminate.find_overlaps(frame, bench, window=6).collect():
            hit = [i for s in r.overlap.spans for i in range(s["first"], s["after_last"])]
            assert (r.overlap.n_words, hit, r.overlap["items"]) == expected[r.doc_id]


def test_spans_go_and_clean_texts_stay(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before, it! ({passage.upper()}) and after."), (2, "clean  text\n"), (3, passage), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    found = {r.doc_id: r.text for r in decontaminate.decontaminate(docs, bench, max_coverage=0.8).collect()}
    assert found == {1: "Before, it! () and after.", 2: "clean  text\n", 4: None}
    strict = decontaminate.decontaminate(docs, bench, max_coverage=0.0)
    assert {r.doc_id for r in strict.collect()} == {2, 4}
    assert decontaminate.decontaminate(docs, bench.limit(0)).count() == 4


def test_held_out_languages_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    own_part = language.held_out("doc_id", 5, 0)
    found = language.identify(docs, language.learn(docs.where(~own_part)))
    right = found.where(own_part).agg(F.avg((F.col("language.lang") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_texts_without_letters_have_no_language(spark):
    model = {"aa": b"aba abba baab " * 40, "bb": b"xyx xyyx yxxy " * 40}
    rows = [(1, "abba aba baab aba abba"), (2, "XYX xyyx yxxy xyx"), (3, None), (4, ""), (5, "12 .. 3"), (6, "xyx yxxy " * 9000)]
    docs = spark.createDataFrame([(*r, "o", "t", "l") for r in rows], DOCS)
    found = {r.doc_id: r.language for r in language.identify(docs, model).collect()}
    assert [found[i].lang for i in range(1, 7)] == ["aa", "bb", "und", "und", "und", "bb"]
    assert not found[3].accepted and found[1].accepted and all(0 <= f.margin <= 1 for f in found.values())
    assert language.identify(docs, {}).where("language.lang = 'und'").count() == 6
    assert language.learn(docs.limit(0).withColumn("lang", F.lit("x"))) == {}


def test_piece_counts_equal_a_word_piece_tokenizer(spark):
    from tokenizers import Tokenizer, models

    starts, continuing = wordpiece.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    names = ["[UNK]", *starts, *("##" + p for p in continuing)]
    known = Tokenizer(
        models.WordPiece({p: i for i, p in enumerate(names)}, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    rng = random.Random(2)
    letters = "etaonihsrdlu" * 3 + "cmfgypwbvk.,-'éßüñ字"
    tested = ["".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(3000)] + ["a" * 5000, "\x01x"]
    counter = wordpiece.PieceCounter(starts, continuing)
    for word in tested:
        tokens = known.encode(word).tokens
        assert counter.count(word) == (None if tokens == ["[UNK]"] else len(tokens)), word
    rows = [(1, " ".join(tested[:50])), (2, None), (3, ""), (4, "\x01x the")]
    docs = spark.createDataFrame([(*r, "o", "t", "l") for r in rows], DOCS)
    found = {r.doc_id: tuple(r.tokens) for r in wordpiece.count_tokens(docs, starts, continuing).collect()}
    assert found[2] == found[3] == (0, 0, 0) and found[4] == (2, 2, 1)
    assert found[1][0] == 50 and found[1][1] == sum(counter.count(w) or 1 for w in tested[:50])


def test_small_automata_follow_longest_match():
    counter = wordpiece.PieceCounter(["a", "abcdx"], ["b", "c", "cdy", "dz", "d"])
    assert [counter.count(w) for w in ("abcdz", "abcdx", "abcdy", "abcd", "ax", "")] == [4, 1, 3, 4, None, 0]


def test_words_without_a_starting_piece_are_spelled_out():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    starts, continuing = wordpiece.read_pieces(path)
    counter = wordpiece.PieceCounter(starts, continuing, **wordpiece.read_fallbacks(path))
    assert counter.count("2024-05-04") == 11

    def plain(word):
        """Longest match by trying every length."""
        at = next((n for n in range(len(word), 0, -1) if word[:n] in first), 0)
        count = 1
        while at < len(word):
            size = next((n for n in range(len(word) - at, 0, -1) if word[at : at + n] in later), 0)
            count += 1 if size else len(word[at].encode())
            at += size or 1
        return count

    rng = random.Random(4)
    first, later = set(starts), set(continuing)
    for _ in range(2000):
        word = "".join(rng.choices("etaonihsr019-ñçß字語\x01😀", k=rng.randint(1, 12)))
        assert counter.count(word) == plain(word), word
    first, later = {"a", "abcdx", "éb"}, {"b", "cdy", "dz"}  # some characters only occur within pieces
    small = wordpiece.PieceCounter(first, later, lone_start=True, byte_pieces=True)
    for _ in range(2000):
        word = "".join(rng.choices("abcdxyzé字", k=rng.randint(1, 9)))
        assert small.count(word) == plain(word), word


def log_base(texts, text):
    from collections import Counter

    split = lambda t: [*(t or "").lower().split(), None]  # the end counts as a token
    seen = Counter(w for t in texts for w in split(t))
    room = np.log10(sum(seen.values()) + len(seen) + 1)
    return sum(np.log10(seen[w] + 1) - room for w in split(text))


def test_scores(spark):
    rng = random.Random(6)
    kinds = [["the", "cat", "sat", "on", "mats"], ["le", "chat", "est", "sur", "lit"]]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=40)) + f" rare{i % 50}") for i in range(400)]
    rows += [(1000, None), (1001, ""), (1005, "never seen"), (1003, rows[0][1]), (None, rows[1][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    training = F.coalesce(F.col("doc_id") % 5 != 0, F.lit(False))
    found = maxent.train_and_score(docs, training, head=12).collect()
    texts = [t for i, t in rows if i is not None and i % 5]
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for i, text in rows:
        assert abs(by_id[i].base_score - log_base(texts, text)) < 1e-6
    assert (by_id[1000].n_tokens, by_id[1005].n_tokens, by_id[1005].n_known) == (1, 3, 1)
    held_out = [r for r in found if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 5 == 0]
    assert sum(r.score for r in held_out) > 0.85 * sum(r.base_score for r in held_out)
    assert maxent.train_and_score(docs, F.lit(False)).count() == len(rows)


def test_chances_of_all_words_add_up_to_one(spark, monkeypatch):
    monkeypatch.setattr(maxent, "FAMILY_WORDS", 4)
    rows = [(i, f"a b c d{i} e{i % 3}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts = maxent.word_counts(docs)
    model = maxent.train(docs, counts, head=5)
    seen = {bytes(r.word): r.n for r in counts.collect()}
    ids, sizes, _ = model.read([b"a b"])
    active = model.features(ids, sizes)[:, 1:2]
    leaves = np.arange(len(model.classes))
    in_class = 10 ** model.word_chances(leaves, np.repeat(active, len(leaves), axis=1))
    chance = model.class_chances(active)[0][model.classes] * in_class
    rare = np.ones(len(model.rooms))
    assert len(rare) == 8
    for w, n in seen.items():
        if w not in model.index:
            rare[maxent.family(w, len(rare))] += n + 1
    head, families = chance[: model.rare].sum(), (chance * 10 ** model.shares())[model.rare :]
    assert abs(head + (families * rare).sum() - 1) < 1e-5


def test_the_word_within_its_class_depends_on_the_context(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(f"a{k} b{k}" for k in rng.choices(range(60), k=200))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    model = maxent.train(docs, maxent.word_counts(docs), head=100)  # some words stay outside the head
    usual = " ".join(f"a{k} b{k}" for k in range(60)).encode()
    swapped = " ".join(f"a{k} b{(k + 1) % 60}" for k in range(60)).encode()
    chances = []
    for text in (usual, swapped):
        ids, sizes, _ = model.read([text])
        chances.append(model.word_chances(ids, model.features(ids, sizes))[1:-1:2].mean())
    assert chances[0] > chances[1] + 0.3
