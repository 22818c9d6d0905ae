"""SimHash groups and repeated passages against plain definitions, with odd rows."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from berthwatch.llm import simhash, substrings

DOCS = "doc_id long, text string, fingerprint string, component_id long"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two  three\tTWO three one two"
    grams = ["one two three", "two three two", "three two three", "two three one", "three one two"]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) % (1 << 64) == expected
    assert simhash.fingerprint(b"Two words") % (1 << 64) == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def test_links_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        centre = rng.getrandbits(64)
        for _ in range(6):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    signed = sorted(int(np.uint64(v).astype(np.int64)) for v in values)
    expected = {
        (a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3
    }
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for parts in (2, 3, 4):
        assert {tuple(r) for r in simhash.links(frame, 3, parts).collect()} == expected


def test_groups_with_missing_empty_and_repeated_rows(spark):
    rng = random.Random(4)
    long = words(rng, 400)
    near = long.replace(long.split()[200], "changed", 1)
    rows = [
        (7, long, "x", 1), (3, near, None, 2), (9, long, "x", 1), (9, long, "x", 1), (5, words(rng, 300), "y", 3),
        (12, None, None, None), (11, "", None, None), (20, " \n", None, None), (None, long, None, None),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    found = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    expected = [(7, 3), (3, 3), (9, 3), (9, 3), (5, 5), (12, 11), (11, 11), (20, 11), (None, 3)]
    assert found == sorted(expected, key=str)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([3, 5, 11, None], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_passages_that_repeat_across_texts(spark):
    rng = random.Random(5)
    shared, short = words(rng, 90), words(rng, 15)
    texts = [words(rng, 200) for _ in range(40)]
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    for i in (5, 17, 30):
        rows[i] = (i, f"{texts[i][:600]} {shared} {texts[i][600:]}", None, None)
    for i in (8, 9):
        rows[i] = (i, f"{texts[i]} {short} {words(rng, 30)}", None, None)
    rows += [(50, None, None, None), (51, "", None, None), rows[3]]
    docs = spark.createDataFrame(rows, DOCS)
    found = substrings.repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_id) for r in found} == {(17, 5), (30, 5)}
    for r in found:
        assert rows[r.doc_id][1].encode()[r.start : r.end].decode() in shared
        assert r.end - r.start > len(shared) * 0.5
    clean = {r.doc_id: r.text for r in substrings.remove_repeats(docs).collect()}
    assert clean[5] == rows[5][1] and clean[8] == rows[8][1] and clean[50] is None
    cut = next(r for r in found if r.doc_id == 17)
    data = rows[17][1].encode()
    assert clean[17].encode() == data[: cut.start] + data[cut.end :]
    assert substrings.repeated_passages(docs.limit(0)).count() == 0


def test_hashes_remember_only_the_last_bytes():
    one, other = np.frombuffer(b"abc" + b"x" * 40, np.uint8), np.frombuffer(b"zz" + b"x" * 40, np.uint8)
    assert (substrings.gear_hashes(one)[-20:] == substrings.gear_hashes(other)[-20:]).all()


def test_whole_copies_are_found_from_the_shortest_passage_on():
    rng = random.Random(8)
    for n in (25, 30, 40, 60):
        for _ in range(50):
            text = words(rng, n).encode()
            start, end, _ = substrings.chunks(text, 25, 4)
            covered = np.zeros(len(text), bool)
            for s, e in zip(start, end):
                covered[s:e] = True
                assert len(text[s:e].split()) >= 25
            assert (covered | (np.frombuffer(text, np.uint8) == 32)).all()
    assert substrings.chunks(words(rng, 24).encode(), 25, 4)[2] == []


def test_passages_within_other_text_share_a_chunk():
    rng = random.Random(9)
    found = {}
    for n in (40, 52):
        hits = 0
        for _ in range(300):
            passage = words(rng, n)
            one, other = (f"{words(rng, 50)} {passage} {words(rng, 50)}".encode() for _ in range(2))
            hits += bool(set(substrings.chunks(one, 25, 4)[2]) & set(substrings.chunks(other, 25, 4)[2]))
        found[n] = hits / 300
    assert found[40] > 0.9 and found[52] > 0.97


def test_text_without_spaces_or_variety_is_cut_too():
    rng = random.Random(10)
    han = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(400))  # random characters, no real text
    one, other = (("前言" * k + han + "後記").encode() for k in (3, 8))
    assert set(substrings.chunks(one, 25, 4)[2]) & set(substrings.chunks(other, 25, 4)[2])
    start, end, _ = substrings.chunks(one, 25, 4)
    assert all(one[s:e].decode() for s, e in zip(start, end))  # no character is cut in two
    for text in ("same " * 2000, "x" * 9000, "one line of a list\n" * 300):
        start, end, digests = substrings.chunks(text.encode(), 25, 4)
        assert len(set(digests)) < len(digests) and end[-1] == len(text.rstrip())
        again = substrings._seen_before(start, end, digests)
        assert not again[0] and sum(again) > 0


def test_cuts_leave_other_texts_of_the_same_id_alone(spark):
    rng = random.Random(11)
    shared, apart, more = words(rng, 80), words(rng, 90), words(rng, 70)
    rows = [(1, shared), (2, shared), (2, apart), (2, None), (None, more), (None, apart[:9]), (3, more), (4, "a " * 900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("kept"))
    found = substrings.remove_repeats(docs)
    assert found.columns == docs.columns
    texts = sorted(((r.doc_id, r.text) for r in found.where("doc_id < 4 or doc_id is null").collect()), key=str)
    expected = [(1, shared), (2, ""), (2, apart), (2, None), (None, more), (None, apart[:9]), (3, "")]
    assert texts == sorted(expected, key=str)
    left = found.where("doc_id = 4").first().text
    assert 25 <= len(left.split()) < 100
