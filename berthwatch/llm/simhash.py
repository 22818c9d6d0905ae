"""Near-duplicate documents by SimHash, linked with the generalised pigeonhole principle.

A document's fingerprint has 64 bits, each the majority vote of that bit over the XXH64 hashes
of its word shingles.  Documents whose fingerprints differ in at most ``max_bits`` bits are
linked, and groups are the connected components of those links.

Links are found without comparing all pairs.  The 64 bits are cut into parts, correlated bits
together.  If two fingerprints differ in at most d bits and part i is given a threshold t_i with
``sum(t_i + 1) = d + 1``, then some part differs in at most t_i bits (t_i = -1 skips a part).
Each fingerprint picks its own thresholds by dynamic programming over the estimated cost of each
part: the probes it sends plus the candidates they should meet.  A fingerprint in a crowded
region of one part so searches the other part more widely.  Probes meet the index in an
equi-join, and the exact bit distance is checked there.

Only distinct fingerprints are compared, so exact copies cost nothing here however many there
are.  What reaches the driver is a 64 x 64 matrix and at most 65,536 counts per 16 bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from berthwatch.llm.tables import arrow_pass, saved, texts
from berthwatch.operators.graph import connected_components

SEED = 42  # of XXH64
BITS = 64
BLOCK = 16  # bits of one histogram
SHINGLES_AT_ONCE = 1 << 16
PROBES_AT_ONCE = 1 << 18


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The SimHash of one text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    votes, count = np.zeros(BITS, np.int64), max(1, len(words) - shingle + 1)
    for start in range(0, count, SHINGLES_AT_ONCE):
        part = words[start : start + SHINGLES_AT_ONCE + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [part]
        hashes = [xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<i8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3
) -> DataFrame:
    """(id, fingerprint) of every row; a NULL or empty text has fingerprint 0."""

    def run(batches):
        for b in batches:
            yield {
                id_col: b.column(0),
                "fingerprint": [fingerprint(t, shingle) for t in b.column(1).to_pylist()],
            }

    schema = StructType([docs.schema[id_col], StructField("fingerprint", LongType())])
    return arrow_pass(texts(docs, id_col, text_col), run, schema)


def _summed(distinct: DataFrame, function) -> dict[int, int]:
    """Sums of (key, n) rows that ``function`` makes of each batch of fingerprints."""

    def run(batches):
        for b in batches:
            key, n = function(b.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            yield {"key": key, "n": n}

    rows = arrow_pass(distinct.select("fingerprint"), run, StructType.fromDDL("key long, n long"))
    found = rows.groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    return dict(zip(found["key"].to_pylist(), found["n"].to_pylist()))


def _bit_products(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bits = ((values[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float32)
    return np.arange(BITS * BITS), (bits.T @ bits).astype(np.int64).ravel()


def group_bits(products: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of equal size; each next bit is the one most correlated with its group."""
    mean = np.diag(products) / max(total, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    related = np.abs((products / max(total, 1) - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    left, groups = set(range(BITS)), []
    for p in range(parts):
        group = [max(sorted(left), key=lambda b: related[b, sorted(left)].sum())]
        left.discard(group[0])
        while len(group) < BITS * (p + 1) // parts - BITS * p // parts:
            group.append(max(sorted(left), key=lambda b: related[b, group].sum()))
            left.discard(group[-1])
        groups.append(group)
    return groups


def _gather(values: np.ndarray, bits: list[int]) -> np.ndarray:
    """The named bits of each value, packed from bit 0 up."""
    out = np.zeros(len(values), np.uint64)
    for to, bit in enumerate(bits):
        out |= ((values >> np.uint64(bit)) & np.uint64(1)) << np.uint64(to)
    return out


def _blocks(group: list[int]) -> list[list[int]]:
    return [group[i : i + BLOCK] for i in range(0, len(group), BLOCK)]


def _by_distance(counts: np.ndarray, most: int) -> np.ndarray:
    """Row t, column v: how many counted values differ from v in exactly t bits."""
    out = np.zeros((most + 1, len(counts)))
    out[0] = counts
    at = np.arange(len(counts))
    for bit in range(len(counts).bit_length() - 1):
        out[1:] += out[:-1, at ^ (1 << bit)]
    return out


class Thresholds:
    """Chooses each fingerprint's thresholds, one per part, by their estimated cost."""

    def __init__(self, groups: list[list[int]], counts: dict[int, int], total: int, max_bits: int):
        self.groups, self.total, self.max_bits = groups, total, max_bits
        self.masks = [self._masks(len(g)) for g in groups]
        self.near: list[list[np.ndarray]] = []
        block = 0
        for group in groups:
            self.near.append([])
            for bits in _blocks(group):
                n = np.array([counts.get((block << BLOCK) | v, 0) for v in range(1 << len(bits))], float)
                self.near[-1].append((_by_distance(n, max_bits) / max(total, 1)).astype(np.float32))
                block += 1

    def _masks(self, width: int) -> list[np.ndarray]:
        """Item t: the flips of exactly t of ``width`` bits."""
        return [
            np.array([sum(1 << b for b in c) for c in combinations(range(width), t)], np.uint64)
            for t in range(self.max_bits + 1)
        ]

    def _candidates(self, part: int, values: np.ndarray) -> np.ndarray:
        """Row t: estimated fingerprints within t bits in this part, its blocks taken as independent."""
        share = np.zeros((self.max_bits + 1, len(values)))
        share[0] = 1
        for bits, near in zip(_blocks(self.groups[part]), self.near[part]):
            own = near[:, _gather(values, bits).astype(np.int64)]
            share = np.stack(
                [sum(share[s] * own[t - s] for s in range(t + 1)) for t in range(self.max_bits + 1)]
            )
        return np.cumsum(share, axis=0) * self.total

    def choose(self, values: np.ndarray) -> np.ndarray:
        """Column i: t_i + 1 for every value; each row sums to max_bits + 1 at the least cost."""
        room = self.max_bits + 2
        best = np.full((room, len(values)), np.inf)
        best[0] = 0
        picks = []
        for part, masks in enumerate(self.masks):
            probes = np.cumsum([len(m) for m in masks])
            cost = np.vstack([np.zeros(len(values)), self._candidates(part, values) + probes[:, None]])
            options = np.full((room, room, len(values)), np.inf)  # sum so far, own share
            for total in range(room):
                for own in range(total + 1):
                    options[total, own] = best[total - own] + cost[own]
            picks.append(options.argmin(axis=1))
            best = options.min(axis=1)
        left, out = np.full(len(values), room - 1), np.zeros((len(values), len(self.masks)), np.int64)
        for part in reversed(range(len(self.masks))):
            out[:, part] = picks[part][left, np.arange(len(values))]
            left -= out[:, part]
        return out


def links(distinct: DataFrame, max_bits: int = 3, parts: int = 2) -> DataFrame:
    """Every pair (src, dst) of different fingerprints at most ``max_bits`` apart, src < dst.

    ``distinct`` has one row per ``fingerprint``.  Two parts of 32 bits keep candidates few up to
    billions of fingerprints; more parts send fewer probes when there are only millions.
    """
    if not 2 <= parts <= 8:
        raise ValueError("parts must be 2 to 8")
    total = distinct.count()
    sums = _summed(distinct, _bit_products)
    products = np.array([sums.get(k, 0) for k in range(BITS * BITS)], float).reshape(BITS, BITS)
    groups = group_bits(products, total, parts)
    blocks = [b for g in groups for b in _blocks(g)]

    def histogram(values):
        found = [np.unique(_gather(values, b), return_counts=True) for b in blocks]
        keys = [v.astype(np.int64) | (i << BLOCK) for i, (v, _) in enumerate(found)]
        return np.concatenate(keys), np.concatenate([n for _, n in found])

    rule = distinct.sparkSession.sparkContext.broadcast(
        Thresholds(groups, _summed(distinct, histogram), total, max_bits)
    )

    def keyed(part: int, values: np.ndarray) -> np.ndarray:
        return ((_gather(values, groups[part]) << np.uint64(3)) | np.uint64(part)).view(np.int64)

    def index(batches):
        for b in batches:
            values = b.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for part in range(parts):
                yield {"key": keyed(part, values), "dst": values.view(np.int64)}

    def probes(batches):
        for b in batches:
            every = b.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            chosen = rule.value.choose(every)
            for part in range(parts):
                for share in range(1, max_bits + 2):
                    values = every[chosen[:, part] == share]
                    flips = np.concatenate(rule.value.masks[part][:share]) << np.uint64(3)
                    step = max(1, PROBES_AT_ONCE // len(flips))
                    for at in range(0, len(values), step):
                        some = values[at : at + step]
                        key = keyed(part, some).view(np.uint64)[:, None] ^ flips
                        yield {"key": key.ravel().view(np.int64), "src": np.repeat(some, len(flips)).view(np.int64)}

    only = distinct.select("fingerprint")
    left = arrow_pass(only, probes, StructType.fromDDL("key long, src long"))
    right = arrow_pass(only, index, StructType.fromDDL("key long, dst long"))
    close = (F.col("src") < F.col("dst")) & (
        F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits
    )
    return (
        left.alias("l")
        .join(right.alias("r"), (F.col("l.key") == F.col("r.key")) & close)
        .select("src", "dst")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_bits: int = 3,
    parts: int = 2,
) -> DataFrame:
    """One row per row of ``docs``: id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest id that can be reached over links, the row's own included.
    Texts without words (NULL, empty, white space) share fingerprint 0 and so form one group.
    Repeated rows stay repeated.  A row without an id gets its group's id like any other, NULL
    only if no row of its group has one.  An empty table gives an empty result.
    """
    every = saved(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = saved(
        every.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints"
    )
    member = connected_components(links(distinct, max_bits, parts))
    linked = distinct.join(member, distinct.fingerprint == member.node).select(
        "fingerprint", "first_id", "component"
    )
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(smallest, "component").select("fingerprint", "component_id")
    named = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return every.join(named, "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with only the row of the smallest id of each near-duplicate group.

    Rows without an id cannot be told apart and stay; repeated rows of a kept id stay too.
    """
    found = near_duplicates(docs, id_col, **options)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti")
