"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Every source is cut into ``blocks`` blocks by a hash of its rows, which is also their random
order.  A source's target in words becomes an exact quota of blocks: whole passes over the
source, then the first blocks of one more pass, with smaller ones to fill up the last gap.  The blocks drawn are dealt to the output shards
by a binary tree: each node sends a random half of its draws left and the rest right, so how many
blocks of each source a shard gets follows the multivariate hypergeometric distribution, shard
sizes differ by one draw at most, and no block copy is used twice.  Rows are then shuffled within
their shard.

Everything is a DataFrame operation.  Documents meet the plan on (source, block), so a source
that holds a third of the corpus spreads over as many tasks as it has blocks.  The plan itself
has ``blocks`` rows per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
SEED = 7


def word_count(text: str | Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def block_of(blocks: int, *columns: str) -> Column:
    """A row's block, drawn from its values; equal rows share one."""
    return F.pmod(F.xxhash64(F.lit(SEED), *columns), F.lit(blocks)).alias("block")


def targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, the words each source should give.

    Sources in code-point order, NULL last, take the ``weights`` in turn and share the sum of all
    sizes.  No target exceeds MOST_REPEATS times its source's size: ordered by the share at which
    they reach that limit, the limited sources are the first ones, and the others share the rest.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    full = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * MOST_REPEATS)
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    unit = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    ) / F.sum("weight").over(onward)
    limited = F.col("unit") * F.col("weight") >= F.col("most")
    shared = F.min(F.when(~limited, F.struct("place", "unit"))).over(everything)["unit"]
    return (
        full.withColumn("unit", unit)
        .withColumn("place", F.row_number().over(by_limit))
        .withColumn("shared", shared)
        .select(
            "source",
            "source_size",
            F.when(limited, F.col("most").cast("double"))
            .otherwise(F.col("shared") * F.col("weight"))
            .alias("target"),
        )
    )


def plan(sized: DataFrame, weights: Sequence[int] = (1, 2, 3), shards: int = 64) -> DataFrame:
    """One row for each block of ``sized`` (source, block, size): the shards it goes to.

    ``in_source`` and ``in_block`` name the block; ``shards`` lists one shard number for every
    copy taken and is empty where none is; ``source_size`` and ``target`` are its source's.
    """
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("words"))
    goals = targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    # A source has a bounded number of blocks, so they can be gone through as one list.
    listed = blocks.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("block", "words"))).alias("listed"))
    chosen = (
        listed.alias("l")
        .join(goals.alias("g"), F.col("l.source").eqNullSafe(F.col("g.source")))
        .select("l.*", "source_size", "target", passes.alias("passes"))
        .withColumn("more", _filling("listed", F.col("target") - F.col("passes") * F.col("source_size")))
    )
    extra = F.array_contains("more", F.col("block")).cast("int")
    quotas = chosen.select("*", F.inline("listed")).select(
        "source", "block", "words", "source_size", "target", (F.col("passes") + extra).cast("int").alias("copies")
    )
    draws = quotas.withColumn(
        "copy", F.explode_outer(F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies"))))
    )
    return (
        _deal(draws, shards)
        .groupBy(
            F.col("source").alias("in_source"), F.col("block").alias("in_block"), "source_size", "target"
        )
        .agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    )


def _filling(blocks: str, words: Column) -> Column:
    """Blocks that hold about ``words`` words: in their order, each one that still fits is taken.

    Last, the smallest block left over is added if that brings the sum closer.
    """
    start = F.struct(words.cast("double").alias("left"), F.array().cast("array<bigint>").alias("taken"))

    def take(so_far: Column, b: Column) -> Column:
        fits = (so_far["left"] > 0) & (b["words"] <= so_far["left"])
        return F.when(
            fits,
            F.struct(
                (so_far["left"] - b["words"]).alias("left"),
                F.concat(so_far["taken"], F.array(b["block"].cast("bigint"))).alias("taken"),
            ),
        ).otherwise(so_far)

    def finish(end: Column) -> Column:
        others = F.filter(blocks, lambda b: ~F.array_contains(end["taken"], b["block"].cast("bigint")) & (b["words"] > 0))
        smallest = F.array_min(F.transform(others, lambda b: F.struct(b["words"], b["block"].cast("bigint").alias("block"))))
        closer = F.coalesce(smallest["words"] < 2 * end["left"], F.lit(False))
        return F.when(closer, F.concat(end["taken"], F.array(smallest["block"]))).otherwise(end["taken"])

    return F.aggregate(blocks, start, take, finish)


def _deal(draws: DataFrame, shards: int) -> DataFrame:
    """``draws`` with ``shard``: halves of halves, each a random choice of its node's draws."""
    if shards < 1 or shards & (shards - 1):
        raise ValueError("shards must be a power of two")
    dealt = draws.withColumn("shard", F.when(F.col("copy").isNotNull(), F.lit(0)))
    for level in range(shards.bit_length() - 1):
        chance = F.xxhash64(F.lit(SEED + level), "source", "block", "copy")
        node = Window.partitionBy("shard")
        rank = F.row_number().over(node.orderBy(chance, "source", "block", "copy"))
        right = (rank * 2 > F.count(F.lit(1)).over(node)).cast("int")
        dealt = dealt.withColumn("shard", F.col("shard") * 2 + right)
    return dealt


def mix(
    docs: DataFrame,
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = (1, 2, 3),
    shards: int = 64,
    blocks: int = 1024,
) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated or left out, with the number of their ``shard``.

    Each shard's rows lie together in one partition, in random order.  The column ``shard``
    replaces one of the same name.  Sources may be NULL, which is a source of its own; texts
    without words weigh nothing and follow their block.  Reruns give the same rows.
    """
    block = block_of(blocks, *[c for c in docs.columns if c != "shard"])
    sized = docs.select(F.col(source_col).alias("source"), word_count(text_col).alias("size"), block)
    where = plan(sized, weights, shards).where(F.size("shards") > 0)
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "shard"]).alias("row"), block)
    same = F.col(f"row.`{source_col}`").eqNullSafe(F.col("in_source")) & (F.col("block") == F.col("in_block"))
    return (
        rows.join(where, same)
        .select("row", F.posexplode("shards").alias("copy", "shard"))
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions(F.xxhash64(F.lit(SEED), "row", "copy"))
        .select("row.*", "shard")
    )
