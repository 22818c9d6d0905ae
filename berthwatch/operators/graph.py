"""Connected components with DataFrames, by alternating large-star and small-star steps.

The algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014) keeps
an edge list and rewires it towards the smallest node of each component until every component
is a star around its minimum.  Each step is one aggregation and one join, so no node's
neighbourhood is ever gathered into a single task or onto the driver, and it converges in
O(log^2 n) steps.  Every step writes its edges to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwatch.session import new_work_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("u"), F.col("v")).unionByName(
        edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    # Each node u links its larger neighbours to the minimum of its closed neighbourhood.
    both = _both_ways(edges)
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Each node u links itself and its smaller neighbours to the smallest of them.
    both = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = both.groupBy("u").agg(F.min("v").alias("m"))
    linked = both.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select(F.col("u"), F.col("m").alias("v"))
    return linked.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct()


def _written(edges: DataFrame) -> tuple[DataFrame, str]:
    spark = edges.sparkSession
    path = new_work_dir(spark, "edges")
    edges.write.parquet(path)
    return spark.read.schema(edges.schema).parquet(path), path


def _delete(edges: DataFrame, path: str) -> None:
    spark = edges.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node with an edge; component is the smallest node id.

    NULL endpoints and self-loops are ignored.  Each step reads only the edges that the previous
    one wrote, so a lost executor never replays the history; they are deleted once the next step
    stands, and only the last step's files stay, for the returned frame.  Convergence is tested
    with one job per step: the symmetric difference of two edge lists.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))
    )
    e, path = _written(_canonical(e))
    while True:
        # Both steps emit (larger, smaller) edges, already canonical and distinct.
        nxt, next_path = _written(_small_star(_large_star(e)))
        tagged = nxt.withColumn("_new", F.lit(1)).join(
            e.withColumn("_old", F.lit(1)), ["u", "v"], "full_outer"
        )
        changed = tagged.where(F.col("_new").isNull() | F.col("_old").isNull()).limit(1).count()
        _delete(e, path)
        e, path = nxt, next_path
        if changed == 0:
            break
    # Converged: every edge is (node, its component's minimum).
    members = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return members.unionByName(roots).distinct()
