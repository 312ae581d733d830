"""Graph steps over pages: shortest hop counts from start pages and connected groups.

Both run as a short driver loop of DataFrame joins and aggregations, the usual Spark
pattern for iterative graph work.  Lineage is cut with reliable ``checkpoint()`` into
the session's checkpoint folder, so a lost executor recomputes at most a few rounds.

* ``hop_counts``: breadth-first search from page to request to page; each round joins the
  (small) frontier with both tables, which are hash-partitioned once and reused.
* ``connected_components``: alternating large-star / small-star rounds (Kiveris et al.,
  "Connected Components in MapReduce and Beyond", SoCC 2014): O(log^2 n) rounds, each
  a keyed min-aggregation and a join, with no component ever gathered into one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

# Rounds between cuts of the visited set (a union of frontiers, so its plan grows
# linearly between cuts).
CHECKPOINT_EVERY = 8


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from that copy, so later
    rounds neither recompute it nor carry its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_cut = materialize


def hop_counts(starts: DataFrame, links: DataFrame, served: DataFrame, max_depth: int) -> DataFrame:
    """``(node, hops)``: fewest hops from any start node, for nodes within ``max_depth``.

    A hop leads from a node over a key it links (``links``: ``src``, ``key``) to a node that
    has this key (``served``: ``key``, ``dst``).  Keys stay steps of their own, so a key with
    many sources and many targets costs their sum, not their product.  ``starts`` has column
    ``node``."""
    spark = starts.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = links.select("src", "key").distinct().repartition(n_parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    served = served.select("key", "dst").distinct().repartition(n_parts, "key").persist(StorageLevel.MEMORY_AND_DISK)
    seen = _cut(starts.select("node").distinct().withColumn("hops", F.lit(0)))
    frontier = seen.select("node")
    for depth in range(1, max_depth + 1):
        step = (
            frontier.withColumnRenamed("node", "src")
            .join(links, "src")
            .select("key")
            .distinct()
            .join(served, "key")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(seen.select("node"), "node", "left_anti")
        )
        # The frontier is cut every round: its plan would otherwise embed the previous
        # visited set, which embeds the previous frontier, and plans would grow
        # exponentially.  A frontier is small; writing it is cheap.
        step = _cut(step)
        if step.isEmpty():
            break
        seen = seen.unionByName(step.withColumn("hops", F.lit(depth)))
        if depth % CHECKPOINT_EVERY == 0:
            seen = _cut(seen)
        frontier = step
    links.unpersist()
    served.unpersist()
    return seen


# Edges lead from the larger to the smaller node in all steps below.


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(e: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked with its smallest neighbour or itself."""
    m = _both_ways(e).groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return e.join(m.withColumnRenamed("src", "dst"), "dst").select("src", F.col("m").alias("dst"))


def _small_star(e: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked with the smallest of them."""
    m = e.groupBy("src").agg(F.min("dst").alias("m"))
    to_center = e.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return to_center.filter(F.col("src") != F.col("dst")).unionByName(m.withColumnRenamed("m", "dst")).distinct()


def _fingerprint(e: DataFrame) -> tuple:
    r = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
    return (r[0], r[1])


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, component)``: the smallest node id of each node's connected group.

    ``nodes`` has column ``node`` (isolated nodes form their own group); ``edges`` has
    ``src`` and ``dst`` (direction is ignored)."""
    larger, smaller = F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    e = _cut(edges.filter(F.col("src") != F.col("dst")).select(larger, smaller).distinct())
    last = _fingerprint(e)
    for _ in range(max_rounds):
        e = _cut(_small_star(_large_star(e)))
        now = _fingerprint(e)
        if now == last:
            break
        last = now
    else:
        raise RuntimeError(f"groups still change after {max_rounds} rounds")
    labels = _both_ways(e).groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(labels.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
