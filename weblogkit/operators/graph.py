"""Graph algorithms on the click-path graph, as iterative DataFrame joins.

Nodes are endpoints; a directed edge a -> b carries the number of times a session moved
from a to b (a != b). Each iteration is one join of the edge table with the current
node values (or with per-node minima) and one grouped aggregate, so the work per step is
proportional to the edges and is spread by endpoint across the cluster. Iterations are persisted and the
lineage is cut with ``checkpoint()`` every few steps (in the cluster's checkpoint
folder), so a lost executor recomputes at most a few steps.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import shared_dir


def click_graph(transitions: DataFrame, endpoints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)``: nodes ``node``; edges ``src, dst, w`` with w = transitions src -> dst."""
    nodes = endpoints.select(F.col("endpoint").alias("node")).distinct()
    edges = (
        transitions.where(F.col("from_endpoint") != F.col("to_endpoint"))
        .groupBy(F.col("from_endpoint").alias("src"), F.col("to_endpoint").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    return nodes, edges


class _Steps:
    """Keeps the last two iterations persisted and cuts lineage every ``every`` steps."""

    def __init__(self, every: int):
        self.every = every
        self.step = 0
        self.live: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        self.step += 1
        if self.step % self.every == 0:
            df = df.checkpoint(eager=True)
        else:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.live.append(df)
        while len(self.live) > 2:
            self.live.pop(0).unpersist()
        return df

    def release(self) -> None:
        for df in self.live[:-1]:
            df.unpersist()
        self.live = self.live[-1:]


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_iterations: int = 1000,
    checkpoint_every: int = 10,
) -> DataFrame:
    """PageRank ``node, rank`` with teleport (1 - damping)/N and dangling mass spread evenly.

    Power iteration until no node's rank changes by more than ``tolerance`` of itself in one
    step, whatever the number of nodes; raises if that takes over ``max_iterations``.

    Nodes are numbered, so that their texts move only at the start and the end, and the links stay
    where the rank of their source is. Every node also has a row of its own among the links. It
    brings the node's last rank along, so one join and one grouped sum give the new ranks, and one
    row of totals the dangling mass and the greatest change. Each step reads the previous ranks
    once, so the plan grows linearly until the next checkpoint.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    numbered = nodes.withColumn("id", F.monotonically_increasing_id()).checkpoint(eager=True)
    n = numbered.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    edges = edges.select("src", "dst", "w").checkpoint(eager=True)
    out_w = numbered.join(edges.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("_W")), "node", "left")
    sources = out_w.select(F.col("node").alias("src"), F.col("id").alias("_from"), "_W")
    targets = numbered.select(F.col("node").alias("dst"), F.col("id").alias("_to"))
    moves = edges.join(sources, "src").join(targets, "dst").select(
        "_from", "_to", (F.col("w") / F.col("_W")).alias("p"), F.lit(None).cast("boolean").alias("dangling")
    )
    own = out_w.select(F.col("id").alias("_from"), F.col("id").alias("_to"), F.lit(0.0).alias("p"), F.col("_W").isNull().alias("dangling"))
    links = moves.unionByName(own).checkpoint(eager=True)
    links = links.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "_from").persist(StorageLevel.MEMORY_AND_DISK)
    steps = _Steps(checkpoint_every)
    rank = numbered.select("id", F.lit(1.0 / n).alias("rank"))
    dangling_mass = links.where("dangling").count() / n
    for _ in range(max_iterations):
        base = (1.0 - damping + damping * dangling_mass) / n
        sums = links.join(rank.select(F.col("id").alias("_from"), "rank"), "_from").groupBy(F.col("_to").alias("id")).agg(
            (F.lit(base) + F.lit(damping) * F.sum(F.col("p") * F.col("rank"))).alias("rank"),
            F.max(F.when(F.col("dangling").isNotNull(), F.col("rank"))).alias("_last"), F.max("dangling").alias("dangling"),
        )
        rank = steps.keep(sums)
        dangling_mass, change = rank.agg(
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)), F.max(F.abs(F.col("rank") - F.col("_last")) / F.col("rank"))
        ).first()
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks did not settle within {max_iterations} iterations")
    steps.release()
    ranks = numbered.join(rank, "id").select("node", "rank").checkpoint(eager=True)
    rank.unpersist()
    links.unpersist()
    return ranks


def _both_ways(pairs: DataFrame) -> DataFrame:
    """``u, v`` for every undirected edge ``{a, b}`` of ``pairs (a, b)``, in both directions."""
    return pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of the node and its neighbours."""
    both = _both_ways(pairs)
    low = both.groupBy("u").agg(F.min("v").alias("_m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.least("u", "_m").alias("a"), F.col("v").alias("b"))
        .distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smaller = _both_ways(pairs).where(F.col("v") < F.col("u"))
    low = smaller.groupBy("u").agg(F.min("v").alias("_m"))
    moved = smaller.join(low, "u").where(F.col("v") != F.col("_m")).select(F.col("_m").alias("a"), F.col("v").alias("b"))
    return moved.unionByName(low.select(F.col("_m").alias("a"), F.col("u").alias("b"))).distinct()


def _stars_only(pairs: DataFrame) -> bool:
    """True when every edge joins a leaf to its component's centre: no node has two smaller
    neighbours, or a smaller and a larger one."""
    sides = _both_ways(pairs).groupBy("u").agg(
        F.count_if(F.col("v") < F.col("u")).alias("_lo"), F.count_if(F.col("v") > F.col("u")).alias("_hi")
    )
    return sides.where((F.col("_lo") > 1) | ((F.col("_lo") > 0) & (F.col("_hi") > 0))).limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, max_iterations: int = 1000) -> DataFrame:
    """``node, component``: the smallest node (by code point) reachable over undirected edges.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). Both steps keep every component connected while pulling
    its nodes towards its smallest node, until each component is a star around that node.
    The number of rounds grows with the logarithm of the component size, not with its
    diameter as it does for label propagation, so long click chains do not mean long jobs.
    Each step is a grouped minimum over the edges and one join of the edges with it, so a
    hub endpoint is combined map-side; every step's edges are checkpointed, since the next
    step reads them twice and a lost executor must not replay the whole loop.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    pairs = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
        .checkpoint(eager=True)
    )
    for _ in range(max_iterations):
        pairs = _small_star(_large_star(pairs).checkpoint(eager=True)).checkpoint(eager=True)
        if _stars_only(pairs):
            break
    else:
        raise RuntimeError(f"components did not settle within {max_iterations} rounds")
    leaves = pairs.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.join(leaves, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
