"""Resolve merge chains and connected components of any depth in O(log depth) iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.operators.frames import union_all
from idweave.operators.skew import fits_broadcast, lookup_join, with_group_totals
from idweave.sources.scratch import stage, staged

# Once the walks are broadcast, each further extension needs no extra shuffle or job.
_APPENDS_PER_BROADCAST = 3


@staged
def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve ``(node, target)`` pointers, one per node, to their final targets.

    Returns ``(node, target, hops, loops)``. A walk that enters a cycle has a null hop count, and
    its target is the smallest node in the cycle.

    Uses pointer jumping: each iteration extends an unfinished walk with the walk starting at its
    target, doubling its length. If both have the same smallest node, that node was visited twice,
    so the walk has completed a cycle and that node is the cycle's minimum. Most nodes have no
    incoming pointer; they skip the iterations and are resolved by one final join. Finished walks
    are not rewritten. ``pointers`` is read four times, so stage it if it is expensive to compute.
    """
    targets = pointers.select(F.col("target").alias("node")).distinct()
    non_terminals = pointers.select(
        F.col("node").alias("target"), F.lit(True).alias("goes_on")
    )
    walks = stage(
        lookup_join(pointers, non_terminals, ["target"], "left")
        .join(targets, "node", "semi")
        .select(
            "node",
            "target",
            F.lit(1).cast("bigint").alias("hops"),
            F.col("target").alias("smallest"),
            F.lit(False).alias("loops"),
            F.isnull("goes_on").alias("done"),
        )
    )
    finished = []
    while not (unfinished := walks.filter(~F.col("done"))).isEmpty():
        successors = _to_successor_lookup([*finished, walks])
        for _ in range(_APPENDS_PER_BROADCAST if fits_broadcast(successors) else 1):
            unfinished = _extend_walks(unfinished, successors)
        finished.append(walks.filter("done"))
        walks = stage(unfinished)

    has_cycle = F.col("sequel.loops").eqNullSafe(True)
    return lookup_join(
        pointers, _to_successor_lookup([*finished, walks]), ["target"], "left"
    ).select(
        "node",
        F.coalesce("sequel.target", "target").alias("target"),
        F.when(~has_cycle, F.coalesce("sequel.hops", F.lit(0)) + 1).alias("hops"),
        has_cycle.alias("loops"),
    )


def _to_successor_lookup(walks: list[DataFrame]) -> DataFrame:
    successor = F.struct("target", "hops", "smallest", "loops", "done")
    return union_all(walks).select(
        successor.alias("sequel"), F.col("node").alias("target")
    )


def _extend_walks(walks: DataFrame, successors: DataFrame) -> DataFrame:
    closes_cycle = F.col("smallest") == F.col("sequel.smallest")
    updates = {
        "target": F.when(closes_cycle, F.col("smallest")).otherwise(
            F.col("sequel.target")
        ),
        "hops": F.col("hops") + F.col("sequel.hops"),
        "smallest": F.least("smallest", "sequel.smallest"),
        "loops": closes_cycle | F.col("sequel.loops"),
        "done": closes_cycle | F.col("sequel.done"),
    }
    done = F.col("done")
    return lookup_join(walks, successors, ["target"], "left").select(
        "node",
        *[
            F.when(done, F.col(name)).otherwise(expr).alias(name)
            for name, expr in updates.items()
        ],
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``(a, b)`` edges, ignoring self-loops.

    Returns ``(node, component, size)``, where the component ID is its smallest node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node picks the node with
    the lowest hash among itself and its neighbours as its representative. The remaining edges
    between representatives form the next, smaller graph. Adjacency lists are never materialised.
    """
    levels = []
    edges = stage(_normalize_edges(edges))
    while not edges.isEmpty():
        mapping = stage(_choose_representatives(edges, seed=len(levels)))
        levels.append(mapping)
        edges = stage(
            _normalize_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )

    labels = levels.pop() if levels else _choose_representatives(edges, seed=0)
    for mapping in reversed(levels):
        labels = stage(_relabel(mapping, "leader", labels))
    components = with_group_totals(
        labels, ["leader"], component=F.min("node"), size=F.count("*")
    )
    return components.select("node", "component", "size")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    ranks = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*ranks).alias("ticket")
        )
        .groupBy("node")
        .agg(F.min("ticket")["node"].alias("leader"))
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    lookup = mapping.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    joined = lookup_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")
