"""Iterative algorithms on weighted graphs. Each iteration is a join and an aggregation on materialized tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.scratch import fits_broadcast, materialize, release

# Sentinel id outside the 32-bit range of real nodes.
_TELEPORT_NODE = 2**40
_ITERATIONS_PER_CHECK = 10

# Paths are ranked by one packed value, cost * _HOP_BASE + hops, so taking the minimum avoids a sort aggregate.
_HOP_BASE = 2**20


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank ``score`` per ``node`` from distinct directed edges (``source``, ``target``, ``weight``).

    Random jumps pass through a virtual teleport node, so each iteration is a sparse matrix-vector product with
    no global sum. Dropping that node and renormalising gives the standard scores. Iteration stops when the
    L1 change in scores over one step is below ``tolerance``. ``edges`` is scanned several times.
    """
    nodes = (
        edges.selectExpr(
            "stack(2, source, weight, target, weight * 0) AS (source, weight)"
        )
        .groupBy("source")
        .agg(F.sum("weight").alias("outgoing"))
    )
    node_count = nodes.count()
    transitions = materialize(
        edges.join(nodes, "source")
        .selectExpr("source", "target", f"{damping}D * weight / outgoing AS chance")
        .union(
            nodes.selectExpr(
                "source", str(_TELEPORT_NODE), f"if(outgoing > 0, 1 - {damping}D, 1)"
            )
        )
        .union(
            nodes.selectExpr(
                str(_TELEPORT_NODE), "source", f"{damping}D / {max(node_count, 1)}"
            )
        )
        .union(
            edges.sparkSession.sql(
                f"SELECT {_TELEPORT_NODE}, {_TELEPORT_NODE}, 1 - {damping}D"
            )
        )
    )

    scores = edges.sparkSession.sql(f"SELECT {_TELEPORT_NODE} AS source, 1D AS score")
    # Every node has a transition to the teleport node, so that row also carries its previous score forward.
    contributions = f"stack(2, target, score * chance, 0D, if(target = {_TELEPORT_NODE}, source, NULL), 0D, score)"
    while True:
        previous_scores = scores
        for _ in range(_ITERATIONS_PER_CHECK):
            scores = (
                scores.join(transitions, "source")
                .selectExpr(f"{contributions} AS (source, score, previous)")
                .where("source IS NOT NULL")
                .groupBy("source")
                .agg(F.expr("sum(score) AS score"), F.expr("sum(previous) AS previous"))
            )
        scores = materialize(scores)
        release(previous_scores)
        delta, real_score_sum = scores.selectExpr(
            "sum(abs(score - previous))",
            f"sum(if(source = {_TELEPORT_NODE}, 0, score))",
        ).first()
        if delta < tolerance:
            release(transitions)
            real_scores = scores.where(F.col("source") != _TELEPORT_NODE)
            return real_scores.select(
                F.expr("int(source) AS node"),
                (F.col("score") / real_score_sum).alias("score"),
            )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost``, and the fewest ``hops`` at that cost, for all connected pairs of distinct nodes.

    The distinct edges (``source``, ``target``, ``cost``) must have non-negative integer costs. Each
    iteration doubles the number of hops covered: a shortest path of more than k hops starts with a shortest
    path of exactly k, so only those prefixes are extended, each by all the paths found so far.
    """
    paths = materialize(
        edges.where("source != target").selectExpr(
            "source", "target", f"bigint(cost) * {_HOP_BASE} + 1 AS length"
        )
    )
    hops = 1
    while not (prefixes := paths.where(f"length % {_HOP_BASE} = {hops}")).isEmpty():
        suffixes = paths.toDF("via", "target", "length")
        extended = (
            prefixes.toDF("source", "via", "so_far")
            # The join fans out, so repartition across all cores first, even for a small input.
            .repartition(edges.sparkSession.sparkContext.defaultParallelism, "source")
            .join(
                F.broadcast(suffixes) if fits_broadcast(suffixes) else suffixes, "via"
            )
            .where("source != target")
            .selectExpr("source", "target", "so_far + length AS length")
        )
        next_paths = materialize(
            extended.union(paths)
            .groupBy("source", "target")
            .agg(F.min("length").alias("length"))
        )
        release(paths)
        paths, hops = next_paths, hops * 2
    return paths.selectExpr(
        "source",
        "target",
        f"length div {_HOP_BASE} AS cost",
        f"int(length % {_HOP_BASE}) AS hops",
    )
