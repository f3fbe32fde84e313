"""Community detection on a weighted graph, optimising modularity with parallel local moves."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.scratch import materialize, release

# Moves that are each within the tolerance are still applied if their total gain exceeds this multiple of it.
_WORTHWHILE_TOGETHER = 6


@dataclass(frozen=True)
class _Grouping:
    """Each node's ``community``, the best ``target`` for its ``unit`` and the modularity ``gain`` of that move.

    A unit is what gets moved: either a single node or a whole community.
    """

    nodes: DataFrame
    modularity: float
    total_gain: float
    best_gain: float
    best_unit: int

    def is_settled(self, tolerance: float) -> bool:
        return (
            self.best_gain <= tolerance
            and self.total_gain <= _WORTHWHILE_TOGETHER * tolerance
        )

    def moved(self, is_selected: Column) -> DataFrame:
        community = F.when(
            is_selected & (F.col("gain") > 0), F.col("target")
        ).otherwise(F.col("community"))
        return self.nodes.select("node", "degree", community.alias("community"))


def modularity_communities(edges: DataFrame, tolerance: float = 0.0009) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``community``, labelled by the community's smallest node id.

    The edges (``source``, ``target``, ``weight``) are treated as undirected, and self-loops are ignored. Phases
    alternate between moving single nodes and whole communities to the neighbouring community with the
    highest modularity gain, until no move of either kind would gain more than ``tolerance``.
    """
    adjacency = materialize(
        edges.where("source != target")
        .selectExpr(
            "stack(2, source, target, target, source) AS (node, other)", "weight"
        )
        .groupBy("node", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    nodes = materialize(
        adjacency.groupBy("node").agg(
            F.sum("weight").alias("degree"), F.min("node").alias("community")
        )
    )
    total_degree = nodes.agg(F.sum("degree")).first()[0]
    if not total_degree:
        return nodes

    unit_col = "node"
    converged_phases = 0
    iteration = 0
    while converged_phases < 2:
        grouping = _evaluate_moves(
            adjacency,
            nodes.select("node", "degree", "community"),
            unit_col,
            total_degree,
        )
        release(nodes)
        converged_phases += 1
        while not grouping.is_settled(tolerance):
            converged_phases, iteration = 1, iteration + 1
            grouping = _apply_moves(
                adjacency, grouping, unit_col, total_degree, iteration
            )
        nodes = grouping.nodes
        unit_col = "community" if unit_col == "node" else "node"

    release(adjacency)
    labels = nodes.groupBy("community").agg(F.min("node").alias("name"))
    return nodes.join(labels, "community").selectExpr(
        "node", "degree", "name AS community"
    )


def _apply_moves(
    adjacency: DataFrame,
    grouping: _Grouping,
    unit_col: str,
    total_degree: int,
    seed: int,
) -> _Grouping:
    """Apply all moves at once. If they conflict, retry with fewer, down to the best one, which always gains."""
    sample_bucket = F.pmod(F.xxhash64("unit", F.lit(seed)), F.lit(100))
    for percent in (100, 40, 10, 0):
        is_selected = (
            F.lit(True)
            if percent == 100
            else (sample_bucket < percent) | (F.col("unit") == grouping.best_unit)
        )
        candidate = _evaluate_moves(
            adjacency, grouping.moved(is_selected), unit_col, total_degree
        )
        expected_gain = grouping.total_gain * percent / 100
        if (
            not percent
            or candidate.modularity - grouping.modularity > expected_gain / 100
        ):
            break
        release(candidate.nodes)
    release(grouping.nodes)
    return candidate


def _evaluate_moves(
    adjacency: DataFrame, nodes: DataFrame, unit_col: str, total_degree: int
) -> _Grouping:
    """Compute the modularity and the best move for each node or each community, depending on ``unit_col``.

    A unit's affinity to a community is the edge weight between them minus the weight expected at random.
    A move's gain is the difference between two affinities. A new community has affinity 0, and a single node
    always has a higher affinity to some neighbouring community, so that move is not evaluated.
    """
    by_node = unit_col == "node"
    sizes = nodes.groupBy("community").agg(F.sum("degree").alias("size"))
    members = nodes.join(sizes, "community").selectExpr(
        "*", f"{unit_col} AS unit", f"{'degree' if by_node else 'size'} AS unit_size"
    )
    neighbours = members.selectExpr(
        "node AS other", "community AS far_community", "size AS far_size"
    )
    external_weight = "weight" if by_node else "if(is_home, 0, weight)"
    best_moves = (
        adjacency.join(members, "node")
        .join(neighbours, "other")
        # The zero-weight row keeps a unit's current community as a candidate even if no edge leads there.
        .selectExpr(
            "unit",
            "unit_size",
            "community",
            "size AS home_size",
            "stack(2, far_community, far_size, weight, community, size, 0 * weight) AS (target, size, weight)",
        )
        # A community only merges into a larger one; otherwise two could swap labels instead of merging.
        .where(
            "unit_size < home_size OR size > home_size OR (size = home_size AND target >= community)"
        )
        .groupBy(
            "unit",
            "unit_size",
            "target",
            "size",
            F.expr("target = community AS is_home"),
        )
        .agg(F.sum("weight").alias("weight"))
        .selectExpr(
            "*",
            f"2 * ({external_weight} - unit_size / {total_degree} * (size - if(is_home, unit_size, 0))) / {total_degree} AS affinity",
        )
        .groupBy("unit")
        .agg(
            F.expr("max_by(target, struct(affinity, target)) AS target"),
            F.expr("max(affinity) - max(affinity) FILTER (WHERE is_home) AS gain"),
            F.expr(
                f"max((weight - unit_size / {total_degree} * size) / {total_degree}) FILTER (WHERE is_home) AS contribution"
            ),
        )
    )
    scored_nodes = materialize(
        members.join(best_moves, "unit").selectExpr("*", "degree / unit_size AS share")
    )
    totals = scored_nodes.selectExpr(
        "sum(contribution * share)",
        "sum(gain * share)",
        "max(gain)",
        "max_by(unit, struct(gain, unit))",
    )
    return _Grouping(scored_nodes, *totals.first())
