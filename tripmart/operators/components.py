"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a representative node of its ``component``.

    In each iteration, every node picks the minimum of itself and its neighbours as its leader, and the graph
    is contracted onto the leaders. Even iterations compare ids, which collapses a star centred on its smallest
    node in one step. Odd iterations compare reseeded hashes, which shrinks any graph by a constant factor, so
    even a chain of n nodes needs only about log n iterations on progressively smaller graphs.
    """
    edges = materialize(edges.select("a", "b").distinct())
    leader_mappings = []
    for iteration in count():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        priority = (
            F.xxhash64(F.lit(iteration), "neighbour") if iteration % 2 else F.lit(0)
        )
        min_neighbour = F.min(F.struct(priority, "neighbour"))
        leaders = materialize(
            neighbours.groupBy("node").agg(min_neighbour["neighbour"].alias("leader"))
        )
        leader_mappings.append(leaders)
        contracted = materialize(
            edges.join(leaders.toDF("a", "leader_a"), "a")
            .join(leaders.toDF("b", "leader_b"), "b")
            .where("leader_a != leader_b")
            .selectExpr(
                "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
            )
            .distinct()
        )
        release(edges)
        edges = contracted
        if edges.isEmpty():
            break

    release(edges)
    labels = leader_mappings[-1]
    for mapping in reversed(leader_mappings[:-1]):
        leader_labels = labels.toDF("leader", "top")
        labels = mapping.join(leader_labels, "leader", "left").selectExpr(
            "node", "coalesce(top, leader)"
        )
    components = materialize(labels.toDF("node", "component"))
    release(*leader_mappings)
    return components
