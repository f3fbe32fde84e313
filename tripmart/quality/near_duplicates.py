"""Detect trips resubmitted with slightly shifted timestamps, which fingerprint matching misses.

Trips are blocked by vendor and route and treated as 2D points (pickup, dropoff). Two points are linked
if both coordinates are within the tolerance. To avoid pairwise comparisons, points are bucketed into a
square grid whose cell width is the tolerance, so all points in a cell are linked. A sweep finds the
adjacent cells that are linked, and the clusters are the connected components of the cell graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import SECOND, from_micros, to_micros
from tripmart.operators.components import connected_components
from tripmart.schemas import ROUTE_KEY
from tripmart.scratch import materialize

_BLOCKING_KEYS = ("vendor_id", *ROUTE_KEY)

# Offsets to four of a cell's eight neighbors; the other four are covered by symmetry.
_NEIGHBOR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))


def find_near_duplicate_clusters(
    trips: DataFrame, tolerance_seconds: int = 60, cells_per_stretch: int = 15
) -> DataFrame:
    """Return one row per cluster of two or more transitively linked trips, with its overcounted amount.

    Each window sort spans at most ``cells_per_stretch`` cells of one vendor and route. Lower values (minimum 1)
    reduce skew on busy routes but prune fewer isolated trips early. The setting does not affect the result.
    """
    cell_width = tolerance_seconds * SECOND
    points = materialize(
        _find_candidate_points(trips, cell_width, cells_per_stretch * cell_width)
    )
    components = connected_components(
        _find_linked_cells(points.where("exposed"), cell_width)
    )
    return (
        points.selectExpr("*", f"{_build_cell_expr('i', 'j')} AS node")
        .join(components, "node", "left")
        .groupBy(*_BLOCKING_KEYS, F.coalesce("component", "node").alias("cluster"))
        .agg(
            from_micros(F.min("pickup")).alias("first_pickup"),
            from_micros(F.max("pickup")).alias("last_pickup"),
            from_micros(F.min("dropoff")).alias("first_dropoff"),
            F.sum("members").alias("members"),
            F.expr(
                "cast(sum(amount) - max(largest) AS decimal(30,2)) AS overcounted_amount"
            ),
        )
        .where("members > 1")
        .drop("cluster")
    )


def _build_cell_expr(i: str, j: str) -> str:
    return f"struct({', '.join(_BLOCKING_KEYS)}, {i} AS i, {j} AS j)"


def _find_candidate_points(
    trips: DataFrame, cell_width: int, bucket_width: int
) -> DataFrame:
    """Return distinct points with their grid cells (i, j), pruning those known to have no nearby pickup.

    A point is ``exposed`` (on a Pareto frontier) unless others in its cell dominate it in all four diagonal
    directions. Only these points are needed to test whether two cells are linked, and a dense cell has few of them.
    """
    pickup_window = (
        f"OVER (PARTITION BY stretch, {', '.join(_BLOCKING_KEYS)} ORDER BY pickup)"
    )
    cell_window = (
        f"PARTITION BY i, j, stretch, {', '.join(_BLOCKING_KEYS)} ORDER BY pickup"
    )
    running_extrema = ", ".join(
        f"{agg_func}(dropoff) OVER ({cell_window} {direction} ROWS UNBOUNDED PRECEDING)"
        for direction in ("ASC", "DESC")
        for agg_func in ("min", "max")
    )
    return (
        trips.groupBy(
            *_BLOCKING_KEYS,
            to_micros(F.col("pickup_datetime")).alias("pickup"),
            to_micros(F.col("dropoff_datetime")).alias("dropoff"),
        )
        .agg(
            F.count("*").alias("members"),
            F.sum("total_amount").alias("amount"),
            F.max("total_amount").alias("largest"),
        )
        .selectExpr("*", f"pickup - pmod(pickup, {bucket_width}) AS stretch")
        # Default to the time bucket's boundaries, since an adjacent bucket may have a pickup just across them.
        .selectExpr(
            "*",
            f"coalesce(lag(pickup) {pickup_window}, stretch) AS previous",
            f"coalesce(lead(pickup) {pickup_window}, stretch + {bucket_width}) AS following",
        )
        .where(
            f"members > 1 OR least(pickup - previous, following - pickup) <= {cell_width}"
        )
        .selectExpr(
            "*",
            f"(pickup - pmod(pickup, {cell_width})) div {cell_width} AS i",
            f"(dropoff - pmod(dropoff, {cell_width})) div {cell_width} AS j",
        )
        .selectExpr("*", f"dropoff IN ({running_extrema}) AS exposed")
        .drop("stretch", "previous", "following")
    )


def _find_linked_cells(points: DataFrame, cell_width: int) -> DataFrame:
    """Return edges (``a``, ``b``) between adjacent cells that contain a linked pair of points.

    Each point's offsets are measured from its own cell's corner, in the direction from a to b. A point in b
    is within tolerance of a point in a if and only if neither of its offsets is larger. The sweep therefore
    sorts by the first offset and tracks the running minimum of the second offset in b.
    """
    neighbor_structs = ", ".join(
        f"struct({di} AS di, {dj} AS dj, {in_b} AS in_b)"
        for di, dj in _NEIGHBOR_OFFSETS
        for in_b in (0, 1)
    )
    return (
        points.selectExpr("*", f"inline(array({neighbor_structs}))")
        .selectExpr(
            *_BLOCKING_KEYS,
            "i - in_b * di AS i",
            "j - in_b * dj AS j",
            "di",
            "dj",
            "in_b",
            f"di * pmod(pickup, {cell_width}) AS x",
            f"dj * pmod(dropoff, {cell_width}) AS y",
        )
        .selectExpr(
            "*",
            f"""min(if(in_b = 1, y, NULL)) OVER (
                PARTITION BY i, j, di, dj, {", ".join(_BLOCKING_KEYS)} ORDER BY x, in_b DESC ROWS UNBOUNDED PRECEDING
            ) AS reach""",
        )
        .where("in_b = 0 AND reach <= y")
        .selectExpr(
            f"{_build_cell_expr('i', 'j')} AS a",
            f"{_build_cell_expr('i + di', 'j + dj')} AS b",
        )
    )
