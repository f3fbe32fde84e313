"""Exact top-k inner product search using a Voronoi kNN join (based on Lu, Shen, Chen and Ooi, VLDB 2012).

An extra dimension maps all vectors onto a sphere, where a higher inner product means a smaller distance.
Pivots partition the sphere into Voronoi cells. Per-cell statistics bound the search radius of each query
group, and a row is replicated only to the groups whose search radius may include it.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.names import quoted
from tripmart.llm.tasks import Columns, map_batches, materialize_stage

_QUERY_BATCH_SIZE = 256
_LONG = np.iinfo(np.int64)


class _Sphere(NamedTuple):
    """Projection onto the unit sphere for vectors with at most ``width`` components and norm at most ``radius``."""

    width: int
    radius: float

    def place_data(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.width) / self.radius
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
        )

    def place_queries(self, vectors: pa.Array) -> np.ndarray:
        """Normalise queries, since only direction matters. A zero vector stays at the origin, equidistant from all rows."""
        points = _to_matrix(vectors, self.width + 1).astype(float)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


def quantize(vector: Column, scale: int) -> Column:
    """Apply ``floor(scale * x)`` element-wise. Return null if the vector is null or has a null or non-finite element."""
    values = vector.cast("array<double>")
    all_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    max_pivots: int = 512,
    query_block: int = 4096,
    data_block: int = 8192,
) -> DataFrame:
    """For each row matching ``is_query``, find the top ``k`` other rows by inner product of their integer vectors.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller id. Each task
    compares about ``query_block`` queries with about ``data_block`` rows, regardless of cell skew. Collected
    and broadcast data is bounded by ``max_pivots`` and ``k``. The block sizes and ``max_pivots`` do not
    affect the result.

    Rows with a null id or vector are dropped. Duplicate rows are separate queries and candidates. Shorter
    vectors are zero-padded, scores are clamped to 64 bits, and other columns are ignored. The result is
    empty if the input has no queries or fewer than two rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    points = vectors.select(
        F.col(quoted(id_col)).cast("long").alias("id"),
        F.col(quoted(vector_col)).cast("array<long>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    ).dropna()
    queries, data = route_to_groups(points, k, max_pivots, query_block, data_block)
    block_keys = ["group", "query_part", "data_part"]
    block_top_k = (
        queries.groupBy(*block_keys)
        .cogroup(data.groupBy(*block_keys))
        .applyInArrow(
            lambda left, right: _find_block_top_k(left, right, k),
            "query long, query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return block_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def route_to_groups(
    points: DataFrame, k: int, max_pivots: int, query_block: int, data_block: int
) -> tuple[DataFrame, DataFrame]:
    """Return the query and data rows of ``points`` (``id``, ``vector``, ``is_query``), replicated to their join blocks."""
    spark = points.sparkSession
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + F.pow(F.coalesce(x, F.lit(0)), 2)
    )
    n_rows, width, max_squared_norm = points.agg(
        F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    sphere = _Sphere(width or 0, math.sqrt(max_squared_norm or 1))
    sample = (
        points.orderBy(F.xxhash64("id", "vector"))
        .limit(min(max_pivots, math.isqrt(n_rows) + 1))
        .toArrow()
    )
    pivots = np.unique(sphere.place_data(sample["vector"].combine_chunks()), axis=0)

    schema = "id long, vector array<long>, cell long, distance double, query_cell long, query_distance double"
    assigned = map_batches(
        points, partial(_assign_to_pivots, sphere=sphere, pivots=pivots), schema
    )
    assigned = materialize_stage(
        assigned.withColumn("row", F.monotonically_increasing_id())
    )
    query_routes, data_routes = _plan_groups(
        assigned, pivots, k, query_block, data_block
    )

    def replicate_to_blocks(
        df: DataFrame, part_col: str, other_part_col: str
    ) -> DataFrame:
        part = F.pmod(F.xxhash64("row"), F.col(f"{part_col}s")).alias(part_col)
        other_parts = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_part_col}s") - 1)
        ).alias(other_part_col)
        df = df.select("group", part, other_parts, "row", "id", "vector")
        return df.toDF(*df.columns)

    queries = assigned.join(
        F.broadcast(spark.createDataFrame(query_routes)), "query_cell"
    )
    data = assigned.join(F.broadcast(spark.createDataFrame(data_routes)), "cell").where(
        "distance >= least_distance"
    )
    return replicate_to_blocks(queries, "query_part", "data_part"), replicate_to_blocks(
        data, "data_part", "query_part"
    )


def _assign_to_pivots(
    batches: Iterator[pa.RecordBatch], sphere: _Sphere, pivots: np.ndarray
) -> Iterator[Columns]:
    for batch in batches:
        data_distances = _pairwise_distances(sphere.place_data(batch["vector"]), pivots)
        query_distances = _pairwise_distances(
            sphere.place_queries(batch["vector"]), pivots
        )
        non_query_mask = ~batch["is_query"].to_numpy(zero_copy_only=False)
        yield {
            "id": batch["id"],
            "vector": batch["vector"],
            "cell": data_distances.argmin(axis=1),
            "distance": data_distances.min(axis=1),
            "query_cell": pa.array(query_distances.argmin(axis=1), mask=non_query_mask),
            "query_distance": pa.array(
                query_distances.min(axis=1), mask=non_query_mask
            ),
        }


def _plan_groups(
    assigned: DataFrame, pivots: np.ndarray, k: int, query_block: int, data_block: int
) -> tuple[pa.Table, pa.Table]:
    """Build the routing tables for queries and data.

    The first maps each query cell to a group. The second gives, per group and data cell, the minimum
    distance from the cell's pivot at which a row is a candidate for that group.
    """
    distance_rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest_row_cells, nearest_row_distances = _collect_as_arrays(
        assigned.select("cell", "distance", distance_rank.alias("place"))
        .where(F.col("place") <= k + 1)
        .drop("place")
    )
    cells, sizes, radii = _collect_as_arrays(
        assigned.groupBy("cell").agg(F.count("*"), F.max("distance"))
    )
    query_cells, query_counts, query_radii = _collect_as_arrays(
        assigned.dropna(subset="query_cell")
        .groupBy("query_cell")
        .agg(F.count("*"), F.max("query_distance"))
    )

    # At least k + 1 rows, possibly including the query, lie within ``knn_bound`` of a query cell's pivot. By
    # the triangle inequality, the query has k neighbours within radius + knn_bound, so rows farther than
    # 2 * radius + knn_bound from the pivot can be pruned.
    pivot_distances = _pairwise_distances(pivots[query_cells], pivots)
    upper_bounds = np.pad(
        pivot_distances[:, nearest_row_cells] + nearest_row_distances,
        ((0, 0), (0, k + 1)),
        constant_values=np.inf,
    )
    knn_bound = np.sort(upper_bounds, axis=1)[:, k]
    tolerance = 1e-5
    cell_thresholds = (
        pivot_distances[:, cells] - (2 * query_radii + knn_bound + tolerance)[:, None]
    )

    groups = _cluster_farthest_first(
        pivot_distances[:, query_cells], -(-int(query_counts.sum()) // query_block)
    )
    group_thresholds = np.full((groups.max(initial=-1) + 1, len(cells)), np.inf)
    np.minimum.at(group_thresholds, groups, cell_thresholds)
    query_parts = np.ceil(np.bincount(groups, query_counts) / query_block).astype(
        np.int64
    )
    data_parts = np.maximum(-(-((group_thresholds <= radii) @ sizes) // data_block), 1)

    def build_routing_table(group: np.ndarray, **columns: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "group": group,
                "query_parts": query_parts[group],
                "data_parts": data_parts[group],
            }
            | columns
        )

    group_idx, cell_idx = np.nonzero(group_thresholds <= radii)
    data_routes = build_routing_table(
        group_idx,
        cell=cells[cell_idx],
        least_distance=group_thresholds[group_idx, cell_idx],
    )
    return build_routing_table(groups, query_cell=query_cells), data_routes


def _cluster_farthest_first(distances: np.ndarray, n_groups: int) -> np.ndarray:
    """Choose up to ``n_groups`` seeds by farthest-first traversal and assign each point to its nearest seed."""
    groups = np.zeros(len(distances), np.int64)
    min_distances = np.full(len(distances), np.inf)
    for group in range(min(n_groups, len(distances))):
        seed_distances = distances[min_distances.argmax()]
        groups[seed_distances < min_distances] = group
        min_distances = np.minimum(min_distances, seed_distances)
    return groups


def _find_block_top_k(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` highest-scoring rows for each query within one block."""
    data = data.sort_by("id")
    left = queries["vector"].combine_chunks()
    right = data["vector"].combine_chunks()
    width = max(
        vectors.value_lengths().to_numpy().max(initial=0) for vectors in (left, right)
    )
    candidates = _to_matrix(right, width)
    query_rows = queries["row"].to_numpy()
    data_rows = data["row"].to_numpy()
    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(left) if len(right) else 0, _QUERY_BATCH_SIZE):
        batch_idx = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(left)))
        scores = _exact_inner_products(
            _to_matrix(left.take(batch_idx), width), candidates
        )
        scores[query_rows[batch_idx, None] == data_rows] = _LONG.min
        for _ in range(min(k, len(right))):
            best_idx = scores.argmax(axis=1)
            results.append(
                np.stack([batch_idx, best_idx, scores[batch_idx - start, best_idx]])
            )
            scores[batch_idx - start, best_idx] = _LONG.min
    hits = np.concatenate(results, axis=1)
    query_idx, data_idx, score = hits[:, hits[2] > _LONG.min]
    ids = {
        "query_id": queries["id"].take(query_idx),
        "vec_id": data["id"].take(data_idx),
    }
    return pa.table({"query": query_rows[query_idx], **ids, "score": score})


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all inner products, using floats when they are exact and arbitrary-precision integers otherwise."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    if (
        np.abs(left_float).sum(axis=1).max() * np.abs(right_float).max(initial=0)
        < 2.0**52
    ):
        return (left_float @ right_float.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, _LONG.min + 1, _LONG.max
    ).astype(np.int64)


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().fill_null(0).to_numpy()
    )
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _collect_as_arrays(summary: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in summary.toArrow().columns]
