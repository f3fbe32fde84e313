import math

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import create_df, sort_rows
from tripmart.llm import neighbours, queries

SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(rows, query_modulus, k):
    rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vec_id is not None and vector is not None
    ]
    results = []
    for index, (vec_id, query) in enumerate(rows):
        if vec_id % query_modulus == 0:
            candidates = rows[:index] + rows[index + 1 :]
            ranked = sorted(
                (-sum(a * b for a, b in zip(query, vector)), candidate_id)
                for candidate_id, vector in candidates
            )
            results += [
                (vec_id, rank, candidate_id, -neg_score)
                for rank, (neg_score, candidate_id) in enumerate(ranked[:k], 1)
            ]
    return sort_rows(results)


def generate_clustered_vectors(n_rows):
    rng = np.random.default_rng(0)
    centroids = 1000 * np.eye(6, dtype=int)[np.arange(n_rows) % 6]
    return list(enumerate((centroids + rng.integers(-9, 9, (n_rows, 6))).tolist()))


def test_small_blocks_ties_and_edge_cases_match_brute_force(spark):
    rows = generate_clustered_vectors(300) + [
        (vec_id, [5, -5, 900, 0, 0, 0]) for vec_id in range(300, 450)
    ]
    rows += [
        (700, [0] * 6),
        (707, []),
        (714, [-3, 1]),
        (714, [-3, 1]),
        (721, None),
        (None, [9999] * 6),
    ]
    is_query = F.col("vec_id") % 7 == 0
    result_df = neighbours.top_inner_products(
        create_df(spark, rows, SCHEMA), is_query, 4, query_block=8, data_block=64
    )
    assert sort_rows(result_df.collect()) == brute_force_top_k(rows, 7, 4)


def test_routes_rows_only_to_candidate_groups(spark):
    vectors_df = create_df(
        spark, generate_clustered_vectors(600), "id long, vector array<long>"
    ).select("id", "vector")
    _, routed_df = neighbours.route_to_groups(
        vectors_df.withColumn("is_query", F.lit(True)), 3, 24, 100, 10_000
    )
    assert routed_df.select("group").distinct().count() == 6
    assert routed_df.select("group", "row").distinct().count() < 2 * 600


def test_handles_fewer_than_k_rows_large_scores_and_empty_input(spark):
    rows = [(0, [2**31 + 1, 1]), (1, [2**31 - 1, 1]), (2, [2**31 - 1, 2])]
    for input_rows in (rows, []):
        result_df = neighbours.top_inner_products(
            create_df(spark, input_rows, SCHEMA), F.lit(True), 5
        )
        assert sort_rows(result_df.collect()) == brute_force_top_k(input_rows, 1, 5)


def test_quantize_returns_null_for_null_or_non_finite_values(spark):
    vectors = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf], []]
    vectors_df = create_df(spark, [(vector,) for vector in vectors], "v array<float>")
    result_df = vectors_df.select(neighbours.quantize(F.col("v"), 256))
    assert [row[0] for row in result_df.collect()] == [
        [128, -1],
        None,
        None,
        None,
        None,
        [],
    ]


def test_nearest_embeddings_match_brute_force(spark, small_data):
    embedding_rows = queries.read_table(spark, small_data, "embeddings").collect()
    rows = [
        (row.vec_id, [math.floor(256 * x) for x in row.embedding])
        for row in embedding_rows
    ]
    assert sort_rows(
        queries.nearest_embeddings(spark, small_data).collect()
    ) == brute_force_top_k(rows, 50, 5)
