import math
from collections import defaultdict

import numpy as np
import pytest

from reelframe.llm import queries
from reelframe.llm.centroids import CentroidGraph, euclidean_distances
from reelframe.llm.neighbours import build_index, measure_recall, search
from reelframe.sources.tables import create_small_dataframe
from tests.llm.corpus import read_stored_rows, with_clashing_columns


def embeddings(spark, rows):
    return create_small_dataframe(
        spark, list(rows), "vec_id bigint, embedding array<float>"
    )


def generate_clustered_vectors(count, dimension=8, seed=0):
    rng = np.random.default_rng(seed)
    centres = 4 * rng.normal(size=(12, dimension))
    return centres[rng.integers(12, size=count)] + rng.normal(size=(count, dimension))


def group_by_query(result_df):
    neighbours_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append(row)
    return neighbours_by_query


def test_query_meets_recall_target_with_exact_distances(spark, supplied):
    rows = read_stored_rows(supplied, "embeddings")
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    neighbours_by_query = group_by_query(
        queries.nearest_neighbours(spark, supplied.folder)
    )
    assert set(neighbours_by_query) == {id_ for id_ in vectors if id_ % 100 == 0}
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        distances = {
            id_: math.dist(vectors[query_id], v)
            for id_, v in vectors.items()
            if id_ != query_id
        }
        ids = [row.vec_id for row in neighbours]
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [row.score for row in neighbours] == pytest.approx(
            sorted(map(distances.get, ids)), 1e-12
        )
        hits += len(set(ids) & set(sorted(distances, key=distances.get)[:10]))
    assert hits >= 0.9 * 10 * len(neighbours_by_query)


def test_clustered_vectors_reach_high_recall_with_few_probes(spark):
    points = generate_clustered_vectors(6000)
    vectors_df = embeddings(spark, enumerate(points.tolist()))
    index = build_index(vectors_df)
    assert index.sizes.sum() == len(points)
    assert measure_recall(index, vectors_df.filter("vec_id % 20 = 0")) >= 0.95
    probe_counts = [
        len(index.graph.route(point, index.ratio, index.sizes, 11))
        for point in points[:200]
    ]
    assert np.mean(probe_counts) < len(index.sizes) / 8


def test_posting_lists_are_balanced_and_boundary_vectors_are_replicated():
    points = generate_clustered_vectors(4000)
    assignments = CentroidGraph.fit(points, 50).assign(points, 4, 1.1)
    assert np.bincount(assignments[:, 0]).max() < 2.5 * len(points) / 50
    assert 0.05 < (assignments[:, 1] >= 0).mean() < 0.8


def test_graph_search_finds_the_nearest_centroid():
    points = generate_clustered_vectors(8000)
    graph = CentroidGraph.fit(points, 400)
    sizes = np.full(len(graph.centres), 20)
    is_correct = [
        graph.route(p, 1.0, sizes, 1)[0]
        == euclidean_distances(p, graph.centres).argmin()
        for p in points[:300]
    ]
    assert np.mean(is_correct) >= 0.98


def test_tiling_skewed_vectors_preserves_results_and_breaks_ties_by_id(spark):
    points = generate_clustered_vectors(900)
    points[::3] = points[0]
    vectors_df = embeddings(spark, enumerate(points.tolist()))
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 2 = 0")
    neighbours_by_query = group_by_query(search(index, queries_df, tile_side=40))
    assert [(row.vec_id, row.score) for row in neighbours_by_query[6]] == [
        (id_, 0.0) for id_ in range(0, 33, 3) if id_ != 6
    ]
    assert neighbours_by_query == group_by_query(search(index, queries_df))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (1, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (3, [4.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    vectors_df = with_clashing_columns(embeddings(spark, rows))
    neighbours_by_query = group_by_query(search(build_index(vectors_df), vectors_df))
    assert set(neighbours_by_query) == {0, 1, 2, 3}
    assert neighbours_by_query[0] == [
        (0, 1, 1, math.sqrt(2)),
        (0, 2, 2, math.sqrt(2)),
        (0, 3, 3, 5.0),
    ]


def test_search_only_compares_vectors_of_the_same_dimension(spark):
    count_by_dim = {8: 4300, 6: 4200, 5: 120, 3: 4}
    points = [
        point
        for dim, count in count_by_dim.items()
        for point in generate_clustered_vectors(count, dim)
    ]
    points = [point.astype(np.float32).tolist() for point in points]
    vectors_df = embeddings(spark, enumerate(points))
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    neighbours_by_query = group_by_query(search(index, queries_df, tile_side=100))
    assert set(neighbours_by_query) == set(range(0, len(points), 20))
    hits_by_dim = defaultdict(list)
    for query_id, neighbours in neighbours_by_query.items():
        query_vector = points[query_id]
        distances = {
            i: math.dist(query_vector, p)
            for i, p in enumerate(points)
            if len(p) == len(query_vector)
        }
        ids = [row.vec_id for row in neighbours]
        assert [row.score for row in neighbours] == pytest.approx(
            sorted(distances[i] for i in ids)
        )
        hits_by_dim[len(query_vector)] += [
            i in ids for i in sorted(distances, key=distances.get)[1:11]
        ]
    assert min(np.mean(hits_by_dim[8]), np.mean(hits_by_dim[6])) >= 0.95
    assert all(hits_by_dim[5] + hits_by_dim[3])
    assert measure_recall(index, queries_df) == pytest.approx(
        np.mean(sum(hits_by_dim.values(), []))
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = embeddings(spark, rows)
    assert search(build_index(vectors_df), vectors_df).isEmpty()
