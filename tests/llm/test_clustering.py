"""Tests of the vantage-point tree and k-means clustering against brute-force reference implementations."""

import hashlib
import math
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lidowatch.llm import vantage_tree
from lidowatch.llm.clustering import cluster_embeddings
from lidowatch.llm.vantage_tree import VantageTree, to_integer_array
from tests.comparing import rows
from tests.llm.building import make_dataframe, add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def nearest(vector, centroids) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(vector, centroid)), n)
        for n, centroid in enumerate(centroids)
    )[::-1]


def reference_kmeans(
    records, num_clusters: int, num_iterations: int
) -> tuple[list[tuple], list[list[str]]]:
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in embedding])
        for vec_id, embedding in records
    ]
    sorted_by_hash = sorted(
        (hashlib.sha256(f"0:{vec_id}".encode()).hexdigest(), vector)
        for vec_id, vector in vectors
    )
    centroids = [vector for _, vector in sorted_by_hash[:num_clusters]]
    for _ in range(num_iterations):
        clusters = [[] for _ in centroids]
        for _, vector in vectors:
            clusters[nearest(vector, centroids)[0]].append(vector)
        centroids = [
            [sum(axis) // len(members) for axis in zip(*members)] or prev
            for members, prev in zip(clusters, centroids)
        ]
    assignments = sorted(
        (vec_id, *nearest(vector, centroids)) for vec_id, vector in vectors
    )
    return assignments, [list(map(str, centroid)) for centroid in centroids]


grid_points = st.lists(
    st.tuples(st.integers(-6, 6), st.integers(-6, 6)), min_size=1, max_size=40
)


@given(
    grid_points,
    grid_points,
    st.sampled_from([1, 1000, 2**26 + 1, 10**30]),
    st.sampled_from([1, 1000, 10**30]),
)
@settings(deadline=None, database=None, max_examples=300)
def test_tree_finds_nearest_neighbor_and_breaks_ties_by_lowest_index(
    points, queries, point_scale, query_scale
):
    points, queries = (
        np.array(points, object) * point_scale,
        np.array(queries, object) * query_scale,
    )
    actual = VantageTree.over(points).search(to_integer_array(queries))
    assert list(zip(*actual)) == [nearest(query, points) for query in queries]


def test_tree_search_prunes_most_points(monkeypatch):
    points, queries = np.random.default_rng(0).integers(10**6, size=(2, 2000, 3))
    tree = VantageTree.over(points)
    distance_counts = []
    distance_fn = vantage_tree._squared_distances
    monkeypatch.setattr(
        vantage_tree,
        "_squared_distances",
        lambda a, b: distance_counts.append(len(a)) or distance_fn(a, b),
    )
    assert np.array_equal(
        tree.search(queries)[0],
        ((queries[:, None] - points) ** 2).sum(axis=2).argmin(axis=1),
    )
    assert sum(distance_counts) < 0.02 * len(points) * len(queries)


@pytest.mark.usefixtures("tiny_batches")
def test_clustering_matches_reference_with_many_duplicate_vectors(spark):
    rng = Random(0)
    records = [
        (n, [rng.randint(-4, 4) / 1000 * (n % 2) for _ in range(3)])
        for n in range(-100, 100)
    ]
    assignments, clusters = cluster_embeddings(
        make_dataframe(spark, records, EMBEDDINGS_SCHEMA), 9, 3, rounds=4
    )
    expected, centroids = reference_kmeans(records, 9, 4)
    assert rows(assignments) == expected
    distances_by_cluster = [
        [distance for _, cluster, distance in expected if cluster == n]
        for n in range(9)
    ]
    assert rows(clusters) == [
        (n, centroids[n], len(dists), sum(dists))
        for n, dists in enumerate(distances_by_cluster)
    ]


def test_clustering_handles_edge_cases(spark):
    valid = [
        (1, [0.5, -0.5]),
        (1, [0.5, -0.5]),
        (2, [-3e38, 1e-9]),
        (3, [0.0, -1e-9]),
        (4, [0.25, 0.25]),
    ]
    invalid = [
        [],
        None,
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    input_df = add_conflicting_columns(
        make_dataframe(
            spark, [*valid, *enumerate(invalid), (None, [1.0, 1.0])], EMBEDDINGS_SCHEMA
        )
    )
    for num_clusters in (3, 8):
        assignments, clusters = cluster_embeddings(input_df, num_clusters, 2)
        assert (
            rows(assignments),
            [row[1] for row in rows(clusters)],
        ) == reference_kmeans(valid, num_clusters, 10)
    overflow_result = cluster_embeddings(input_df, 1, 2)
    assert (
        set(rows(overflow_result[0], "distance"))
        == set(rows(overflow_result[1], "inertia"))
        == {(None,)}
    )
    assert all(df.isEmpty() for df in cluster_embeddings(input_df.limit(0), 8, 2))
    with pytest.raises(ValueError, match="clusters"):
        cluster_embeddings(input_df, 2**22, 2)
