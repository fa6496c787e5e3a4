import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from noctispec.llm.clustering import cluster_vectors, nearest_centroids, pivot_distances
from tests.llm import plain
from tests.llm.made_up import count_rows_by, documents

SCHEMA = "vec_id bigint, embedding array<double>"


def make_blobs(n):
    """Generate synthetic embeddings around twelve cluster centers."""
    rng = np.random.default_rng(0)
    return list(
        enumerate(
            (
                rng.normal(0, 5, (12, 3))[np.arange(n) % 12]
                + rng.normal(0, 0.3, (n, 3))
            ).tolist()
        )
    )


INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, 2.0],
    [1.0] * 4,
    [None, 0.0, 0.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
]
ROWS = [
    *make_blobs(600),
    *((i, [-0.001, 0.0, 0.001]) for i in range(1000, 1300)),
    *enumerate(INVALID_EMBEDDINGS, 2000),
    *[
        (3000, [1.0, 1.0, 1.0]),
        (3000, [1.0, 1.0, 1.0]),
        (3000, [9.0, 9.0, 9.0]),
        (None, [2.0, 2.0, 2.0]),
    ],
    (-(2**63), [3e6, -3e6, 0.0]),
]
LATTICE = list(
    enumerate([float(x), float(y), 0.0] for x in range(-4, 5) for y in range(-4, 5))
)

# Each case is (rows, clusters, dimensions, iterations, scale, seed).
CASES = {
    "blobs": (ROWS, 20, 3, 5, 256, 2),
    "ties": (LATTICE, 9, 3, 2, 1, 0),
    "fewer vectors than clusters": (ROWS[-12:], 20, 3, 1, 256, 2),
    "nothing usable": (list(enumerate(INVALID_EMBEDDINGS)), 3, 3, 1, 256, 2),
    "empty": ([], 3, 3, 1, 256, 2),
}


@pytest.fixture(scope="module")
def results(spark, compute):
    def run_clustering(rows, *args):
        embeddings_df = documents(spark, rows, SCHEMA).selectExpr(
            "*", "1 AS vector", "2 AS cluster", "3 AS x"
        )
        result = cluster_vectors(embeddings_df, *args, n_pivots=4)
        return result.members.join(result.clusters, "cluster", "full")

    return compute(
        **{
            name: lambda case=case: run_clustering(*case)
            for name, case in CASES.items()
        }
    )


@pytest.mark.parametrize("case", CASES)
def test_clusters_match_brute_force_k_means(results, case):
    members, centroids = plain.k_means(*CASES[case])
    assert count_rows_by(
        [row for row in results[case] if row["n_vectors"]],
        "vec_id",
        "distance",
        "cluster",
    ) == Counter(members)
    clusters = {
        row["cluster"]: (row["centroid"], row["n_vectors"], row["inertia"])
        for row in results[case]
    }
    distances_by_cluster = [
        [distance for _, distance, cluster_id in members if cluster_id == i]
        for i in range(len(centroids))
    ]
    assert clusters == {
        i: (centroids[i], len(distances), sum(distances))
        for i, distances in enumerate(distances_by_cluster)
    }


def test_pivots_prune_most_centroids_for_well_separated_blobs(results):
    assert (
        np.mean(
            [
                row["n_measured"]
                for row in results["blobs"]
                if row["vec_id"] in range(600)
            ]
        )
        < 3
    )


@settings(deadline=None, database=None, max_examples=200, derandomize=True)
@given(st.integers(0, 10**6), st.integers(1, 3), st.sampled_from([1, 3, 10**8]))
def test_rounded_bounds_never_prune_tied_centroid(seed, dimensions, scale):
    """Points on a small lattice are often collinear with a pivot, in which case the bound equals the distance."""
    points = np.random.default_rng(seed).integers(-4, 5, (70, dimensions)) * scale
    vectors, centroids, pivots = np.split(points, [60, 67])
    distance_tables = pivot_distances(vectors, pivots), pivot_distances(
        centroids, pivots
    )
    cluster_ids, distances, _ = nearest_centroids(
        vectors, distance_tables[0], centroids, distance_tables[1]
    )
    assert list(zip(distances, cluster_ids)) == [
        plain.find_nearest_centroid(vector, centroids.tolist())
        for vector in vectors.tolist()
    ]


def test_raises_on_distance_overflow(spark):
    with pytest.raises(ValueError, match="too long for exact"):
        cluster_vectors(documents(spark, [(1, [1e300]), (2, [0.0])], SCHEMA), 2, 1)
