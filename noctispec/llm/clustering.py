"""Exact k-means on integer vectors, with a LAESA pivot table (Micó, Oncina and Vidal, 1994).

Each vector's distances to a few fixed *pivots* are precomputed. By the triangle inequality, the
difference between a vector's and a centroid's distances to any pivot is a lower bound on the distance
between them. In each iteration, centroids are evaluated in order of that bound until it exceeds the
best distance found so far.

Each iteration scans the materialised table once. Tasks pre-aggregate their cluster sums, so vectors
are never shuffled and skewed clusters are safe. Only the centroids are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.functions import literals
from noctispec.functions.numbers import is_finite
from noctispec.llm.arrays import to_list_array
from noctispec.llm.scratch import store
from noctispec.plans.arrow import from_matrix, create_local_df, to_matrix
from noctispec.plans.workspace import drop_scratch_table

# The squared distance between two vectors with norms up to this limit fits in 64 bits.
_MAX_VECTOR_NORM = 1.5e9

# Lower bounds are floats. Reducing them by this fraction of their terms absorbs any rounding error.
_ROUNDING_TOLERANCE = 1e-12

_PIVOT_CANDIDATES = 256
_MAX_BOUNDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class ClusteringResult:
    """Final cluster assignments and per-cluster statistics.

    ``members`` has each vector's ``vec_id``, ``cluster``, squared ``distance`` and ``n_measured``, the
    number of centroids not pruned by the lower bounds. ``clusters`` has each ``cluster`` with its
    ``centroid``, ``n_vectors`` and ``inertia``, the sum of squared distances.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    embeddings_df: DataFrame,
    n_clusters: int,
    dimensions: int,
    n_iterations: int = 5,
    scale: float = 256,
    seed: int = 0,
    n_pivots: int = 16,
) -> ClusteringResult:
    """Cluster rows of ``vec_id`` and ``embedding``, quantising each component ``x`` to ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``SEED:VEC_ID``, in that order. Each
    iteration assigns every vector to the nearest centroid (lowest index on ties) and updates the centroid
    of each non-empty cluster to the floor of its mean. A final assignment follows the last iteration.
    The pivots do not affect the clustering.

    Embeddings are dropped if they are null, do not match ``dimensions``, or have a null or non-finite
    component. Duplicate rows are kept. During initialisation, rows with the same ID are ordered by vector
    and null IDs sort last. Having fewer vectors than ``n_clusters`` produces fewer clusters, and empty input
    produces none. Other columns are not read. Vectors whose distances could overflow 64 bits raise an error.
    """
    if min(n_clusters, dimensions, n_pivots) < 1 or n_iterations < 0:
        raise ValueError(
            "need at least one cluster, dimension and pivot, and no negative number of rounds"
        )
    is_valid = f"size(embedding) = {dimensions} AND forall(embedding, x -> {is_finite('double(x)')})"
    vectors_df = embeddings_df.filter(is_valid).selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({literals.double(scale)} * double(x))) AS vector",
    )
    sample_order = F.expr(f"sha2(concat('{seed}:', vec_id), 256)").asc_nulls_last()
    sampled_rows = (
        vectors_df.orderBy(sample_order, "vector")
        .limit(max(n_clusters, _PIVOT_CANDIDATES))
        .collect()
    )
    candidates = np.array([row.vector for row in sampled_rows], np.int64).reshape(
        -1, dimensions
    )
    centroids, pivots = candidates[:n_clusters], _select_farthest_pivots(
        candidates, n_pivots
    )

    indexed_df = store(_with_pivot_distances(vectors_df, pivots), "pivot-table")
    for _ in range(n_iterations):
        centroids = _update_centroids(indexed_df, centroids, pivots)
    members_df = store(
        _assign_clusters(indexed_df, centroids, pivots), "cluster-members"
    )
    drop_scratch_table(indexed_df)

    stats = {
        row[0]: row[1:]
        for row in members_df.groupBy("cluster")
        .agg(F.count("*"), F.sum("distance"))
        .collect()
    }
    rows = [
        (cluster, centroid, *stats.get(cluster, (0, 0)))
        for cluster, centroid in enumerate(centroids.tolist())
    ]
    schema = "cluster int, centroid array<bigint>, n_vectors bigint, inertia bigint"
    return ClusteringResult(
        members_df, create_local_df(embeddings_df.sparkSession, rows, schema)
    )


def nearest_centroids(
    vectors: np.ndarray,
    vectors_to_pivots: np.ndarray,
    centroids: np.ndarray,
    centroids_to_pivots: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid, its exact squared distance, and the number of centroids evaluated."""
    lower_bounds = np.zeros((len(vectors), len(centroids)))
    for vector_dists, centroid_dists in zip(vectors_to_pivots.T, centroids_to_pivots.T):
        np.maximum(
            lower_bounds,
            np.abs(vector_dists[:, None] - centroid_dists),
            out=lower_bounds,
        )
    lower_bounds -= _ROUNDING_TOLERANCE * (
        vectors_to_pivots.max(axis=1, keepdims=True) + centroids_to_pivots.max()
    )

    cluster, n_evaluated = np.zeros((2, len(vectors)), np.int32)
    best_dist = np.full(len(vectors), np.iinfo(np.int64).max)
    active = np.arange(len(vectors))
    for next_centroid in np.argsort(lower_bounds, axis=1).T:
        active = active[
            lower_bounds[active, next_centroid[active]] <= np.sqrt(best_dist[active])
        ]
        if not len(active):
            break
        candidate = next_centroid[active]
        diffs = vectors[active] - centroids[candidate]
        distance = np.einsum("ij,ij->i", diffs, diffs)
        is_better = (distance < best_dist[active]) | (distance == best_dist[active]) & (
            candidate < cluster[active]
        )
        cluster[active[is_better]], best_dist[active[is_better]] = (
            candidate[is_better],
            distance[is_better],
        )
        n_evaluated[active] += 1
    return cluster, best_dist, n_evaluated


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    float_vectors = vectors.astype(np.float64)
    if (np.linalg.norm(float_vectors, axis=1) > _MAX_VECTOR_NORM).any():
        raise ValueError(
            "an embedding is too long for exact 64-bit distances; use a smaller scale"
        )
    return np.column_stack(
        [np.linalg.norm(float_vectors - pivot, axis=1) for pivot in pivots]
    )


def _select_farthest_pivots(candidates: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots from the candidates by farthest-first traversal."""
    selected = []
    min_distances = np.full(len(candidates), np.inf)
    for _ in range(min(n_pivots, len(candidates))):
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, pivot_distances(candidates, candidates[selected[-1:]])[:, 0]
        )
    return candidates[selected]


def _with_pivot_distances(vectors_df: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<double>")
    def compute_distances(batch: pa.Array) -> pa.Array:
        return from_matrix(pivot_distances(to_matrix(batch, pivots.shape[1]), pivots))

    return vectors_df.withColumn("to_pivots", compute_distances("vector"))


def _search_batches(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, tuple[np.ndarray, ...]]]:
    """Yield the IDs, vectors and ``nearest_centroids`` results for each size-bounded chunk of rows."""
    for batch in batches:
        centroids_to_pivots, chunk_size = (
            pivot_distances(centroids, pivots),
            _MAX_BOUNDS_PER_BATCH // len(centroids) + 1,
        )
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            vectors = to_matrix(chunk["vector"], pivots.shape[1])
            to_pivots = to_matrix(chunk["to_pivots"], len(pivots))
            yield chunk["vec_id"], vectors, nearest_centroids(
                vectors, to_pivots, centroids, centroids_to_pivots
            )


def _update_centroids(
    indexed_df: DataFrame, centroids: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        for _, vectors, (cluster, _, _) in _search_batches(batches, centroids, pivots):
            np.add.at(sums, cluster, vectors)
            sizes += np.bincount(cluster, minlength=len(sizes))
        non_empty = np.flatnonzero(sizes)
        components = to_list_array(
            np.arange(len(non_empty) + 1) * sums.shape[1], sums[non_empty].ravel()
        )
        yield pa.record_batch(
            {"cluster": non_empty, "size": sizes[non_empty], "components": components}
        )

    totals_df = (
        indexed_df.mapInArrow(
            aggregate_partition, "cluster bigint, size bigint, components array<bigint>"
        )
        .selectExpr("cluster", "size", "posexplode(components) AS (pos, component)")
        .groupBy("cluster", "pos")
        .agg(
            F.expr("sum(cast(component AS decimal(28))) AS total"),
            F.sum("size").alias("size"),
        )
    )
    cluster, pos, mean = (
        totals_df.selectExpr("cluster", "pos", "(total - pmod(total, size)) DIV size")
        .toArrow()
        .columns
    )
    new_centroids = centroids.copy()
    new_centroids[cluster.to_numpy(), pos.to_numpy()] = mean.to_numpy()
    return new_centroids


def _assign_clusters(
    indexed_df: DataFrame, centroids: np.ndarray, pivots: np.ndarray
) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vec_ids, _, assignments in _search_batches(batches, centroids, pivots):
            yield pa.record_batch(
                [vec_ids, *assignments], ["vec_id", "cluster", "distance", "n_measured"]
            )

    return indexed_df.mapInArrow(
        assign_partition, "vec_id bigint, cluster int, distance bigint, n_measured int"
    )
