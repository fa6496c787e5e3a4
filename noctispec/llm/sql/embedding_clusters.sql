-- Five rounds of integer k-means from forty hashed seeds, measuring every vector against every centroid.
WITH RECURSIVE vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
centroids(n_rounds, cluster, centroid) AS (
    SELECT 0, row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1 AS cluster, vector
    FROM vectors
    QUALIFY cluster < 40
    UNION ALL (
        WITH nearest AS (
            SELECT vector, cluster FROM vectors, centroids
            QUALIFY 1 = row_number() OVER (
                PARTITION BY vec_id
                ORDER BY list_sum(list_transform(vector, lambda x, i: (x - centroid[i]) * (x - centroid[i]))), cluster
            )
        ),
        means AS (
            SELECT cluster, pos, (sum(x) - (sum(x) % count(*) + count(*)) % count(*)) // count(*) AS mean
            FROM (SELECT cluster, unnest(vector) AS x, unnest(range(64)) AS pos FROM nearest)
            GROUP BY ALL
        )
        SELECT n_rounds + 1, cluster, coalesce(moved, centroid)
        FROM centroids
        LEFT JOIN (SELECT cluster, list(mean::BIGINT ORDER BY pos) AS moved FROM means GROUP BY ALL) USING (cluster)
        WHERE n_rounds < 5
    )
),
members AS (
    SELECT vec_id, cluster, centroid,
           list_sum(list_transform(vector, lambda x, i: (x - centroid[i]) * (x - centroid[i])))::BIGINT AS distance
    FROM vectors, centroids
    WHERE n_rounds = 5
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster::INTEGER AS cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members
