WITH RECURSIVE usable AS (
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
components AS (
    SELECT vec_id, unnest(range(64)) AS axis, floor(1024 * unnest(embedding)::DOUBLE)::HUGEINT AS x FROM usable),
seeds AS (
    SELECT vec_id, row_number() OVER (ORDER BY sha256('3:' || vec_id))::INTEGER - 1 AS cluster
    FROM usable QUALIFY cluster < 8),
centroids(step, cluster, axis, centre) AS (
    SELECT 0, cluster, axis, x FROM seeds JOIN components USING (vec_id)
    UNION ALL (
        WITH distances AS (
            SELECT vec_id, cluster, sum((x - centre) * (x - centre)) AS distance
            FROM centroids JOIN components USING (axis) GROUP BY ALL),
        nearest AS (FROM distances QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1),
        sums AS (
            SELECT cluster, axis, sum(x) AS total, count(*) AS n
            FROM nearest JOIN components USING (vec_id) GROUP BY ALL)
        SELECT step + 1, cluster, axis, coalesce((total - (total % n + n) % n) // n, centre)
        FROM centroids LEFT JOIN sums USING (cluster, axis) WHERE step < 10)),
last AS (FROM centroids WHERE step = 10),
assigned AS (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre)) AS distance
    FROM last JOIN components USING (axis) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1),
checksums AS (SELECT cluster, sha256(string_agg(centre, ',' ORDER BY axis)) AS centroid_sha256 FROM last GROUP BY ALL)
SELECT vec_id, cluster, distance::BIGINT AS distance,
       (sum(assigned.distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(assigned.distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned JOIN checksums USING (cluster)
