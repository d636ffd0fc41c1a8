"""DuckDB reference query for brute-force nearest-neighbour search over the embeddings."""

NEAREST_EMBEDDINGS = """
WITH sound AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([entry FOR entry IN embedding IF isfinite(entry)]) = 64
), pairs AS (
    SELECT asker.vec_id AS query_id, other.vec_id AS neighbor_id, list_distance(asker.vector, other.vector) AS distance
    FROM sound asker, sound other
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY round(distance * distance, 9), neighbor_id)::INTEGER AS rank,
       neighbor_id, distance
FROM pairs QUALIFY rank <= 20
"""
