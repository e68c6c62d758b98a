WITH vectors AS (
    SELECT vec_id, min(list_transform(embedding, lambda x: floor(64 * x::DOUBLE))) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x) AND abs(x) < 1e6)) = len(embedding)
    GROUP BY vec_id
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           coalesce(list_sum(list_transform(q.vector, lambda x, i: x * v.vector[i])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
