WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asker.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asker.vector, other.vector)]), 0)::BIGINT AS score
    FROM vectors AS asker JOIN vectors AS other ON asker.vec_id != other.vec_id
    WHERE asker.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
