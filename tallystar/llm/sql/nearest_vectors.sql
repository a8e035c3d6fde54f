WITH quantized AS MATERIALIZED (
    SELECT vec_id, list_transform(vector, lambda x: floor(64 * x)) AS weights FROM ({{finite_vectors}})
)
SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.weights, c.weights)::BIGINT AS score,
       (row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, c.vec_id))::INT AS rank
FROM quantized q JOIN quantized c ON q.vec_id <> c.vec_id
WHERE q.vec_id % 20 = 0
QUALIFY rank <= 20
