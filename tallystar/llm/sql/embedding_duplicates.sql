WITH RECURSIVE usable AS MATERIALIZED (
    FROM ({{finite_vectors}}) WHERE len(list_filter(vector, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reachable(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, other FROM reachable JOIN links ON reached = one
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(reached) AS component_id FROM reachable GROUP BY vec_id)
