WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_count(embedding) = len(embedding) AND isfinite(list_sum(embedding))
      AND (list_min(embedding) < 0 OR list_max(embedding) > 0)
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a
    JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
), reachable(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reachable.vec_id, other FROM reachable JOIN links ON links.vec_id = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(reached) AS component_id, min(reached) = vec_id AS kept
FROM reachable
GROUP BY vec_id
