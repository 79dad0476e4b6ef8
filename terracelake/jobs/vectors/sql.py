"""DuckDB reference query that computes exact nearest neighbours by brute force for the vector job tests."""

NEAREST_NEIGHBOURS_SQL = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0)
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY round(similarity, 13) DESC, neighbour_id)::INT
           AS neighbour_rank,
       neighbour_id, similarity
FROM (SELECT q.vec_id, c.vec_id AS neighbour_id, list_cosine_similarity(q.v, c.v) AS similarity
      FROM usable q JOIN usable c ON len(q.v) = len(c.v) AND q.vec_id != c.vec_id)
QUALIFY neighbour_rank <= 5"""
