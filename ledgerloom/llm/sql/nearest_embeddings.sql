WITH codes AS (
    SELECT vec_id,
           [i FOR i IN range(1, len(embedding) + 1) IF embedding[i] > 0 AND NOT isnan(embedding[i])]
               AS ones
    FROM embeddings WHERE len(embedding) > 0
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbour_id,
           (len(q.ones) + len(c.ones) - 2 * len(list_intersect(q.ones, c.ones)))::INT AS distance
    FROM codes q JOIN codes c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INT AS rank,
       neighbour_id, distance
FROM distances QUALIFY rank <= 10
