-- Per busy user and genre cluster: consumed and recommended movie counts plus epsilon.
WITH {{R}}, {{H20}}, {{BASE}},
cl AS (SELECT DISTINCT genre AS cluster, movie_id FROM genre_rows),
users AS (SELECT user_id, b_u FROM bu WHERE n_u > 20),
cand AS (
  SELECT u.user_id, bi.movie_id, (SELECT mu FROM g) + u.b_u + bi.b_i AS score
  FROM users u CROSS JOIN bi
  WHERE NOT EXISTS (SELECT 1 FROM tr WHERE tr.user_id = u.user_id AND tr.movie_id = bi.movie_id)),
rec AS (
  SELECT user_id, movie_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS p
    FROM cand) WHERE p <= 20),
cons AS (SELECT tr.user_id, tr.movie_id FROM tr JOIN users USING (user_id)),
cc AS (SELECT user_id, cluster, count(*) AS c FROM cons JOIN cl USING (movie_id) GROUP BY ALL),
rc AS (SELECT user_id, cluster, count(*) AS c FROM rec JOIN cl USING (movie_id) GROUP BY ALL),
grid AS (SELECT user_id, cluster FROM users CROSS JOIN (SELECT DISTINCT cluster FROM cl))
SELECT grid.user_id, grid.cluster, coalesce(cc.c, 0) + 0.001 AS consumed,
       coalesce(rc.c, 0) + 0.001 AS recommended
FROM grid LEFT JOIN cc USING (user_id, cluster) LEFT JOIN rc USING (user_id, cluster)
