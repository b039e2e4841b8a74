-- Each genre cluster's valid ratings, re-indexed densely inside the cluster.
WITH {{R}},
cl AS (SELECT DISTINCT genre AS cluster, movie_id FROM genre_rows),
rc AS (SELECT cl.cluster, R.user_id, R.movie_id, R.rating FROM R JOIN cl USING (movie_id))
SELECT cluster, user_id, movie_id,
       CAST(dense_rank() OVER (PARTITION BY cluster ORDER BY user_id) - 1 AS BIGINT) AS user_idx,
       CAST(dense_rank() OVER (PARTITION BY cluster ORDER BY movie_id) - 1 AS BIGINT) AS movie_idx,
       rating
FROM rc
