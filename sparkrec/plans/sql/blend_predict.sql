-- Uniform-weight blend of per-genre baseline plus stand-in factor predictions.
WITH {{R}}, {{H}}, {{BASE}},
cl AS (SELECT DISTINCT genre AS cluster, movie_id FROM genre_rows),
num AS (SELECT cluster, row_number() OVER (ORDER BY cluster) - 1 AS c FROM (SELECT DISTINCT cluster FROM cl)),
w AS (SELECT movie_id, cluster, 1.0 / count(*) OVER (PARTITION BY movie_id) AS weight FROM cl),
tc AS (SELECT cl.cluster, tr.* FROM tr JOIN cl USING (movie_id)),
cm AS (SELECT cluster, avg(rating) AS mu FROM tc GROUP BY cluster),
cu AS (SELECT cluster, user_id, avg(rating) - any_value(cm.mu) AS b_u
       FROM tc JOIN cm USING (cluster) GROUP BY cluster, user_id),
ci AS (SELECT cluster, movie_id, avg(rating) - any_value(cm.mu) AS b_i
       FROM tc JOIN cm USING (cluster) GROUP BY cluster, movie_id),
parts AS (
  SELECT te.user_id, te.movie_id, w.weight,
         coalesce(cm.mu, 0) + coalesce(cu.b_u, 0) + coalesce(ci.b_i, 0)
         + CASE WHEN cu.b_u IS NOT NULL AND ci.b_i IS NOT NULL THEN
             (SELECT sum(((te.user_id * (f + 3) + 5 * num.c) % 17 - 8) / 16.0
                         * (((te.movie_id * (f + 3) + 5 * num.c) % 17 - 8) / 16.0)) FROM range(4) t(f))
           ELSE 0 END AS pred
  FROM te JOIN w ON te.movie_id = w.movie_id
          JOIN num ON num.cluster = w.cluster
          LEFT JOIN cm ON cm.cluster = w.cluster
          LEFT JOIN cu ON cu.cluster = w.cluster AND cu.user_id = te.user_id
          LEFT JOIN ci ON ci.cluster = w.cluster AND ci.movie_id = te.movie_id),
agg AS (SELECT user_id, movie_id, sum(weight * pred) AS b FROM parts GROUP BY user_id, movie_id)
SELECT P.user_id, P.movie_id, P.rating, coalesce(agg.b, P.prediction) AS prediction
FROM P LEFT JOIN agg USING (user_id, movie_id)
