-- Main-cluster blend over stand-in soft membership: full main prediction, mean plus user bias elsewhere.
WITH {{R}}, {{H}}, {{BASE}},
v AS (
  SELECT movie_id, f, ((movie_id * (f + 3)) % 17 - 8) / 16.0 AS x
  FROM movies CROSS JOIN range(4) t(f)),
c AS (
  SELECT movie_id AS cid, CAST(row_number() OVER (ORDER BY movie_id) - 1 AS INTEGER) AS c
  FROM movies ORDER BY movie_id LIMIT 8),
d AS (
  SELECT v.movie_id, c.c, sqrt(sum((v.x - w.x) * (v.x - w.x))) AS d
  FROM v CROSS JOIN c JOIN v w ON w.movie_id = c.cid AND w.f = v.f
  GROUP BY v.movie_id, c.c),
s AS (
  SELECT movie_id, c,
         CASE WHEN max(d) OVER (PARTITION BY movie_id) < 1e-8 THEN 1.0
              ELSE exp(-1.0 * d / max(d) OVER (PARTITION BY movie_id)) END AS s
  FROM d),
k AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY s DESC, c) AS pos FROM s),
m AS (SELECT movie_id, c AS cluster, s / sum(s) OVER (PARTITION BY movie_id) AS weight, pos = 1 AS is_main
      FROM k WHERE pos <= 3),
tc AS (SELECT m.cluster, tr.* FROM tr JOIN m ON tr.movie_id = m.movie_id AND m.is_main),
cm AS (SELECT cluster, avg(rating) AS mu FROM tc GROUP BY cluster),
cu AS (SELECT cluster, user_id, avg(rating) - any_value(cm.mu) AS b_u
       FROM tc JOIN cm USING (cluster) GROUP BY cluster, user_id),
ci AS (SELECT cluster, movie_id, avg(rating) - any_value(cm.mu) AS b_i
       FROM tc JOIN cm USING (cluster) GROUP BY cluster, movie_id),
parts AS (
  SELECT te.user_id, te.movie_id, m.weight,
         CASE WHEN m.is_main THEN
           coalesce(cm.mu, 0) + coalesce(cu.b_u, 0) + coalesce(ci.b_i, 0)
           + CASE WHEN cu.b_u IS NOT NULL AND ci.b_i IS NOT NULL THEN
               (SELECT sum(((te.user_id * (f + 3) + 5 * m.cluster) % 17 - 8) / 16.0
                           * (((te.movie_id * (f + 3) + 5 * m.cluster) % 17 - 8) / 16.0)) FROM range(4) t(f))
             ELSE 0 END
         ELSE coalesce(cm.mu, 0) + coalesce(cu.b_u, 0) END AS pred
  FROM te JOIN m ON te.movie_id = m.movie_id
          LEFT JOIN cm ON cm.cluster = m.cluster
          LEFT JOIN cu ON cu.cluster = m.cluster AND cu.user_id = te.user_id
          LEFT JOIN ci ON ci.cluster = m.cluster AND ci.movie_id = te.movie_id),
agg AS (SELECT user_id, movie_id, sum(weight * pred) AS b FROM parts GROUP BY user_id, movie_id)
SELECT P.user_id, P.movie_id, P.rating, coalesce(agg.b, P.prediction) AS prediction
FROM P LEFT JOIN agg USING (user_id, movie_id)
