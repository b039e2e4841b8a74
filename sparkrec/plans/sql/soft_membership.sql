-- Soft membership to the stand-in centroids (vectors of the eight smallest movie ids).
WITH v AS (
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
k AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY s DESC, c) AS pos FROM s)
SELECT movie_id, c AS cluster, s / sum(s) OVER (PARTITION BY movie_id) AS weight, pos = 1 AS is_main
FROM k WHERE pos <= 3
