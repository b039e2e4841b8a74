-- NDCG@10, Kendall tau and coverage of the baseline, the stand-in factor model and the genre blend.
WITH {{R}}, {{H20}}, {{BASE}},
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
agg AS (SELECT user_id, movie_id, sum(weight * pred) AS b FROM parts GROUP BY user_id, movie_id),
preds AS (
  SELECT 'baseline' AS model, user_id, movie_id, rating, round(prediction, 9) AS p FROM P
  UNION ALL
  SELECT 'mf_fixed', user_id, movie_id, rating,
         round(prediction + CASE WHEN b_u IS NOT NULL AND b_i IS NOT NULL THEN
           (SELECT sum(((P.user_id * (f + 3)) % 17 - 8) / 16.0 * (((P.movie_id * (f + 3)) % 17 - 8) / 16.0))
            FROM range(4) t(f)) ELSE 0 END, 9) FROM P
  UNION ALL
  SELECT 'memf_fixed', P.user_id, P.movie_id, P.rating, round(coalesce(agg.b, P.prediction), 9)
  FROM P LEFT JOIN agg USING (user_id, movie_id)),
placed AS (
  SELECT *, count(*) OVER (PARTITION BY model, user_id) AS n,
         row_number() OVER (PARTITION BY model, user_id ORDER BY p DESC, movie_id) AS place,
         row_number() OVER (PARTITION BY model, user_id ORDER BY rating DESC) AS best
  FROM preds),
nd AS (
  SELECT model, user_id, sum(CASE WHEN place <= 10 THEN (pow(2.0, rating) - 1) / log2(place + 1) END)
         / sum(CASE WHEN best <= 10 THEN (pow(2.0, rating) - 1) / log2(best + 1) END) AS v
  FROM placed WHERE n >= 2 GROUP BY model, user_id),
pairs AS (
  SELECT a.model, a.user_id, sign(a.p - b.p) AS dp, sign(a.rating - b.rating) AS dt
  FROM preds a JOIN preds b ON a.model = b.model AND a.user_id = b.user_id AND a.movie_id < b.movie_id),
tau AS (
  SELECT model, user_id, coalesce(sum(dp * dt) / nullif(sqrt(sum(abs(dp)) * sum(abs(dt))), 0), 0) AS v
  FROM pairs GROUP BY model, user_id),
cov AS (SELECT model, count(DISTINCT movie_id) AS c FROM placed WHERE place <= 10 GROUP BY model)
SELECT model, avg(nd.v) AS ndcg, (SELECT avg(v) FROM tau WHERE tau.model = nd.model) AS tau,
       (SELECT c FROM cov WHERE cov.model = nd.model) / (SELECT CAST(count(DISTINCT movie_id) AS DOUBLE) FROM R)
         AS coverage, count(*) AS n_users
FROM nd GROUP BY model
