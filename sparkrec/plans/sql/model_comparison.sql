-- Model-by-metric table for the global mean, the baseline and the stand-in factor model.
WITH {{R}}, {{H}}, {{BASE}},
mf AS (
  SELECT P.*, P.prediction + CASE WHEN P.b_u IS NOT NULL AND P.b_i IS NOT NULL THEN
           (SELECT sum(((P.user_id * (f + 3)) % 17 - 8) / 16.0 * (((P.movie_id * (f + 3)) % 17 - 8) / 16.0))
            FROM range(4) t(f)) ELSE 0 END AS pmf
  FROM P),
preds AS (
  SELECT 'global_mean' AS model, user_id, movie_id, (SELECT mu FROM g) - rating AS e FROM P
  UNION ALL SELECT 'baseline', user_id, movie_id, prediction - rating FROM P
  UNION ALL SELECT 'mf_fixed', user_id, movie_id, pmf - rating FROM mf),
E AS (
  SELECT preds.*, coalesce(bu.n_u, 0) AS nu, coalesce(bi.n_i, 0) AS ni
  FROM preds LEFT JOIN bu USING (user_id) LEFT JOIN bi USING (movie_id)),
W AS (
  SELECT model, avg(e * e) AS mse, avg(e) AS bias, stddev_pop(e) AS sd,
         sqrt(avg(CASE WHEN nu >= 40 THEN e * e END)) AS users_ge_40,
         sqrt(avg(CASE WHEN ni >= 1000 THEN e * e END)) AS movies_ge_1000,
         sqrt(avg(CASE WHEN ni <= 10 AND ni > 0 THEN e * e END)) AS movies_le_10
  FROM E GROUP BY model)
SELECT model, metric, value FROM (
  SELECT model, 'rmse' AS metric, sqrt(mse) AS value FROM W
  UNION ALL SELECT model, 'mse', mse FROM W
  UNION ALL SELECT model, 'bias', bias FROM W
  UNION ALL SELECT model, 'sd', sd FROM W
  UNION ALL SELECT model, 'users_ge_40', users_ge_40 FROM W
  UNION ALL SELECT model, 'movies_ge_1000', movies_ge_1000 FROM W
  UNION ALL SELECT model, 'movies_le_10', movies_le_10 FROM W)
