-- Mean per-user Kendall tau-b of baseline predictions against truth, fraction holdout.
WITH {{R}}, {{H20}}, {{BASE}},
pairs AS (
  SELECT a.user_id, sign(a.prediction - b.prediction) AS dp, sign(a.rating - b.rating) AS dt
  FROM P a JOIN P b ON a.user_id = b.user_id AND a.movie_id < b.movie_id),
pu AS (
  SELECT user_id, sum(dp * dt) AS s,
         sum(CASE WHEN dp <> 0 THEN 1 ELSE 0 END) AS up,
         sum(CASE WHEN dt <> 0 THEN 1 ELSE 0 END) AS ut
  FROM pairs GROUP BY user_id),
t AS (SELECT CASE WHEN up > 0 AND ut > 0 THEN s / sqrt(up * ut) END AS tau FROM pu)
SELECT avg(coalesce(tau, 0.0)) AS mean_tau_zero, avg(tau) AS mean_tau_skip,
       count(*) AS n_users, count(tau) AS n_defined
FROM t
