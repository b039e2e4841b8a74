-- Error of clipped baseline predictions on active users, popular and rare movies.
WITH {{R}}, {{H}}, {{BASE}},
E AS (
  SELECT least(greatest(prediction, 0.0), 5.0) - rating AS e,
         coalesce(bu.n_u, 0) AS nu, coalesce(bi.n_i, 0) AS ni
  FROM P LEFT JOIN bu USING (user_id) LEFT JOIN bi USING (movie_id))
SELECT 'users_ge_40' AS segment, count(e) AS n, sqrt(avg(e * e)) AS rmse, avg(e) AS bias,
       stddev_pop(e) AS sd FROM E WHERE nu >= 40
UNION ALL
SELECT 'movies_ge_1000', count(e), sqrt(avg(e * e)), avg(e), stddev_pop(e) FROM E WHERE ni >= 1000
UNION ALL
SELECT 'movies_le_10', count(e), sqrt(avg(e * e)), avg(e), stddev_pop(e) FROM E
WHERE ni <= 10 AND ni > 0
