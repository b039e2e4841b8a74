-- Error on test ratings whose movie has exactly ten train ratings.
WITH {{R}}, {{H}}, {{BASE}},
E AS (
  SELECT least(greatest(prediction, 0.0), 5.0) - rating AS e, coalesce(bi.n_i, 0) AS ni
  FROM P LEFT JOIN bi USING (movie_id))
SELECT count(e) AS n, sqrt(avg(e * e)) AS rmse, avg(e) AS bias, stddev_pop(e) AS sd
FROM E WHERE ni = 10
