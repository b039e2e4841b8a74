-- Error decomposition for every distinct train count of the movie.
WITH {{R}}, {{H}}, {{BASE}},
E AS (
  SELECT least(greatest(prediction, 0.0), 5.0) - rating AS e, coalesce(bi.n_i, 0) AS ni
  FROM P LEFT JOIN bi USING (movie_id))
SELECT CAST(ni AS BIGINT) AS n_ratings, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(e) AS bias,
       stddev_pop(e) AS sd
FROM E GROUP BY ni
