-- RMSE, bias and error deviation of clipped baseline predictions.
WITH {{R}}, {{H}}, {{BASE}}
SELECT count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(e) AS bias, stddev_pop(e) AS sd
FROM (SELECT least(greatest(prediction, 0.0), 5.0) - rating AS e FROM P)
