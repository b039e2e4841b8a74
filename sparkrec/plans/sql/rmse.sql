-- Root mean squared error of the baseline on the holdout's test ratings.
WITH {{R}}, {{H}}, {{BASE}}
SELECT count(*) AS n, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse
FROM (SELECT prediction - rating AS e FROM P)
