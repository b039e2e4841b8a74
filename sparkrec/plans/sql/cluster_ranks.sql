-- Factor ranks of each genre cluster by the genre rule and the k-means rule.
WITH {{R}},
cl AS (SELECT DISTINCT genre AS cluster, movie_id FROM genre_rows),
rated AS (SELECT DISTINCT movie_id FROM R),
sz AS (
  SELECT cluster, count(*) AS n_movies, count(rated.movie_id) AS n_rated
  FROM cl LEFT JOIN rated USING (movie_id) GROUP BY cluster)
SELECT cluster, n_movies, n_rated,
       CAST(floor(2 * cbrt(n_movies) + 1e-9) AS INTEGER) AS genre_rank,
       CAST(greatest(1, floor(exp(-5) * pow(n_rated, 0.75))) AS INTEGER) AS kmeans_rank,
       15 AS kmeans_epochs
FROM sz
