-- The baseline fitted on all earlier years and scored on each year's ratings.
WITH {{R}},
D AS (SELECT *, CAST(year(rated_at) AS INT) AS y FROM R),
Y AS (SELECT DISTINCT y FROM D WHERE y IS NOT NULL),
T AS (SELECT Y.y AS ty, D.* FROM Y JOIN D ON D.y IS NULL OR D.y < Y.y),
g AS (SELECT ty, avg(rating) AS mu, count(*) AS n FROM T GROUP BY ty),
u AS (SELECT ty, user_id, avg(rating) AS m FROM T GROUP BY ty, user_id),
i AS (SELECT ty, movie_id, avg(rating) AS m FROM T GROUP BY ty, movie_id)
SELECT D.y AS year, coalesce(max(g.n), 0) AS n_train, count(*) AS n_test,
       count(*) FILTER (WHERE u.m IS NULL) AS n_new_user,
       count(*) FILTER (WHERE i.m IS NULL) AS n_new_movie,
       sqrt(avg((mu + coalesce(u.m - mu, 0) + coalesce(i.m - mu, 0) - D.rating) ** 2)) AS rmse,
       sqrt(avg((mu - D.rating) ** 2)) AS rmse_mean
FROM D LEFT JOIN g ON g.ty = D.y
       LEFT JOIN u ON u.ty = D.y AND u.user_id = D.user_id
       LEFT JOIN i ON i.ty = D.y AND i.movie_id = D.movie_id
WHERE D.y IS NOT NULL GROUP BY D.y
