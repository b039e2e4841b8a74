-- Holdout error of each genre cluster's own baseline beside the global one.
WITH {{R}}, {{H}}, {{BASE}},
cl AS (SELECT DISTINCT genre AS cluster, movie_id FROM genre_rows),
tc AS (SELECT cl.cluster, tr.* FROM tr JOIN cl USING (movie_id)),
cm AS (SELECT cluster, avg(rating) AS mu_c, count(*) AS n FROM tc GROUP BY cluster),
cu AS (SELECT cluster, user_id, avg(rating) AS m FROM tc GROUP BY cluster, user_id),
ci AS (SELECT cluster, movie_id, avg(rating) AS m FROM tc GROUP BY cluster, movie_id),
E AS (SELECT cl.cluster, count(*) AS n_test,
             sqrt(avg((mu_c + coalesce(cu.m - mu_c, 0) + coalesce(ci.m - mu_c, 0) - P.rating) ** 2)) AS rmse,
             sqrt(avg((P.prediction - P.rating) ** 2)) AS rmse_global
      FROM P JOIN cl USING (movie_id) LEFT JOIN cm ON cm.cluster = cl.cluster
             LEFT JOIN cu ON cu.cluster = cl.cluster AND cu.user_id = P.user_id
             LEFT JOIN ci ON ci.cluster = cl.cluster AND ci.movie_id = P.movie_id
      GROUP BY cl.cluster)
SELECT s.cluster, s.n_movies, coalesce(cm.n, 0) AS n_train, coalesce(E.n_test, 0) AS n_test,
       E.rmse, E.rmse_global, round(E.rmse, 9) > round(E.rmse_global, 9) AS worse
FROM (SELECT cluster, count(*) AS n_movies FROM cl GROUP BY cluster) s
     LEFT JOIN cm USING (cluster) LEFT JOIN E USING (cluster)
