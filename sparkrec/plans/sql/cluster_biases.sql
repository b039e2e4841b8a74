-- Per genre cluster: the baseline's mean and biases on the cluster's train ratings.
WITH {{R}}, {{H}}, {{BASE}},
cl AS (SELECT DISTINCT genre AS cluster, movie_id FROM genre_rows),
tc AS (SELECT cl.cluster, tr.* FROM tr JOIN cl USING (movie_id)),
cm AS (SELECT cluster, avg(rating) AS mu, count(*) AS n FROM tc GROUP BY cluster)
SELECT cluster, 'global' AS side, CAST(NULL AS BIGINT) AS id, mu AS value, n AS n_ratings FROM cm
UNION ALL
SELECT tc.cluster, 'user', user_id, avg(rating) - any_value(cm.mu), count(*)
FROM tc JOIN cm USING (cluster) GROUP BY tc.cluster, user_id
UNION ALL
SELECT tc.cluster, 'movie', movie_id, avg(rating) - any_value(cm.mu), count(*)
FROM tc JOIN cm USING (cluster) GROUP BY tc.cluster, movie_id
