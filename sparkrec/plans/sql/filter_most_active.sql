-- Valid ratings of users whose count reaches the threshold that keeps 100000 users.
WITH {{R}},
c AS (SELECT user_id, count(*) AS n FROM R GROUP BY user_id),
h AS (SELECT n, count(*) AS k FROM c GROUP BY n),
ge AS (SELECT n, sum(k) OVER (ORDER BY n DESC) AS n_ge FROM h),
t AS (SELECT coalesce((SELECT max(n) FROM ge WHERE n_ge >= 100000), (SELECT min(n) FROM c)) AS t)
SELECT user_id, movie_id, rating FROM R JOIN c USING (user_id) WHERE c.n >= (SELECT t FROM t)
