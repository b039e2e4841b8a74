-- Popular movies first (threshold for 1600 movies), then active users (100000) among the rest.
WITH {{R}},
cm AS (SELECT movie_id, count(*) AS n FROM R GROUP BY movie_id),
hm AS (SELECT n, sum(count(*)) OVER (ORDER BY n DESC) AS n_ge FROM cm GROUP BY n),
tm AS (SELECT coalesce((SELECT max(n) FROM hm WHERE n_ge >= 1600), (SELECT min(n) FROM cm)) AS t),
R1 AS (SELECT R.* FROM R JOIN cm USING (movie_id) WHERE cm.n >= (SELECT t FROM tm)),
cu AS (SELECT user_id, count(*) AS n FROM R1 GROUP BY user_id),
hu AS (SELECT n, sum(count(*)) OVER (ORDER BY n DESC) AS n_ge FROM cu GROUP BY n),
tu AS (SELECT coalesce((SELECT max(n) FROM hu WHERE n_ge >= 100000), (SELECT min(n) FROM cu)) AS t)
SELECT user_id, movie_id, rating FROM R1 JOIN cu USING (user_id) WHERE cu.n >= (SELECT t FROM tu)
