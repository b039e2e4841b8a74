-- Each valid rating over its user's population standard deviation (itself when that is 0).
WITH {{R}}, s AS (SELECT *, stddev_pop(rating) OVER (PARTITION BY user_id) AS sd FROM R)
SELECT user_id, movie_id, rating, CASE WHEN sd = 0 THEN rating ELSE rating / sd END AS scaled FROM s
