-- Each movie as its (user_idx, rating) entries in user_idx order.
WITH {{R}},
e AS (SELECT movie_id, CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS BIGINT) AS user_idx, rating FROM R)
SELECT movie_id, count(*) AS n_users,
       list({'user_idx': user_idx, 'rating': rating} ORDER BY user_idx) AS entries
FROM e GROUP BY movie_id
