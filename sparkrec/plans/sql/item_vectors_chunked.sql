-- Each movie's (user_idx, rating) entries in user_idx order, cut into parts of 1000.
WITH {{R}},
e AS (SELECT movie_id, CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS BIGINT) AS user_idx, rating FROM R),
n AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY user_idx) - 1 AS place FROM e)
SELECT movie_id, CAST(place // 1000 AS INTEGER) AS part,
       list({'user_idx': user_idx, 'rating': rating} ORDER BY user_idx) AS entries
FROM n GROUP BY movie_id, place // 1000
