-- Dense order-preserving user and movie indexes from 0.
WITH {{R}}
SELECT user_id, movie_id,
       CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS BIGINT) AS user_idx,
       CAST(dense_rank() OVER (ORDER BY movie_id) - 1 AS BIGINT) AS movie_idx,
       rating
FROM R
