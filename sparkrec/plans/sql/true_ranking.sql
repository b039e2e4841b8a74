-- Each user's ratings ordered by rating, then movie_id, both descending.
WITH {{R}}
SELECT user_id, movie_id, rating,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id DESC) AS INTEGER)
         AS true_rank
FROM R
