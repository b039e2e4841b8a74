-- Each valid rating minus its user's mean valid rating.
WITH {{R}}
SELECT user_id, movie_id, rating, rating - avg(rating) OVER (PARTITION BY user_id) AS centered FROM R
