-- Flag ratings of movies with at most one valid rating.
WITH {{R}}
SELECT user_id, movie_id, rating, count(*) OVER (PARTITION BY movie_id) <= 1 AS rare FROM R
