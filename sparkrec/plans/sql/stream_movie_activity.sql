-- Count and mean of each movie's current valid ratings.
WITH {{R}}
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM R GROUP BY movie_id
